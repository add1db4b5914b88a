"""DuckDB reference queries for the jobs in `tabwright.plans.profiles`."""

from tabwright.plans.samples_sql import (
    FINITE_STATISTICS,
    JOINED_SOURCES,
    NUMERIC_NAMES,
    TYPED_SAMPLES,
    parse_double,
    unpivot_numeric_features,
)
from tabwright.schema import KEY, LABEL, USER_ROLES

CLASS_BALANCE = f"""
SELECT label, count(*) AS n, count(*) / sum(count(*)) OVER () AS fraction
FROM ({TYPED_SAMPLES}) GROUP BY label"""

MISSING_COUNTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name,
           count(*) FILTER (isnan({parse_double(f"CAST({name} AS VARCHAR)")})) AS n_nan,
           count(*) - count({name}) AS n_null
    FROM {JOINED_SOURCES}""" for name in (KEY, *USER_ROLES.features, LABEL))

FEATURE_STATISTICS = f"""
WITH merged AS ({TYPED_SAMPLES})
SELECT column_name, count(value) AS n, count(*) FILTER (isfinite(value)) AS n_finite,
       {FINITE_STATISTICS}
FROM ({NUMERIC_NAMES}) LEFT JOIN ({unpivot_numeric_features("merged")}) USING (column_name)
GROUP BY column_name"""

VALUE_DOMAINS = """
SELECT 'label' AS column_name, CAST(label AS VARCHAR) AS value, count(*) AS n,
       coalesce(label IN (0, 1), false) AS expected
FROM labelled_samples GROUP BY label
UNION ALL
SELECT 'feature_2', feature_2, count(*), coalesce(feature_2 IN ('A', 'B', 'C'), false)
FROM labelled_samples GROUP BY feature_2
UNION ALL
SELECT 'feature_6', CAST(feature_6 AS VARCHAR), count(*), coalesce(feature_6 BETWEEN 1 AND 4, false)
FROM labelled_samples GROUP BY feature_6"""

STATISTICS_BY_CLASS = f"""
SELECT label, column_name, count(*) FILTER (isfinite(value)) AS n_finite,
       count(*) - n_finite AS n_missing, {FINITE_STATISTICS}
FROM ({unpivot_numeric_features("labelled_samples", "label")}) GROUP BY label, column_name"""

BALANCE_BY_CATEGORY = """
SELECT feature_2, feature_6, count(*) AS n, count(*) FILTER (label = 1) AS n_positive,
       avg(label) AS positive_rate, count(*) / sum(count(*)) OVER () AS fraction
FROM labelled_samples WHERE label IN (0, 1) GROUP BY feature_2, feature_6"""
