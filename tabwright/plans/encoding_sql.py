"""DuckDB reference queries for the jobs in `tabwright.plans.encoding`."""

from tabwright.plans.samples_sql import (
    HAS_VALID_FEATURES,
    IS_VALID,
    TYPED_SAMPLES,
    VALID_SAMPLES,
    unpivot_numeric_features,
    ranked_categories,
)
from tabwright.schema import USER_ROLES

# Both expressions require a `categories` relation and the row's `rank` in it.
_ONE_HOT = """[CAST(slot IS NOT DISTINCT FROM rank AS DOUBLE)
    FOR slot IN range((SELECT count(*) FROM categories) - 1)]"""
_VECTOR = (
    f"list_concat({_ONE_HOT}, CAST([{', '.join(USER_ROLES.numeric)}] AS DOUBLE[]))"
)

ROW_PROBLEMS = f"""
SELECT * FROM (
    SELECT sample_id, column_name,
           CASE WHEN value IS NULL THEN 'null' WHEN isnan(value) THEN 'nan'
                WHEN isinf(value) THEN 'infinite' END AS problem
    FROM ({unpivot_numeric_features("labelled_samples", "sample_id")})
    UNION ALL SELECT sample_id, 'user_id', 'null' FROM labelled_samples WHERE user_id IS NULL
    UNION ALL SELECT sample_id, 'feature_2', 'null' FROM labelled_samples WHERE feature_2 IS NULL
    UNION ALL SELECT sample_id, 'label', 'null' FROM labelled_samples WHERE label IS NULL
    UNION ALL SELECT sample_id, 'label', 'not_binary' FROM labelled_samples
              WHERE label NOT IN (0, 1))
WHERE problem IS NOT NULL"""

CATEGORY_INDEX = f"""
SELECT feature_2 AS category, n, rank AS category_index
FROM ({ranked_categories("base_features")})"""

ONE_HOT_VECTORS = f"""
WITH categories AS ({ranked_categories("labelled_samples")})
SELECT sample_id, feature_2, rank AS category_index,
       CASE WHEN rank IS NOT NULL THEN {_ONE_HOT} END AS one_hot
FROM labelled_samples LEFT JOIN categories USING (feature_2)"""

MODEL_INPUT = f"""
WITH usable AS (SELECT * FROM ({TYPED_SAMPLES}) WHERE {IS_VALID}),
     categories AS ({ranked_categories("usable")})
SELECT {_VECTOR} AS features, usable.* FROM usable JOIN categories USING (feature_2)"""

TRAIN_TEST_VECTORS = f"""
WITH usable AS ({VALID_SAMPLES}), train AS (SELECT * FROM usable WHERE side = 'train'),
     categories AS ({ranked_categories("train")})
SELECT sample_id, side, label, {_VECTOR} AS features
FROM usable LEFT JOIN categories USING (feature_2)"""

REQUEST_VECTORS = f"""
WITH usable AS ({VALID_SAMPLES}), categories AS ({ranked_categories("usable")})
SELECT request_id,
       CASE WHEN NOT ({HAS_VALID_FEATURES}) THEN 'invalid' WHEN rank IS NULL THEN 'unseen' ELSE 'ok'
       END AS status,
       CASE WHEN status = 'ok' THEN {_VECTOR} END AS features
FROM (SELECT DISTINCT * FROM new_samples) LEFT JOIN categories USING (feature_2)"""

UNSEEN_CATEGORIES = f"""
SELECT feature_2 AS category, count(DISTINCT request_id) AS n_requests,
       n_requests / (SELECT count(DISTINCT request_id) FROM new_samples) AS fraction,
       CAST(min(received_at) AS DATE) AS first_day
FROM new_samples
WHERE feature_2 IS NOT NULL AND feature_2 NOT IN (SELECT feature_2 FROM ({VALID_SAMPLES}))
GROUP BY feature_2"""
