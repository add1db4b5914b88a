"""Shared DuckDB SQL fragments for numeric parsing, source joins and row validation."""

from tabwright.schema import BASE_FEATURES, USER_ROLES


def parse_double(expr: str) -> str:
    return f"""CASE
        WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            THEN CAST(trim({expr}) AS DOUBLE)
        WHEN regexp_full_match({expr}, '(?i) *[+-]?nan *') THEN CAST('nan' AS DOUBLE)
        WHEN regexp_full_match({expr}, '(?i) *[+]?inf(inity)? *') THEN CAST('inf' AS DOUBLE)
        WHEN regexp_full_match({expr}, '(?i) *-inf(inity)? *') THEN CAST('-inf' AS DOUBLE)
    END"""


def parse_integer(expr: str) -> str:
    return f"TRY_CAST(trunc({parse_double(expr)}) AS INTEGER)"


def unpivot_numeric_features(table: str, *id_cols: str) -> str:
    """Build SQL to unpivot the numeric features of ``table`` into ``column_name`` and ``value``."""
    select_prefix = "".join(f"{name}, " for name in id_cols)
    return " UNION ALL ".join(
        f"SELECT {select_prefix}'{name}' AS column_name, CAST({name} AS DOUBLE) AS value FROM {table}"
        for name in USER_ROLES.numeric
    )


def ranked_categories(table: str) -> str:
    return f"""
    SELECT feature_2, count(*) AS n,
           CAST(row_number() OVER (ORDER BY count(*) DESC, feature_2) - 1 AS INTEGER) AS rank
    FROM {table} WHERE feature_2 IS NOT NULL GROUP BY feature_2"""


BASE_COLUMNS = ", ".join(BASE_FEATURES)
NUMERIC_NAMES = f"SELECT unnest({list(USER_ROLES.numeric)}) AS column_name"

TYPED_COLUMNS = f"""user_id, {parse_integer("label")} AS label, {BASE_COLUMNS},
    {parse_double("feature_9")} AS feature_9, {parse_double("feature_10")} AS feature_10"""

JOINED_SOURCES = """base_features AS b
    JOIN extra_features AS e USING (user_id) JOIN user_labels AS l USING (user_id)"""

TYPED_SAMPLES = f"SELECT {TYPED_COLUMNS} FROM {JOINED_SOURCES}"

DATED_SAMPLES = f"""
SELECT {TYPED_COLUMNS}, CAST(greatest(b.loaded_at, e.loaded_at, l.loaded_at) AS DATE) AS ready_day
FROM {JOINED_SOURCES}"""

FINITE_STATISTICS = """avg(value) FILTER (isfinite(value)) AS mean,
    stddev_samp(value) FILTER (isfinite(value)) AS stddev,
    min(value) FILTER (isfinite(value)) AS min, max(value) FILTER (isfinite(value)) AS max"""

HAS_VALID_FEATURES = "feature_2 IS NOT NULL AND " + " AND ".join(
    f"coalesce(isfinite({name}), false)" for name in USER_ROLES.numeric
)
IS_VALID = f"user_id IS NOT NULL AND label IN (0, 1) AND {HAS_VALID_FEATURES}"

BUCKET = "CAST(CAST('0x' || substr(md5('7:' || user_id), 1, 8) AS BIGINT) % 10000 AS INTEGER)"
SPLIT = (
    f"CASE WHEN {BUCKET} < 8000 THEN 'train' WHEN user_id IS NOT NULL THEN 'test' END"
)

VALID_SAMPLES = f"SELECT *, {SPLIT} AS side FROM labelled_samples WHERE {IS_VALID}"
