"""DuckDB reference queries for the jobs in `tabwright.plans.merging`."""

from tabwright.plans.samples_sql import BASE_COLUMNS, parse_integer

JOINED_FEATURES = f"""
SELECT user_id, {BASE_COLUMNS}, feature_9, feature_10
FROM base_features JOIN extra_features USING (user_id)"""

_STAGES = {
    "base": "SELECT * EXCLUDE (loaded_at) FROM base_features",
    "extra": "SELECT * EXCLUDE (loaded_at) FROM extra_features",
    "labels": "SELECT * EXCLUDE (loaded_at) FROM user_labels",
    "features": JOINED_FEATURES,
    "merged": f"SELECT f.*, label FROM ({JOINED_FEATURES}) AS f JOIN user_labels USING (user_id)",
}


def _join_audit(step: int, left: str, right: str, columns: int) -> str:
    return f"""(
    WITH l AS (SELECT user_id FROM ({_STAGES[left]})), r AS (SELECT user_id FROM ({_STAGES[right]}))
    SELECT {step} AS step, base_rows, left_rows, right_rows, joined_rows, {columns} AS joined_cols,
           joined_rows = base_rows AS row_count_preserved, left_only_keys, right_only_keys,
           duplicate_keys, null_key_rows, left_only_keys + right_only_keys = 0 AS keys_match
    FROM (
        SELECT (SELECT count(*) FROM base_features) AS base_rows,
               (SELECT count(*) FROM l) AS left_rows,
               (SELECT count(*) FROM r) AS right_rows,
               (SELECT count(*) FROM l JOIN r USING (user_id)) AS joined_rows,
               (SELECT count(user_id) FROM (FROM l EXCEPT FROM r)) AS left_only_keys,
               (SELECT count(user_id) FROM (FROM r EXCEPT FROM l)) AS right_only_keys,
               (SELECT count(user_id) FROM (
                    SELECT user_id FROM l GROUP BY user_id HAVING count(*) > 1
                    UNION SELECT user_id FROM r GROUP BY user_id HAVING count(*) > 1
               )) AS duplicate_keys,
               (SELECT count(*) - count(user_id) FROM (FROM l UNION ALL FROM r)) AS null_key_rows
    ))"""


JOIN_AUDIT = f"""
{_join_audit(1, "base", "extra", 11)} UNION ALL {_join_audit(2, "features", "labels", 12)}"""

STAGE_SHAPES = " UNION ALL ".join(f"""
    SELECT '{stage}' AS stage, column_name, CAST(row_number() OVER () AS INTEGER) AS position,
           replace(lower(column_type), 'varchar', 'string') AS dtype,
           (SELECT count(*) FROM ({query})) AS n_rows, CAST(count(*) OVER () AS INTEGER) AS n_cols
    FROM (DESCRIBE {query})""" for stage, query in _STAGES.items())

_ROWS_PER_USER = """
SELECT user_id, coalesce(b.n, 0) AS n_base, coalesce(e.n, 0) AS n_extra,
       coalesce(l.n, 0) AS n_labels
FROM (SELECT user_id, count(*) AS n FROM base_features GROUP BY user_id) AS b
FULL JOIN (SELECT user_id, count(*) AS n FROM extra_features GROUP BY user_id) AS e USING (user_id)
FULL JOIN (SELECT user_id, count(*) AS n FROM user_labels GROUP BY user_id) AS l USING (user_id)
WHERE user_id IS NOT NULL"""

UNMATCHED_USERS = (
    f"SELECT * FROM ({_ROWS_PER_USER}) WHERE least(n_base, n_extra, n_labels) = 0"
)

DUPLICATE_USERS = f"""
SELECT *, n_base * n_extra * n_labels AS merged_rows
FROM ({_ROWS_PER_USER}) WHERE greatest(n_base, n_extra, n_labels) > 1"""

TYPED_LABELS = (
    f"SELECT user_id, {parse_integer('label')} AS label, loaded_at FROM user_labels"
)

CONFLICTING_LABELS = f"""
SELECT user_id, count(*) FILTER (label = 0) AS n_negative,
       count(*) FILTER (label = 1) AS n_positive,
       first(label ORDER BY loaded_at DESC, label DESC) AS latest_label
FROM ({TYPED_LABELS}) WHERE user_id IS NOT NULL AND label IN (0, 1)
GROUP BY user_id HAVING count(DISTINCT label) = 2"""

LABEL_JOIN_OUTCOMES = f"""
WITH found AS (
    SELECT l.*, EXISTS (FROM base_features AS b WHERE b.user_id = l.user_id) AS in_base,
           EXISTS (FROM extra_features AS e WHERE e.user_id = l.user_id) AS in_extra
    FROM ({TYPED_LABELS}) AS l)
SELECT label,
       CASE WHEN user_id IS NULL THEN 'null_key' WHEN in_base AND in_extra THEN 'kept'
            WHEN in_extra THEN 'no_base' WHEN in_base THEN 'no_extra' ELSE 'no_features'
       END AS fate,
       count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY label) AS fraction
FROM found GROUP BY label, fate"""
