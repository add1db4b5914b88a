"""DuckDB reference queries for the jobs in `tabwright.plans.splitting`."""

from tabwright.plans.samples_sql import BUCKET, SPLIT, VALID_SAMPLES

SPLITS_BY_ROW = """
SELECT sample_id, label,
       CASE WHEN CAST('0x' || substr(md5('7:' || sample_id), 1, 8) AS BIGINT) % 10000 < 8000
            THEN 'train' ELSE 'test' END AS side
FROM labelled_samples"""

SPLITS_BY_USER = f"""
SELECT sample_id, user_id, {BUCKET} AS bucket, {SPLIT} AS side FROM labelled_samples"""

TRAINING_FOLDS = f"""
SELECT sample_id, user_id,
       CAST(CAST('0x' || substr(md5('fold-7:' || user_id), 1, 8) AS BIGINT) % 5 AS INTEGER) AS fold
FROM ({VALID_SAMPLES}) WHERE side = 'train'"""

SPLIT_BALANCE = f"""
SELECT side, label, count(*) AS n, count(DISTINCT user_id) AS n_users,
       CAST(sum(count(*)) OVER (PARTITION BY side) AS BIGINT) AS side_rows,
       n / side_rows AS fraction
FROM ({VALID_SAMPLES}) GROUP BY side, label"""
