"""DuckDB reference queries for the jobs in `tabwright.plans.evaluation`."""

from tabwright.plans.samples_sql import NUMERIC_NAMES, unpivot_numeric_features

VALID_SCORES = """
SELECT *, CAST(probability > 0.5 AS INTEGER) AS prediction
FROM past_scores WHERE label IN (0, 1) AND isfinite(probability)"""


def _roc_auc(source_query: str, score_col: str, group_cols: str) -> str:
    """Build a ROC AUC query using the rank-sum formula, with average ranks for ties."""
    return f"""
    SELECT {group_cols}, count(*) FILTER (counts AND label = 1) AS n_positive,
           count(*) FILTER (counts AND label = 0) AS n_negative,
           (sum(mean_rank) FILTER (counts AND label = 1) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS auc
    FROM (
        SELECT *, label IN (0, 1) AND isfinite({score_col}) AS counts,
               (rank() OVER ranked + count(*) OVER ranked) / 2 AS mean_rank
        FROM ({source_query}) WINDOW ranked AS (PARTITION BY {group_cols}, counts ORDER BY {score_col}))
    GROUP BY {group_cols}"""


_BOTH_RANKINGS = """
SELECT model_name, label, 'probability' AS ranked_by, probability AS score FROM past_scores
UNION ALL SELECT model_name, label, 'raw_score', raw_score FROM past_scores"""

_FEATURE_VALUES = f"""
SELECT * FROM ({NUMERIC_NAMES})
LEFT JOIN ({unpivot_numeric_features("labelled_samples", "label")}) USING (column_name)"""

AUC_BY_MODEL = _roc_auc(_BOTH_RANKINGS, "score", "model_name, ranked_by")
AUC_BY_CATEGORY = _roc_auc(VALID_SCORES, "probability", "model_name, feature_2")
AUC_BY_FEATURE = _roc_auc(_FEATURE_VALUES, "value", "column_name")

AUC_INTERVALS = f"""
WITH placed AS (
    SELECT model_name, label,
           (rank() OVER among_all + count(*) OVER among_all
            - rank() OVER in_class - count(*) OVER in_class) / 2
           / nullif(count(*) OVER (PARTITION BY model_name)
                    - count(*) OVER (PARTITION BY model_name, label), 0) AS others_below
    FROM ({VALID_SCORES})
    WINDOW among_all AS (PARTITION BY model_name ORDER BY probability),
           in_class AS (PARTITION BY model_name, label ORDER BY probability)),
areas AS (
    SELECT model_name, count(*) FILTER (label = 1) AS n_positive,
           count(*) FILTER (label = 0) AS n_negative,
           avg(others_below) FILTER (label = 1) AS auc,
           1.959963984540054 * sqrt(
               coalesce(var_samp(others_below) FILTER (label = 1) / n_positive, 0)
               + coalesce(var_samp(others_below) FILTER (label = 0) / n_negative, 0)) AS margin
    FROM placed GROUP BY model_name)
SELECT * EXCLUDE (margin), auc - least(margin, auc) AS auc_low,
       auc + least(margin, 1 - auc) AS auc_high
FROM areas"""

CURVE_POINTS = f"""
SELECT DISTINCT model_name, probability AS threshold,
       count(*) FILTER (label = 1) OVER from_top AS tp,
       count(*) FILTER (label = 0) OVER from_top AS fp,
       tp / nullif(count(*) FILTER (label = 1) OVER (PARTITION BY model_name), 0) AS tpr,
       fp / nullif(count(*) FILTER (label = 0) OVER (PARTITION BY model_name), 0) AS fpr,
       tp / (tp + fp) AS precision
FROM ({VALID_SCORES}) WINDOW from_top AS (PARTITION BY model_name ORDER BY probability DESC)"""

PRECISION_RECALL_AREA = f"""
SELECT model_name, max(tp + fp) AS n, max(tp) / n AS positive_rate, sum(strip) AS pr_area
FROM (
    SELECT *, (tpr - lag(tpr, 1, 0) OVER from_top)
              * (precision + coalesce(lag(precision) OVER from_top, precision)) / 2 AS strip
    FROM ({CURVE_POINTS}) WINDOW from_top AS (PARTITION BY model_name ORDER BY threshold DESC))
GROUP BY model_name"""

BEST_F1_THRESHOLD = f"""
SELECT model_name, threshold, tp, fp, fn, precision, tpr AS recall,
       2 * tp / (2 * tp + fp + fn) AS f1
FROM (SELECT *, max(tp) OVER (PARTITION BY model_name) - tp AS fn FROM ({CURVE_POINTS}))
WHERE tpr IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold DESC) = 1"""

CONFUSION_COLUMNS = """count(*) FILTER (prediction = 1 AND label = 1) AS tp,
    count(*) FILTER (prediction = 1 AND label = 0) AS fp,
    count(*) FILTER (prediction = 0 AND label = 1) AS fn,
    count(*) FILTER (prediction = 0 AND label = 0) AS tn,
    tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1"""

POSITIVE_CLASS_METRICS = f"""
SELECT model_name, {CONFUSION_COLUMNS} FROM ({VALID_SCORES}) GROUP BY model_name"""

PER_CLASS_METRICS = f"""
WITH classes AS (
    SELECT model_name, CAST(class AS VARCHAR) AS scope, count(*) FILTER (label = class) AS support,
           coalesce(avg(CAST(label = class AS INT)) FILTER (prediction = class), 0) AS precision,
           coalesce(avg(CAST(prediction = class AS INT)) FILTER (label = class), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
    FROM (SELECT *, unnest([0, 1]) AS class FROM ({VALID_SCORES})) GROUP BY model_name, class)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro', CAST(sum(support) AS BIGINT), avg(precision), avg(recall), avg(f1)
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted', CAST(sum(support) AS BIGINT), weighted_avg(precision, support),
       weighted_avg(recall, support), weighted_avg(f1, support)
FROM classes GROUP BY model_name"""

PAIRED_OUTCOMES = f"""
WITH latest AS (
    SELECT model_name, user_id, prediction = label AS hit
    FROM ({VALID_SCORES})
    QUALIFY row_number() OVER (
        PARTITION BY model_name, user_id ORDER BY scored_at DESC, probability DESC, label DESC) = 1)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_users,
       count(*) FILTER (a.hit AND b.hit) AS both_right,
       count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
       count(*) FILTER (NOT a.hit AND b.hit) AS only_b_right,
       count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong
FROM latest AS a JOIN latest AS b ON a.user_id = b.user_id AND a.model_name < b.model_name
GROUP BY model_a, model_b"""
