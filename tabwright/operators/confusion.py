"""Classification metrics: confusion matrix counts, precision, recall and F1."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.numbers import is_binary, is_finite
from tabwright.operators.models import predicted_class

# (predicted class, actual class) for each confusion matrix cell.
_CONFUSION_CELLS = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}


def get_valid_predictions(df: DataFrame, probability: str, label: str) -> DataFrame:
    """Filter to rows with a 0/1 label and a finite probability, and add ``prediction``."""
    valid_df = df.filter(is_binary(F.col(label)) & is_finite(F.col(probability)))
    return valid_df.withColumn("prediction", predicted_class(F.col(probability)))


def confusion_counts(
    df: DataFrame, prediction: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group."""
    return df.groupBy(*by).agg(
        *(
            F.count_if(
                (F.col(prediction) == predicted) & (F.col(label) == actual)
            ).alias(cell)
            for cell, (predicted, actual) in _CONFUSION_CELLS.items()
        )
    )


def _class_metrics(tp: str, fp: str, fn: str) -> dict[str, Column]:
    n_predicted = F.col(tp) + F.col(fp)
    n_actual = F.col(tp) + F.col(fn)
    return {
        "precision": F.try_divide(tp, n_predicted),
        "recall": F.try_divide(tp, n_actual),
        "f1": F.try_divide(2 * F.col(tp), n_predicted + n_actual),
    }


def precision_recall_f1(
    df: DataFrame, prediction: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return confusion counts plus precision, recall and F1 for class 1; null where undefined."""
    return confusion_counts(df, prediction, label, by).withColumns(
        _class_metrics("tp", "fp", "fn")
    )


def per_class_metrics(
    df: DataFrame, prediction: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall and F1 by ``scope``: class 0, class 1, macro and weighted average.

    Undefined metrics are treated as 0 so that the averages are always defined.
    """
    metrics_0, metrics_1 = (
        {name: F.zeroifnull(value) for name, value in _class_metrics(*cells).items()}
        for cells in (("tn", "fn", "fp"), ("tp", "fp", "fn"))
    )
    n_0 = F.col("tn") + F.col("fp")
    n_1 = F.col("tp") + F.col("fn")
    n = n_0 + n_1
    scopes = {
        "0": (n_0, metrics_0),
        "1": (n_1, metrics_1),
        "macro": (
            n,
            {name: (metrics_0[name] + metrics_1[name]) / 2 for name in metrics_0},
        ),
        "weighted": (
            n,
            {
                name: (n_0 * metrics_0[name] + n_1 * metrics_1[name]) / n
                for name in metrics_0
            },
        ),
    }
    rows = [
        F.struct(
            F.lit(scope).alias("scope"),
            support.alias("support"),
            *(value.alias(name) for name, value in metrics.items()),
        )
        for scope, (support, metrics) in scopes.items()
    ]
    counts = confusion_counts(df, prediction, label, by).filter(n > 0)
    return counts.select(*by, F.inline(F.array(*rows)))


def count_paired_outcomes(
    df: DataFrame, model: str, key: str, is_correct: str
) -> DataFrame:
    """For each pair of models, count the shared keys where both, one or neither is correct.

    ``df`` must have at most one row per model and key. Keys are first aggregated by outcome
    pattern, so model pairs are generated once per distinct pattern rather than once per key.
    """
    outcome = F.struct(F.col(model).alias("model"), F.col(is_correct).alias("right"))
    per_key = df.groupBy(key).agg(
        F.sort_array(F.collect_list(outcome)).alias("pattern")
    )
    patterns = per_key.filter(F.size("pattern") > 1).groupBy("pattern").count()
    remaining_outcomes = F.slice("pattern", F.col("place") + 2, F.size("pattern"))
    pairs = patterns.select("*", F.posexplode("pattern").alias("place", "a")).select(
        "count", "a", F.explode(remaining_outcomes).alias("b")
    )
    a_correct = F.col("a.right")
    b_correct = F.col("b.right")
    conditions = {
        "both_right": a_correct & b_correct,
        "only_a_right": a_correct & ~b_correct,
        "only_b_right": ~a_correct & b_correct,
        "both_wrong": ~a_correct & ~b_correct,
    }
    return pairs.groupBy(
        F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b")
    ).agg(
        F.sum("count").alias("n_keys"),
        *(
            F.sum(F.col("count") * cond.cast("int")).alias(name)
            for name, cond in conditions.items()
        ),
    )
