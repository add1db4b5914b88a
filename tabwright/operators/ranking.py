"""Ranking metrics for binary classifiers: ROC and precision-recall curves and their areas.

All of them need cumulative class counts in score order, which a plain window would compute in one
task per group. Instead, rows are counted per distinct score, and the scores are range-partitioned
at sampled quantiles into *ranges* of similar size. Cumulative sums run within each range in
parallel, and a small table of range totals supplies the offsets. The range boundaries only affect
load balancing; the results are exact.

A row is valid if its label is 0 or 1 and its score is finite; other rows are ignored. ``by`` lists
the grouping columns. Each group is evaluated separately, and null is a regular group key.
"""

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tabwright.functions.numbers import double_array, is_binary, is_finite
from tabwright.operators.merge import join_on_key
from tabwright.operators.sketches import bin_edges
from tabwright.runtime import SEED, get_shuffle_partitions, union_all
from tabwright.sources.storage import pinned

RANGES_PER_TASK = 4
MAX_RANGES = 50_000
SAMPLES_PER_RANGE = 50
MAX_BINS = 1_000

# Each group adds up to 4 kB of bin edges to the broadcast.
MAX_BROADCAST_GROUPS = 2_000


def _with_threshold_and_positive(
    df: DataFrame, score: str, label: str, by: Sequence[str]
) -> DataFrame:
    """Select the grouping columns plus ``threshold`` and ``positive`` (null for invalid rows)."""
    is_valid = is_binary(F.col(label)) & is_finite(F.col(score))
    # Adding zero normalizes -0.0 to 0.0.
    threshold = F.when(is_valid, F.col(score).cast("double") + 0.0)
    return df.select(
        *by,
        threshold.alias("threshold"),
        F.when(is_valid, F.col(label) == 1).alias("positive"),
    )


def _class_counts() -> list[Column]:
    return [
        F.count_if("positive").alias("pos"),
        F.count_if(~F.col("positive")).alias("neg"),
    ]


def _class_sums() -> list[Column]:
    return [F.sum("pos").alias("pos"), F.sum("neg").alias("neg")]


def _with_score_range(
    df: DataFrame, boundaries: Column, max_boundaries: int
) -> DataFrame:
    """Add a ``range`` ID by binary search over the sorted ``boundaries``.

    The ID is 2n - 1 for a score equal to the nth boundary, and 2n between it and the next.
    """
    df = df.withColumn("range", F.lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = F.col("range") + (1 << bit)
        at_or_above = F.get(boundaries, candidate - 1) <= F.col("threshold")
        df = df.withColumn(
            "range", F.when(at_or_above, candidate).otherwise(F.col("range"))
        )
    on_boundary = F.get(boundaries, F.col("range") - 1).eqNullSafe(F.col("threshold"))
    return df.withColumn("range", 2 * F.col("range") - on_boundary.cast("int"))


def _assign_score_ranges(
    df: DataFrame, score: str, label: str, by: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Return `_with_threshold_and_positive` rows with ``range``, and whether a few scores dominate.

    A score equal to a boundary gets its own odd-numbered range, as do the invalid rows. Every
    frequent score is a boundary.
    """
    scores_df = _with_threshold_and_positive(df, score, label, by)
    n_ranges = min(
        RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_RANGES
    )
    sample_df = scores_df.sample(
        min(1.0, SAMPLES_PER_RANGE * n_ranges / max(df.count(), 1)), SEED
    )
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    boundaries = sorted(
        set(sample_df.approxQuantile("threshold", probabilities, 0.25 / n_ranges))
    )
    return (
        _with_score_range(scores_df, double_array(boundaries), len(boundaries)),
        2 * len(boundaries) < n_ranges,
    )


def _score_counts(
    df: DataFrame, score: str, label: str, by: Sequence[str]
) -> DataFrame:
    """Return one row per group and distinct ``threshold`` with ``pos``, ``neg`` and ``range``."""
    scores_df, _ = _assign_score_ranges(df, score, label, by)
    return scores_df.groupBy(*by, "range", "threshold").agg(*_class_counts())


def _descending_cumulative_window(within: Sequence[str], order_by: str) -> WindowSpec:
    window = Window.partitionBy(*within).orderBy(F.desc(order_by))
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _sum_above(column: str, within: Sequence[str], order_by: str) -> Column:
    """Sum ``column`` over the rows in the same ``within`` group with a higher ``order_by``."""
    return F.sum(column).over(_descending_cumulative_window(within, order_by)) - F.col(
        column
    )


def _to_decimal(count: Column | str) -> Column:
    """Cast a count to decimal, since products of counts overflow 64 bits at a few billion rows."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(18)")


def _roc_auc_from_ranges(ranges_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ROC AUC from each range's ``pos``, ``neg`` and within-range ``half_wins``.

    ``half_wins`` is twice the Mann-Whitney U statistic: a positive-negative pair contributes 2 if
    the positive row scores higher and 1 if they are tied.
    """
    # This window sees at most twice `MAX_RANGES` rows per group, however large the group is.
    cross_range_half_wins = _to_decimal("neg") * _to_decimal(
        2 * _sum_above("pos", by, "range")
    )
    positives = F.zeroifnull(F.sum("pos"))
    negatives = F.zeroifnull(F.sum("neg"))
    half_wins = F.sum(F.col("half_wins") + F.col("across")).cast("double")
    return (
        ranges_df.withColumn("across", cross_range_half_wins)
        .groupBy(*by)
        .agg(
            positives.alias("n_positive"),
            negatives.alias("n_negative"),
            F.count("*").cast("int").alias("n_bins"),
            F.try_divide(half_wins, 2.0 * positives * negatives).alias("auc"),
        )
    )


def roc_auc(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact area under the ROC curve per group.

    ``auc`` is the fraction of positive-negative pairs in which the positive row scores higher,
    with ties counting as half. It is null unless both classes are present.
    """
    scores_df, mostly_tied = _assign_score_ranges(df, score, label, by)
    partition_keys = [*by, "range"]
    is_tie = F.col("range") % 2 != 0
    if not mostly_tied:
        # Pre-aggregating would save few rows and cost a second large shuffle. Tied rows need no
        # ordering, so salt frequent scores with their input partition ID to avoid skew.
        partition_keys.append("share")
        scores_df = scores_df.withColumn(
            "share", F.when(is_tie, F.spark_partition_id())
        ).repartition(*partition_keys)
    counts_df = scores_df.groupBy(*partition_keys, "threshold").agg(*_class_counts())
    half_wins_per_negative = 2 * _sum_above("pos", partition_keys, "threshold") + F.col(
        "pos"
    )
    tied_pairs = _to_decimal(F.sum("pos")) * _to_decimal(F.sum("neg"))
    ranges_df = (
        counts_df.withColumn(
            "wins", _to_decimal("neg") * _to_decimal(half_wins_per_negative)
        )
        .groupBy(*by, "range")
        .agg(
            F.when(is_tie, tied_pairs).otherwise(F.sum("wins")).alias("half_wins"),
            *_class_sums(),
        )
    )
    return _roc_auc_from_ranges(ranges_df, by).drop("n_bins")


def _cumulative_threshold_counts(
    df: DataFrame, score: str, label: str, by: Sequence[str]
) -> DataFrame:
    """Count rows at each threshold (``pos``, ``neg``) and at or above it (``tp``, ``fp``)."""
    counts_df = _score_counts(df, score, label, by).filter(F.isnotnull("threshold"))
    range_keys = [*by, "range"]
    group_window = Window.partitionBy(*by)
    # Prepend an offset row with the totals of all higher ranges to each range to avoid a join.
    offsets_df = (
        counts_df.groupBy(*range_keys)
        .agg(*_class_sums())
        .select(
            *range_keys,
            F.lit(math.inf).alias("threshold"),
            F.sum("pos").over(group_window).alias("n_positive"),
            F.sum("neg").over(group_window).alias("n_negative"),
            *(_sum_above(name, by, "range").alias(name) for name in ("pos", "neg")),
        )
    )
    running_window = _descending_cumulative_window(range_keys, "threshold")
    cumulative_df = union_all([offsets_df, counts_df]).select(
        *by,
        "threshold",
        "pos",
        "neg",
        F.sum("pos").over(running_window).alias("tp"),
        F.sum("neg").over(running_window).alias("fp"),
        *(
            F.first(name).over(running_window).alias(name)
            for name in ("n_positive", "n_negative")
        ),
    )
    return cumulative_df.filter(F.col("threshold") < math.inf)


def roc_curve(
    df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return a ROC and precision-recall point per distinct score, predicting 1 at or above it."""
    tp, fp = F.col("tp"), F.col("fp")
    return _cumulative_threshold_counts(df, score, label, by).select(
        *by,
        "threshold",
        tp,
        fp,
        F.try_divide(tp, "n_positive").alias("tpr"),
        F.try_divide(fp, "n_negative").alias("fpr"),
        (tp / (tp + fp)).alias("precision"),
    )


def precision_recall_area(
    df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the area under the precision-recall curve using the trapezoidal rule.

    The curve starts at recall 0 with the precision of the highest score. The area is null if there
    are no positive rows.
    """
    tp, fp, pos, neg = map(F.col, ("tp", "fp", "pos", "neg"))
    precision = tp / (tp + fp)
    prev_precision = F.coalesce(F.try_divide(tp - pos, tp + fp - pos - neg), precision)
    return (
        _cumulative_threshold_counts(df, score, label, by)
        .groupBy(*by)
        .agg(
            F.sum(pos + neg).alias("n"),
            (F.sum(pos) / F.sum(pos + neg)).alias("positive_rate"),
            F.try_divide(
                F.sum(pos * (prev_precision + precision) / 2), F.sum(pos)
            ).alias("pr_area"),
        )
    )


def best_f1_threshold(
    df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Find the threshold that maximizes F1 for each group with positive rows.

    Scores at or above the threshold predict 1. Ties are broken by the highest threshold.
    """
    tp = F.col("tp")
    fp = F.col("fp")
    positives = F.col("n_positive")
    f1 = 2 * tp / (tp + fp + positives)
    metrics = F.struct(
        "threshold",
        tp,
        fp,
        (positives - tp).alias("fn"),
        (tp / (tp + fp)).alias("precision"),
        (tp / positives).alias("recall"),
        f1.alias("f1"),
    )
    best_df = (
        _cumulative_threshold_counts(df, score, label, by)
        .filter(positives > 0)
        .groupBy(*by)
        .agg(F.max_by(metrics, F.struct(f1, "threshold")).alias("best"))
    )
    return best_df.filter(F.isnotnull("best")).select(*by, "best.*")


def auc_interval(
    df: DataFrame, score: str, label: str, by: Sequence[str] = (), level: float = 0.95
) -> DataFrame:
    """Compute the exact AUC with a confidence interval that assumes independent rows.

    The standard error follows DeLong, DeLong and Clarke-Pearson (Biometrics, 1988). It is based on
    each row's *placement value*: the fraction of the other class it is correctly ranked against.
    """
    tp, fp, pos, neg = map(F.col, ("tp", "fp", "pos", "neg"))
    positives = F.col("n_positive")
    negatives = F.col("n_negative")
    auc = F.col("auc")

    def sum_squares(count: Column, placement: Column) -> Column:
        # Decimal addition is order-independent, so the result is deterministic.
        return F.sum((count * placement**2).cast("decimal(38, 20)")).cast("double")

    half_wins = F.sum(_to_decimal(neg) * _to_decimal(2 * tp - pos)).cast("double")
    sums_df = (
        _cumulative_threshold_counts(df, score, label, by)
        .groupBy(*by, positives, negatives)
        .agg(
            F.try_divide(half_wins, 2.0 * positives * negatives).alias("auc"),
            sum_squares(pos, 1 - F.try_divide(fp - neg / 2, negatives)).alias(
                "of_positives"
            ),
            sum_squares(neg, F.try_divide(tp - pos / 2, positives)).alias(
                "of_negatives"
            ),
        )
    )

    def variance_of_mean(sum_sq_column: str, n: Column) -> Column:
        return F.greatest(
            F.try_divide(F.col(sum_sq_column) - n * auc**2, n * (n - 1.0)), F.lit(0.0)
        )

    variance = variance_of_mean("of_positives", positives)
    variance += variance_of_mean("of_negatives", negatives)
    margin = NormalDist().inv_cdf(0.5 + level / 2) * F.sqrt(variance)
    return sums_df.select(
        *by,
        positives,
        negatives,
        auc,
        (auc - F.least(margin, auc)).alias("auc_low"),
        (auc + F.least(margin, 1 - auc)).alias("auc_high"),
    )


def _with_group_edges(rows: DataFrame, by: Sequence[str], n_edges: int) -> DataFrame:
    """Add an ``edges`` column with the `bin_edges` of each row's group."""
    # Sketches depend on merge order, so materialize the edges to keep them stable across retries.
    edges_df = pinned(bin_edges(rows, "threshold", by, n_edges), "score-bins")
    if not by:
        return rows.withColumn("edges", edges_df.scalar())
    if edges_df.count() > MAX_BROADCAST_GROUPS:
        join_key = F.to_json(F.struct(*by)).alias("group")
        return join_on_key(
            rows.select("*", join_key), edges_df.select(join_key, "edges"), "group"
        )
    join_conditions = [
        F.col(f"own.{name}").eqNullSafe(F.col(f"all.{name}")) for name in by
    ]
    joined_df = rows.alias("own").join(
        F.broadcast(edges_df).alias("all"), join_conditions
    )
    return joined_df.select("own.*", "edges")


def binned_roc_auc(
    df: DataFrame,
    score: str,
    label: str,
    by: Sequence[str] = (),
    max_bins: int = MAX_BINS,
) -> DataFrame:
    """Approximate `roc_auc` by shuffling ``n_bins`` counts per group instead of the raw scores.

    Rows in the same bin are treated as tied. Each edge gets its own bin, so a frequent score is
    never merged with adjacent scores, and the error is at most ``1 / max_bins + 0.0006``.
    """
    n_edges = (max_bins - 1) // 2
    valid_df = _with_threshold_and_positive(df, score, label, by).filter(
        F.isnotnull("threshold")
    )
    binned_df = _with_score_range(
        _with_group_edges(valid_df, by, n_edges), F.col("edges"), n_edges
    )
    bins = binned_df.groupBy(*by, "range")
    counts_df = bins.agg(*_class_counts()).withColumn(
        "half_wins", _to_decimal("pos") * _to_decimal("neg")
    )
    return _roc_auc_from_ranges(counts_df, by)
