"""Profile a merged table from its sources, without materializing the join.

Duplicate keys fan out in a join, so the merged table can be far larger than all its sources. Each
source row appears once per combination of matching rows in the other sources. Weighting the row by
that fan-out gives the same statistics without producing the joined rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.numbers import is_nan
from tabwright.operators.keys import Sources, count_rows_by_key, merged_row_count
from tabwright.operators.merge import find_hot_keys, merge_sources
from tabwright.operators.profiling import (
    STATISTICS,
    describe_columns,
    complete_column_report,
    with_fraction,
)
from tabwright.operators.sketches import weighted_quantiles
from tabwright.runtime import literal_frame, union_all


def _get_other_sources(frames: Sources, source: str) -> dict[str, DataFrame]:
    return {name: df for name, df in frames.items() if name != source}


def _map_columns_to_sources(frames: Sources) -> dict[str, str]:
    """Map each merged column to its source; the join key maps to the first source."""
    source_by_column: dict[str, str] = {}
    for source, df in frames.items():
        for name in df.columns:
            source_by_column.setdefault(name, source)
    return source_by_column


def count_label_matches(frames: Sources, key: str, label: str) -> DataFrame:
    """Return the row count ``n`` per key and label, with the key's row count in each other source.

    Both sides are aggregated before the join, so hot keys do not cause skew.
    """
    source = _map_columns_to_sources(frames)[label]
    label_counts_df = frames[source].groupBy(key, label).agg(F.count("*").alias("n"))
    match_counts_df = count_rows_by_key(_get_other_sources(frames, source), key)
    return label_counts_df.join(match_counts_df, key, "left").fillna(
        0, match_counts_df.columns[1:]
    )


def merged_class_balance(frames: Sources, key: str, label: str) -> DataFrame:
    """Compute `class_balance` for the merged table."""
    fanout = merged_row_count(
        _get_other_sources(frames, _map_columns_to_sources(frames)[label])
    )
    matched_df = count_label_matches(frames, key, label).filter(fanout > 0)
    return with_fraction(
        matched_df.groupBy(label).agg(F.sum(F.col("n") * fanout).alias("n"))
    )


def _count_merged_missing(frames: Sources, key: str) -> DataFrame:
    """Return ``n_rows``, ``n_nan`` and ``n_null`` for each merged column."""
    count_conditions = {source: {} for source in frames}
    reports = []
    for name, source in _map_columns_to_sources(frames).items():
        df = frames[source]
        fanout = merged_row_count(_get_other_sources(frames, source))
        missing_checks = {
            "n_nan": is_nan(df[name], df.schema[name].dataType),
            "n_null": df[name].isNull(),
        }
        agg_exprs = [F.zeroifnull(F.sum(merged_row_count(frames))).alias("n_rows")]
        for metric, condition in missing_checks.items():
            count_conditions[source][f"{metric}_{name}"] = condition
            agg_exprs.append(
                F.zeroifnull(F.sum(F.col(f"{metric}_{name}") * fanout)).alias(metric)
            )
        reports.append(F.struct(F.lit(name).alias("column_name"), *agg_exprs))
    counts_df = count_rows_by_key(frames, key, count_conditions).filter(
        F.col(key).isNotNull()
    )
    return counts_df.agg(F.array(*reports).alias("reports")).select(F.inline("reports"))


def merged_missing_counts(frames: Sources, key: str) -> DataFrame:
    """Compute `missing_counts` for the merged table."""
    return _count_merged_missing(frames, key).drop("n_rows")


def build_weighted_rows(frames: Sources, key: str, columns: Sequence[str]) -> DataFrame:
    """Return source rows with a ``weight`` that reproduces each column's merged distribution.

    Each row has values for its own source's ``columns`` and nulls elsewhere. Its join fan-out is
    decomposed into powers of two, with one output row for each. This leaves at most 63 distinct
    weights, so unweighted aggregates can be computed per weight and pooled afterwards.
    """
    source_by_column = _map_columns_to_sources(frames)
    sources = list(dict.fromkeys(source_by_column[name] for name in columns))
    union_df = union_all(
        frames[source].select(
            key,
            F.lit(source_index).alias("_source"),
            *(c for c in columns if source_by_column[c] == source),
        )
        for source_index, source in enumerate(sources)
    )
    counts_df = count_rows_by_key(frames, key).filter(merged_row_count(frames) > 0)
    hot_keys = find_hot_keys({"rows": union_df}, key)
    joined_df = merge_sources({"rows": union_df, "counts": counts_df}, key, hot_keys)

    fanouts = F.array(
        *(merged_row_count(_get_other_sources(frames, source)) for source in sources)
    )
    fanout = F.get(fanouts, "_source")
    bit = F.col("_bit")
    bit_positions = F.sequence(F.lit(0), F.length(F.bin(fanout)) - 1)
    return (
        joined_df.withColumn("_bit", F.explode(bit_positions))
        .filter(F.bit_get(fanout, bit) == 1)
        .select(*columns, F.pow(2, bit).cast("bigint").alias("weight"))
    )


def describe_merged(frames: Sources, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute `describe_columns` for the merged table."""
    stats_by_weight_df = describe_columns(
        build_weighted_rows(frames, key, columns), by=["weight"]
    )
    n = F.col("n_finite")
    mean = F.col("mean")
    weight = F.col("weight")
    # Each window partition has only one row per weight.
    window = Window.partitionBy("column_name")
    overall_mean = F.try_divide(
        F.sum(mean * n * weight).over(window), F.sum(n * weight).over(window)
    )
    # Use centered sums of squares to keep precision when the variance is small relative to the mean.
    ss_within = F.zeroifnull(F.col("stddev") ** 2 * (n - 1))
    ss_between = (mean - F.col("overall")) ** 2 * n
    n_finite = F.sum(n * weight)
    pooled_df = (
        stats_by_weight_df.withColumn("overall", overall_mean)
        .groupBy("column_name")
        .agg(
            F.sum(F.col("n") * weight).alias("n"),
            n_finite.alias("n_finite"),
            F.first("overall").alias("mean"),
            F.sqrt(
                F.try_divide(F.sum((ss_within + ss_between) * weight), n_finite - 1)
            ).alias("stddev"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
        )
    )
    return complete_column_report(pooled_df, columns, counts=["n", "n_finite"])


def profile_merged(frames: Sources, key: str, numeric_cols: Sequence[str]) -> DataFrame:
    """Compute `profile_columns` for the merge of typed sources; strings never count as NaN."""
    dtypes = [
        (name, dict(frames[source].dtypes)[name])
        for name, source in _map_columns_to_sources(frames).items()
    ]
    missing_df = _count_merged_missing(frames, key)
    dtypes_df = literal_frame(
        missing_df.sparkSession, dtypes, "column_name string, dtype string"
    )
    stats_df = describe_merged(frames, key, numeric_cols)
    n_nan = (
        F.when(F.col("dtype") == "string", 0).otherwise(F.col("n_nan")).alias("n_nan")
    )
    profile_df = dtypes_df.join(missing_df, "column_name").join(
        stats_df, "column_name", "left"
    )
    return profile_df.select(
        *dtypes_df.columns, "n_rows", "n_null", n_nan, "n_finite", *STATISTICS
    )


def merged_quantiles(
    frames: Sources, key: str, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of merged numeric columns; see `weighted_quantiles`."""
    return weighted_quantiles(
        build_weighted_rows(frames, key, columns), columns, "weight", percentiles
    )
