"""Single-pass estimates from fixed-size sketches, avoiding the shuffles that exact results need.

Each task builds a sketch. The sketches are merged in two stages, first per salt bucket of tasks
(the ``_lane`` column), so that no single task has to merge all of them.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tabwright.functions.numbers import double_array, finite_or_null
from tabwright.operators.keys import Sources
from tabwright.operators.profiling import aggregate_per_column, complete_column_report
from tabwright.runtime import union_all

SALT_BUCKETS = 64
TASKS_PER_LANE = 256

# Standard errors of about 0.6% and 0.3% of the distinct count.
HLL_BITS = 15
THETA_BITS = 17

# The count error is less than 0.04% of the rows.
MAX_TRACKED_KEYS = 10_000

# The rank error is 1 / accuracy plus half a step: 0.06% of the rows.
QUANTILE_ACCURACY = 10_000
QUANTILE_STEPS = 1_000


def _with_salt(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "_lane", F.floor(F.spark_partition_id() / TASKS_PER_LANE) % SALT_BUCKETS
    )


def _hash_column(name: str) -> Column:
    """Hash non-null values so that sketches accept any type and do not skip empty strings."""
    return F.when(F.col(name).isNotNull(), F.xxhash64(name))


def approx_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null count and the approximate distinct count of each column."""

    def build_partial_agg(name: str) -> Column:
        sketch = F.hll_sketch_agg(_hash_column(name), HLL_BITS)
        return F.struct(F.count(name).alias("n"), sketch.alias("sketch")).alias(name)

    def build_final_aggs(field: StructField) -> dict[str, Column]:
        partial_agg = F.col(field.name)
        return {
            "n_values": F.zeroifnull(F.sum(partial_agg["n"])),
            "n_distinct": F.hll_sketch_estimate(F.hll_union_agg(partial_agg["sketch"])),
        }

    partial_df = _with_salt(df).groupBy("_lane").agg(*map(build_partial_agg, columns))
    return aggregate_per_column(partial_df, columns, build_final_aggs)


def _group_keys_by_salt(sources: Sources, key: str) -> GroupedData:
    keys_df = union_all(
        df.select(F.lit(name).alias("source"), key) for name, df in sources.items()
    )
    return _with_salt(keys_df.filter(F.col(key).isNotNull())).groupBy("source", "_lane")


def approx_overlap(sources: Sources, key: str) -> DataFrame:
    """Estimate the distinct non-null key counts and intersection size for each pair of sources."""
    partial_df = _group_keys_by_salt(sources, key).agg(
        F.theta_sketch_agg(_hash_column(key), THETA_BITS).alias("sketch")
    )
    sketches_df = partial_df.agg(
        *(
            F.theta_union_agg(
                F.when(partial_df.source == name, partial_df.sketch), THETA_BITS
            ).alias(name)
            for name in sources
        )
    )
    pairs = []
    for left, right in combinations(sources, 2):
        n_left = F.theta_sketch_estimate(left)
        n_right = F.theta_sketch_estimate(right)
        n_shared = F.theta_sketch_estimate(F.theta_intersection(left, right))
        pairs.append(
            F.struct(
                F.lit(left).alias("left_source"),
                F.lit(right).alias("right_source"),
                n_left.alias("left_keys"),
                n_right.alias("right_keys"),
                F.least(n_shared, n_left, n_right).alias("shared_keys"),
            )
        )
    return sketches_df.select(F.inline(F.array(*pairs)))


def approx_frequent_keys(
    sources: Sources, key: str, min_fraction: float = 0.01
) -> DataFrame:
    """Find the heavy-hitter keys of each source and estimate their row counts.

    The result includes every key that accounts for at least ``min_fraction`` of a source's rows
    with non-null keys, and no key with less than half that fraction.
    """
    if min_fraction < 20 / MAX_TRACKED_KEYS:
        raise ValueError(
            f"Shares below {20 / MAX_TRACKED_KEYS} are lost in the sketch's error."
        )
    partial_df = _group_keys_by_salt(sources, key).agg(
        F.count("*").alias("n"),
        F.call_function(
            "approx_top_k_accumulate", F.col(key), F.lit(MAX_TRACKED_KEYS)
        ).alias("sketch"),
    )
    sketch = F.call_function(
        "approx_top_k_combine", partial_df.sketch, F.lit(MAX_TRACKED_KEYS)
    )
    top_k = F.call_function(
        "approx_top_k_estimate", sketch, F.lit(round(2 / min_fraction))
    )
    top_k_df = partial_df.groupBy("source").agg(
        F.sum("n").alias("source_rows"), top_k.alias("top")
    )
    return (
        top_k_df.select("source", "source_rows", F.inline("top").alias(key, "n_rows"))
        .filter(F.col("n_rows") >= 0.75 * min_fraction * F.col("source_rows"))
        .select("source", key, "source_rows", "n_rows")
    )


def _evenly_spaced_quantiles(value: Column) -> Column:
    """Return approximate quantiles at the midpoints of `QUANTILE_STEPS` equal-frequency bins."""
    midpoints = [(i + 0.5) / QUANTILE_STEPS for i in range(QUANTILE_STEPS)]
    return F.percentile_approx(value, double_array(midpoints), QUANTILE_ACCURACY)


def bin_edges(df: DataFrame, column: str, by: Sequence[str], n_edges: int) -> DataFrame:
    """Compute up to ``n_edges`` ascending ``edges`` per group for roughly equal-frequency bins."""
    salted_groups = _with_salt(df).groupBy(*by, "_lane")
    partial_df = salted_groups.agg(
        F.count(column).alias("n"), _evenly_spaced_quantiles(df[column]).alias("values")
    )
    probabilities = double_array([i / (n_edges + 1) for i in range(1, n_edges + 1)])
    # The exact percentile processes at most `QUANTILE_STEPS` values per salt bucket.
    return (
        partial_df.select(*by, "n", F.explode("values").alias("value"))
        .groupBy(*by)
        .agg(
            F.array_distinct(F.percentile("value", probabilities, F.col("n"))).alias(
                "edges"
            )
        )
    )


def weighted_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    weight_column: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Estimate percentiles of each column's finite values, with ``weight_column`` as row frequency.

    Spark's quantile sketch does not support weights, so the rows for each weight are sketched
    separately and replaced by evenly spaced quantiles, which are then ranked together. This is
    cheap as long as there are few distinct weights. Each ``value`` occurs in the input, or is null
    if the column has no finite values.
    """

    def build_aggs(field: StructField) -> dict[str, Column]:
        finite_value = finite_or_null(F.col(field.name))
        return {
            "n": F.count(finite_value),
            "values": _evenly_spaced_quantiles(finite_value),
        }

    strata_df = aggregate_per_column(
        _with_salt(df), columns, build_aggs, by=[weight_column, "_lane"]
    )
    # Each value represents 1 / `QUANTILE_STEPS` of its stratum; decimals keep the sums exact.
    weighted_count = (F.col("n").cast("decimal(19)") * F.col(weight_column)).alias(
        "rows"
    )
    window = Window.partitionBy("column_name")
    ranked_df = strata_df.select(
        "column_name", weighted_count, F.explode("values").alias("value")
    ).withColumns(
        {
            "reached": F.sum("rows").over(window.orderBy("value")),
            "all": F.sum("rows").over(window),
        }
    )
    map_args = []
    for percentile in percentiles:
        at_or_above = ranked_df.reached * 100 >= ranked_df.all * percentile
        map_args += [F.lit(percentile), F.min(F.when(at_or_above, ranked_df.value))]
    quantiles_df = ranked_df.groupBy("column_name").agg(
        (F.first("all") / QUANTILE_STEPS).cast("bigint").alias("n_finite"),
        F.create_map(*map_args).alias("value_at"),
    )
    return (
        complete_column_report(quantiles_df, columns, counts=["n_finite"])
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .select(
            "column_name", "percent", "n_finite", F.expr("value_at[percent] AS value")
        )
    )
