"""Jobs that join the three loaded sources on the user key and report join diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators import keys, sketches
from tabwright.operators.merge import join_on_key
from tabwright.operators.merged_profile import count_label_matches
from tabwright.operators.profiling import with_fraction
from tabwright.plans.samples import merge_typed, read_typed_sources, cast_source
from tabwright.schema import KEY, LABEL
from tabwright.sources.tables import read_sources, read_table


def join_feature_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the raw base and extra features, whether or not the user has a label."""
    sources = read_sources(spark, data_dir)
    return join_on_key(sources["base"], sources["extra"], KEY)


def merge_typed_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all three sources into typed samples. Failed casts become null and the row is kept."""
    return merge_typed(read_sources(spark, data_dir))


def audit_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit both joins, reporting their shapes and whether both sides contain the same users."""
    return keys.audit_merge(read_sources(spark, data_dir), KEY)


def shape_and_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, columns and types of each source and each join result."""
    sources = read_sources(spark, data_dir)
    stages = {name: [name] for name in sources}
    stages.update(features=["base", "extra"], merged=list(sources))
    return keys.stage_report(sources, KEY, stages)


def unmatched_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users dropped by the joins, with their row count in each source."""
    return keys.find_unmatched_keys(read_sources(spark, data_dir), KEY)


def repeated_user_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List user keys duplicated in any source, with the number of merged rows each produces."""
    return keys.find_duplicate_keys(read_sources(spark, data_dir), KEY)


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users labelled both 0 and 1, with their latest label. Ties resolve to 1."""
    label = F.col(LABEL)
    labels = cast_source(read_table(spark, data_dir, "user_labels"))
    last_negative_at, last_positive_at = (
        F.max(F.when(label == value, F.col("loaded_at"))) for value in (0, 1)
    )
    return (
        labels.filter(F.isnotnull(KEY))
        .groupBy(KEY)
        .agg(
            F.count_if(label == 0).alias("n_negative"),
            F.count_if(label == 1).alias("n_positive"),
            (last_positive_at >= last_negative_at).cast("int").alias("latest_label"),
        )
        .filter((F.col("n_negative") > 0) & (F.col("n_positive") > 0))
    )


def merge_loss_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count label rows per class by join outcome: kept, or the reason they were dropped."""
    in_base = keys.rows_in("base") > 0
    in_extra = keys.rows_in("extra") > 0
    join_outcome = (
        F.when(F.isnull(KEY), "null_key")
        .when(in_base & in_extra, "kept")
        .when(in_extra, "no_base")
        .when(in_base, "no_extra")
        .otherwise("no_features")
    )
    label_matches = count_label_matches(read_typed_sources(spark, data_dir), KEY, LABEL)
    counts = label_matches.groupBy(LABEL, join_outcome.alias("fate")).agg(
        F.sum("n").alias("n")
    )
    return with_fraction(counts, within=[LABEL])


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user counts and overlap for each pair of sources, without shuffling IDs."""
    overlap = sketches.approx_overlap(read_sources(spark, data_dir), KEY)
    return overlap.toDF(*(name.replace("_keys", "_users") for name in overlap.columns))


def approx_hot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hot keys: users with at least 1% of a source's rows, which skew joins and training."""
    return sketches.approx_frequent_keys(read_sources(spark, data_dir), KEY)
