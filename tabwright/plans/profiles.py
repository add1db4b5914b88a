"""Profiling jobs for the merged and labelled samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.numbers import is_binary
from tabwright.operators import merged_profile
from tabwright.operators.profiling import STATISTICS, count_values, profile_columns
from tabwright.operators.sketches import approx_cardinality
from tabwright.plans.samples import read_typed_sources
from tabwright.schema import BASE_FEATURES, EXPECTED_VALUES, KEY, LABEL, USER_ROLES
from tabwright.sources.tables import read_sources, read_table

PERCENTS = (1, 25, 50, 75, 99)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and fraction of merged samples in each class."""
    return merged_profile.merged_class_balance(
        read_typed_sources(spark, data_dir), KEY, LABEL
    )


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count NaN and null values in every column of the merged table, before casting."""
    return merged_profile.merged_missing_counts(read_sources(spark, data_dir), KEY)


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min and max of the merged numeric features."""
    return merged_profile.describe_merged(
        read_typed_sources(spark, data_dir), KEY, USER_ROLES.numeric
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail percentiles of the merged numeric features."""
    sources = read_typed_sources(spark, data_dir)
    return merged_profile.merged_quantiles(sources, KEY, USER_ROLES.numeric, PERCENTS)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate base column cardinalities to distinguish key, categorical and numeric columns."""
    return approx_cardinality(
        read_table(spark, data_dir, "base_features"), (KEY, *BASE_FEATURES)
    )


def value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each value of the low-cardinality columns and flag whether it is expected."""
    counts = count_values(
        read_table(spark, data_dir, "labelled_samples"), list(EXPECTED_VALUES)
    )
    is_expected = F.lit(False)
    for name, domain in EXPECTED_VALUES.items():
        is_expected |= (counts.column_name == name) & counts.value.isin(
            *map(str, domain)
        )
    return counts.withColumn("expected", counts.value.isNotNull() & is_expected)


def describe_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing-value counts and summary statistics per label and numeric feature."""
    samples = read_table(spark, data_dir, "labelled_samples").select(
        LABEL, *USER_ROLES.numeric
    )
    n_missing = (F.col("n_rows") - F.col("n_finite")).alias("n_missing")
    profile = profile_columns(samples, USER_ROLES.numeric, by=[LABEL])
    return profile.select(LABEL, "column_name", "n_finite", n_missing, *STATISTICS)


def class_balance_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance for each combination of the two low-cardinality features."""
    samples = read_table(spark, data_dir, "labelled_samples").filter(
        is_binary(F.col(LABEL))
    )
    class_counts = samples.groupBy("feature_2", "feature_6", LABEL).count()
    n = F.sum("count")
    n_positive = F.sum(F.col("count") * F.col(LABEL))
    category_stats = class_counts.groupBy("feature_2", "feature_6").agg(
        n.alias("n"),
        n_positive.alias("n_positive"),
        (n_positive / n).alias("positive_rate"),
    )
    return category_stats.withColumn(
        "fraction", category_stats.n / class_counts.agg(n).scalar()
    )
