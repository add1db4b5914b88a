"""Jobs that assign labelled samples to train/test splits and cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.operators import split
from tabwright.operators.profiling import class_balance
from tabwright.plans.reports import publish
from tabwright.plans.samples import read_valid_samples, user_split
from tabwright.schema import KEY, LABEL
from tabwright.sources.storage import new_temp_path
from tabwright.sources.tables import read_table


def random_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the samples by row into about 80% training and 20% test, and report the sizes.

    Rows are assigned by a seeded hash of ``sample_id``, so the split is independent of file layout.
    """
    split_df = split.assign_splits(
        read_table(spark, data_dir, "labelled_samples"), key="sample_id"
    )
    publish(
        {"split_sizes": class_balance(split_df, "side")},
        output or new_temp_path(spark, "split"),
    )
    return split_df.select("sample_id", LABEL, "side")


def split_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the samples 80/20 by a hash of the user ID, so no user appears in both splits."""
    split_df = split.assign_splits(
        read_table(spark, data_dir, "labelled_samples"), key=KEY
    )
    return split_df.select("sample_id", KEY, "bucket", "side")


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to five folds, keeping each user's rows in the same fold."""
    train, _ = user_split(spark, data_dir)
    return split.assign_folds(train, key=KEY).select("sample_id", KEY, "fold")


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, user counts and class balance per split, as a check before training."""
    user_label_counts = read_valid_samples(spark, data_dir).groupBy(KEY, LABEL).count()
    counts = (
        split.assign_splits(user_label_counts, key=KEY)
        .groupBy("side", LABEL)
        .agg(F.sum("count").alias("n"), F.count("*").alias("n_users"))
        .withColumn("side_rows", F.sum("n").over(Window.partitionBy("side")))
    )
    return counts.withColumn("fraction", counts.n / counts.side_rows)
