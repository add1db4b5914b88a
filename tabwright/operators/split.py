"""Deterministic train/test splits and cross-validation folds.

With a key, each row is assigned by a hash of that key alone, so all rows of an entity stay
together. Without one, the whole row is hashed, and exact duplicates are assigned independently.
In both cases the assignment is the same for any partitioning and on any cluster.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.hashing import md5_bucket
from tabwright.runtime import SEED, get_shuffle_partitions

TRAIN, TEST = "train", "test"
WEIGHTS = (0.8, 0.2)
BUCKETS = 10_000
FOLDS = 5
COPY = "_copy"
COPIES_PER_TASK = 10_000


def add_duplicate_index(df: DataFrame) -> DataFrame:
    """Add `COPY`, a 0-based index within each set of duplicates that makes every row unique.

    Duplicates are counted and then exploded back into rows. A very frequent row is exploded in
    chunks across many tasks to avoid skew.
    """
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    chunk_size = F.lit(COPIES_PER_TASK)
    last_index = F.col("_n") - 1
    overflow_df = counts_df.filter(last_index >= chunk_size).withColumn(
        "_from", F.explode(F.sequence(chunk_size, last_index, chunk_size))
    )
    overflow_df = overflow_df.repartition(
        get_shuffle_partitions(df.sparkSession), F.xxhash64(*overflow_df.columns)
    )
    chunks_df = counts_df.withColumn("_from", F.lit(0)).unionByName(overflow_df)
    indices = F.sequence("_from", F.least(F.col("_from") + chunk_size - 1, last_index))
    return chunks_df.select(*df.columns, F.explode(indices).alias(COPY))


def _with_random_bucket(df: DataFrame, name: str, choices: int, seed: int) -> DataFrame:
    bucket = F.pmod(
        F.xxhash64(F.lit(f"{name}-{seed}"), *df.columns, COPY), F.lit(choices)
    )
    return add_duplicate_index(df).withColumn(name, bucket.cast("int")).drop(COPY)


def assign_splits(
    df: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    seed: int = SEED,
    key: str | None = None,
) -> DataFrame:
    """Add a hash ``bucket`` below `BUCKETS` and its split, ``side``; both are null for null keys."""
    train_weight, test_weight = weights
    if min(weights) < 0 or train_weight + test_weight == 0:
        raise ValueError(
            f"The weights must be non-negative and not both zero: {weights}"
        )
    if key is None:
        bucketed_df = _with_random_bucket(df, "bucket", BUCKETS, seed)
    else:
        bucketed_df = df.withColumn("bucket", md5_bucket(df[key], seed, BUCKETS))
    cutoff = round(BUCKETS * train_weight / (train_weight + test_weight))
    return bucketed_df.withColumn(
        "side", F.get(F.lit([TRAIN, TEST]), (bucketed_df.bucket >= cutoff).cast("int"))
    )


def separate_splits(assigned_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into training and test sets by its ``side`` column."""
    train_df, test_df = (
        assigned_df.filter(F.col("side") == split) for split in (TRAIN, TEST)
    )
    return train_df.drop("bucket", "side"), test_df.drop("bucket", "side")


def split_train_test(
    df: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    seed: int = SEED,
    key: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return disjoint, unstratified training and test sets. Rows with a null key are dropped."""
    return separate_splits(assign_splits(df, weights, seed, key))


def assign_folds(
    df: DataFrame, folds: int = FOLDS, seed: int = SEED, key: str | None = None
) -> DataFrame:
    """Add a 0-based ``fold``, assigned independently of the train/test split for the same seed."""
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {folds}.")
    if key is None:
        return _with_random_bucket(df, "fold", folds, seed)
    return df.withColumn("fold", md5_bucket(df[key], f"fold-{seed}", folds))
