"""Skew-tolerant inner joins on a single join key.

Adaptive query execution splits a skewed partition only when both sides of a join come directly from
a shuffle, which is not the case for chained joins on one key. Hot keys are therefore salted: rows
are distributed across salts in the source with the most rows for that key and replicated to every
salt in the others. Each source is still shuffled once, and the result matches the unsalted joins.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tabwright.operators.keys import Sources, count_rows_by_key, rows_in
from tabwright.runtime import get_shuffle_partitions

HOT_KEY_ROWS = 5_000
ROWS_PER_SALT = 1_000
MAX_HOT_KEYS = 100_000

_HASHED_TYPES = (NumericType, StringType)
_SALT = "_salt"


class HotKey(NamedTuple):
    """A skewed key to distribute over ``salts`` tasks, and the source with the most rows for it.

    A key with zero salts is known to be missing from some source and is excluded from every join.
    """

    value: Any
    source: str
    salts: int


def find_hot_keys(frames: Sources, key: str) -> list[HotKey]:
    """Find keys that would produce at least `HOT_KEY_ROWS` rows in any join, using exact counts.

    Sampling would miss keys that are rare in each source and hot only through join fan-out. At most
    the `MAX_HOT_KEYS` largest are returned, so any other key is under 1 / `MAX_HOT_KEYS` of the
    work, less than one task's share. Such keys are joined unsalted; this affects only performance.
    """
    sources = list(frames)
    # A key still fans out in earlier joins even if it is missing from a later source.
    join_size = math.prod(
        F.greatest(rows_in(name), F.lit(1.0)) for name in sources
    ).alias("work")
    counts_df = count_rows_by_key(frames, key).filter(F.isnotnull(key))
    sizes_df = counts_df.select(key, F.array(*map(rows_in, sources)), join_size)
    hot_keys_df = sizes_df.filter(sizes_df.work >= HOT_KEY_ROWS).orderBy(
        F.desc("work"), key
    )
    # Allow several salts per partition to balance the load when salts hash to the same one.
    max_salts = 4 * get_shuffle_partitions(sizes_df.sparkSession)
    hot_keys = []
    for value, row_counts, joined_rows in hot_keys_df.limit(MAX_HOT_KEYS).collect():
        target_salts = (
            int(min(joined_rows / ROWS_PER_SALT, max(row_counts), max_salts))
            if min(row_counts)
            else 0
        )
        power_of_two = 1 << target_salts.bit_length() >> 1
        hot_keys.append(
            HotKey(value, sources[row_counts.index(max(row_counts))], power_of_two)
        )
    return hot_keys


def _lookup_salt_config(key: str, hot_keys: Sequence[HotKey]) -> Column:
    """Return a hot key's ``source`` and ``salts`` using a few set lookups; null for other keys."""
    keys_by_config = defaultdict(list)
    for value, source, n_salts in hot_keys:
        keys_by_config[source, n_salts].append(value)
    cases = [
        F.when(F.col(key).isin(values), F.struct(F.lit(source), F.lit(n_salts)))
        for (source, n_salts), values in keys_by_config.items()
    ]
    return F.coalesce(*cases).cast("struct<source: string, salts: int>")


def _with_salt(df: DataFrame, source: str, key: str, salt_config: Column) -> DataFrame:
    n_salts = F.col("_spread.salts")
    # Hashing the partition ID spreads out exact duplicates. The salt is independent of row order,
    # so a retried task assigns the same salts as the failed attempt.
    hash_cols = [
        field.name for field in df.schema if isinstance(field.dataType, _HASHED_TYPES)
    ]
    hashed_salt = F.pmod(F.hash(F.spark_partition_id(), *hash_cols), n_salts)
    row_salts = (
        F.when(n_salts.isNull(), F.array(F.lit(0)))
        .when(n_salts == 0, F.array())
        .when(F.col("_spread.source") == source, F.array(hashed_salt))
        .otherwise(F.sequence(F.lit(0), n_salts - 1))
    )
    keyed_df = df.filter(df[key].isNotNull()).withColumn("_spread", salt_config)
    return keyed_df.withColumn(_SALT, F.explode(row_salts)).drop("_spread")


def _check_joinable(frames: Sources, key: str) -> None:
    key_types = {
        name: df.schema[key].dataType.simpleString() for name, df in frames.items()
    }
    if len(set(key_types.values())) > 1:
        raise ValueError(f"The sources disagree on the type of {key}: {key_types}")
    column_counts = Counter(
        name for df in frames.values() for name in df.columns if name != key
    )
    if duplicate_cols := sorted(
        name for name, count in column_counts.items() if count > 1
    ):
        raise ValueError(f"Several sources have the columns {duplicate_cols}.")


def merge_sources(
    frames: Sources, key: str, hot_keys: Sequence[HotKey] | None = None
) -> DataFrame:
    """Inner join all sources on ``key``, keeping a single key column.

    Null and unmatched keys are dropped, and duplicate keys fan out. ``hot_keys`` are detected if
    not provided. No broadcast hint is used, since every source grows with the data.
    """
    _check_joinable(frames, key)
    if hot_keys is None:
        hot_keys = find_hot_keys(frames, key)
    if not hot_keys:
        return reduce(lambda left, right: left.join(right, key), frames.values())
    salt_config = _lookup_salt_config(key, hot_keys)
    salted_dfs = [
        _with_salt(df, source, key, salt_config) for source, df in frames.items()
    ]
    return reduce(lambda left, right: left.join(right, [key, _SALT]), salted_dfs).drop(
        _SALT
    )


def join_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two DataFrames on ``key``; see `merge_sources`."""
    return merge_sources({"left": left, "right": right}, key)
