"""Operators for incremental batches: incremental joins and deduplication of redelivered rows."""

import math
from collections.abc import Iterator, Mapping
from functools import partial, reduce
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.operators.keys import Sources
from tabwright.operators.merge import merge_sources
from tabwright.runtime import run_together, union_all
from tabwright.sources.storage import pinned

# The Bloom filter has at most this many 16-byte rows, regardless of the number of keys.
FILTER_WORDS = 1 << 21
KEYS_PER_WORD = 5

KEY_HASH = "key_hash"


def prefilter(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is in ``wanted``, plus some false positives, without shuffling ``df``.

    Uses a Bloom filter stored as a table of 64-bit words, where each key sets three bits in one
    word. At `KEYS_PER_WORD` keys per word, the false positive rate is 1%.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    # Only the lowest six bits of the shift amount are used, so no masking is needed.
    bit_positions = (
        F.shiftright(key_hash, offset).cast("int") for offset in (40, 46, 52)
    )
    one = F.lit(1).cast("bigint")
    bitmask = reduce(
        lambda left, right: left.bitwiseOR(right),
        (F.call_function("shiftleft", one, position) for position in bit_positions),
    )
    bloom_df = wanted.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(F.broadcast(bloom_df), might_contain, "left_semi")


def _split_by_hash_range(df: DataFrame, key: str, n_ranges: int) -> list[DataFrame]:
    """Split ``df`` into equal-width key hash ranges, using its `KEY_HASH` column if present."""
    if n_ranges == 1:
        return [df.drop(KEY_HASH)]
    key_hash = F.col(KEY_HASH) if KEY_HASH in df.columns else F.xxhash64(key)
    bounds = ((i << 64) // max(n_ranges, 1) - (1 << 63) for i in range(n_ranges + 1))
    predicates = (key_hash.between(start, end - 1) for start, end in pairwise(bounds))
    return [df.filter(predicate).drop(KEY_HASH) for predicate in predicates]


def prefilter_history(
    history: DataFrame, wanted: DataFrame, key: str, n_keys: int | None = None
) -> DataFrame:
    """Apply `prefilter` for any number of keys, materializing the result to avoid recomputation.

    The hash space is split into enough ranges to keep each Bloom filter sparse, and the ranges are
    processed sequentially. An input stored sorted by a `KEY_HASH` column is still read only once.
    ``n_keys`` is the row count of ``wanted`` and is computed if not provided.
    """
    if n_keys is None:
        n_keys = wanted.count()
    n_ranges = math.ceil(n_keys / (FILTER_WORDS * KEYS_PER_WORD))
    filtered_dfs = [history.drop(KEY_HASH).limit(0)]
    for history_df, keys_df in zip(
        *(_split_by_hash_range(df, key, n_ranges) for df in (history, wanted))
    ):
        filtered_dfs.append(pinned(prefilter(history_df, keys_df, key), "history"))
    return union_all(filtered_dfs)


def merge_increment(
    history: Sources,
    new: Sources,
    key: str,
    new_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return the rows that each source's ``new`` rows add to the inner join of ``history``.

    A historical row is needed only if another source has a new row with the same key. The remaining
    history is scanned once and never shuffled, even for a hot key that grows in a single source.
    ``new_counts`` is the number of new rows with a non-null key per source, computed if omitted.
    """
    if new_counts is None:
        new_counts = {
            name: df.filter(F.isnotnull(key)).count() for name, df in new.items()
        }
    # Avoid scanning batches that have no non-null keys.
    new = {name: df if new_counts[name] else df.limit(0) for name, df in new.items()}

    def build_join_input(source: str) -> DataFrame:
        other_sources = [name for name in new if name != source]
        other_new_df = union_all(new[name] for name in other_sources).filter(
            F.isnotnull(key)
        )
        n_other_rows = sum(new_counts[name] for name in other_sources)
        history_df = prefilter_history(history[source], other_new_df, key, n_other_rows)
        new_df = new[source].drop(KEY_HASH).withColumn(f"_new_{source}", F.lit(True))
        return union_all([new_df, history_df])

    spark = next(iter(new.values())).sparkSession
    frames = dict(
        zip(
            new,
            run_together(spark, [partial(build_join_input, source) for source in new]),
        )
    )
    is_new_cols = [f"_new_{source}" for source in new]
    return (
        merge_sources(frames, key).filter(F.coalesce(*is_new_cols)).drop(*is_new_cols)
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key in a table or stream, assuming rows that share a key are identical."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    # Spark does no map-side deduplication on streams, so every duplicate would otherwise be
    # shuffled to the task that holds its key's state.
    pre_deduped_df = (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    )
    return pre_deduped_df.dropDuplicates([key])
