"""Join helpers for tables with skewed keys or wide rows that contain full document text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.runtime import literal_frame, get_shuffle_partitions
from tabwright.sources.storage import pinned

ROWS_PER_SALT = 128
MAX_HOT_KEYS = 100_000
BROADCAST_BYTES = 32 << 20
_ROW_BYTES = 48
_SALT = "_salt"


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with one row per key; ``how`` is "inner" or "left".

    Rows with a hot key are salted by hashing the ``by`` columns, and the matching lookup row is
    replicated for each salt. Only the `MAX_HOT_KEYS` most frequent keys are salted, so any key
    beyond that limit has less than 1 / `MAX_HOT_KEYS` of all rows. ``rows`` is read twice, first to
    count its keys.
    """
    spark = rows.sparkSession
    key_hash = F.xxhash64(*on)
    counts = (
        rows.groupBy(key_hash.alias("key"))
        .count()
        .filter(F.col("count") > ROWS_PER_SALT)
    )
    hot_keys = counts.orderBy(F.desc("count"), "key").limit(MAX_HOT_KEYS).collect()
    if not hot_keys:
        return rows.join(lookup, list(on), how)
    max_salts = 4 * get_shuffle_partitions(spark)
    salt_counts = [
        (hot_key, min(n // ROWS_PER_SALT + 1, max_salts)) for hot_key, n in hot_keys
    ]
    hot_keys_df = F.broadcast(
        literal_frame(spark, salt_counts, "_hot_key bigint, _salts bigint")
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(hot_keys_df, key_hash == F.col("_hot_key"), "left")
        return with_salt_counts.withColumn(_SALT, salt).drop(*hot_keys_df.columns)

    n_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = add_salt(rows, F.pmod(F.xxhash64(*by), n_salts))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_rows.join(replicated_lookup, [*on, _SALT], how).drop(_SALT)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialised table's uncompressed size is at most `BROADCAST_BYTES`."""
    if df.count() * _ROW_BYTES > BROADCAST_BYTES:
        return False
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_BYTES
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def side_table(df: DataFrame) -> DataFrame:
    """Prepare ``df`` for a join with rows that are expensive to shuffle.

    It is materialised and, if small enough, broadcast to avoid shuffling the other side. Otherwise
    both sides are shuffled, in a way that lets Spark split skewed partitions.
    """
    materialised = pinned(df, "side-table")
    return F.broadcast(materialised) if fits_broadcast(materialised) else materialised
