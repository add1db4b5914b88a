"""Packing documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

Chunks of the same length are interchangeable, so bins are planned for the whole corpus at once from
a histogram of chunk lengths, which has at most ``capacity`` entries. Spark then ranks the chunks of
each length and assigns them to the planned slots.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright.llm.tasks import decode_utf8, map_rows, encode_utf8
from tabwright.llm.vocabulary import ID_BYTES, broadcast_encoder
from tabwright.runtime import literal_frame, get_shuffle_partitions
from tabwright.sources.storage import pinned

CAPACITY = 2048

_SLOTS_SCHEMA = """length bigint, first_rank bigint, end_rank bigint, per_bin bigint,
    first_sequence bigint, first_offset bigint"""


def chunk_documents(
    documents: DataFrame,
    tokenizer: str,
    capacity: int = CAPACITY,
    eos_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``capacity`` tokens.

    Returns one row per chunk: ``key``, piece, start, length and ids (little-endian 32-bit
    integers). ``eos_id`` is appended to each document, so a null or empty text is one token. A
    document is split only if it exceeds ``capacity``, into full chunks and a remainder. Every row
    is a separate document, even with a null or duplicate key. Other columns are ignored.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer)
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
    bytes_per_chunk = capacity * ID_BYTES

    def iter_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = get_encoder()
        for doc_id, text_bytes in rows:
            ids = encoder.ids(decode_utf8(text_bytes)) + eos_bytes
            for chunk_index, byte_offset in enumerate(
                range(0, len(ids), bytes_per_chunk)
            ):
                chunk = ids[byte_offset : byte_offset + bytes_per_chunk]
                yield doc_id, chunk_index, chunk_index * capacity, len(
                    chunk
                ) // ID_BYTES, chunk

    rows = documents.select(F.col(key).alias("key"), encode_utf8(text).alias("text"))
    schema = f"`{key}` {rows.dtypes[0][1]}, piece int, start bigint, length bigint, ids binary"
    return map_rows(rows, iter_chunks, schema)


def find_fullest_bin(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the chunk lengths that best fill one bin, given counts sorted by descending length.

    The longest chunk is always included, since it is the hardest to place later. The rest is a
    subset-sum search: bit s of ``sums`` is set if some of the chunks tried so far add up to s. Long
    chunks are tried first and the search stops at an exact fit, which leaves short chunks to fill
    gaps in later bins.
    """
    longest = next(iter(available))
    free_space = capacity - longest
    mask = (2 << free_space) - 1
    sums, history = 1, []
    for length, count in available.items():
        if length > free_space:
            continue
        for _ in range(count - (length == longest)):
            next_sums = (sums | sums << length) & mask
            if next_sums == sums:
                break
            history.append((length, sums))
            sums = next_sums
        if sums >> free_space:
            break
    combination = Counter([longest])
    remaining = sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        if not previous_sums >> remaining & 1:
            combination[length] += 1
            remaining -= length
    return combination


def plan_bins(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield ``(length combination, bin count)`` pairs that together cover all chunks.

    A combination remains the fullest while enough of its chunks are left, so all its bins are
    allocated in one step. For some length, each step leaves too few chunks for another such bin
    and at least halves the count, so the bound on the number of combinations depends only on
    ``capacity``.
    """
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    available = dict(sorted(counts.items(), reverse=True))
    while available:
        combination = find_fullest_bin(available, capacity)
        n_bins = min(available[length] // n for length, n in combination.items())
        for length, n in combination.items():
            available[length] -= n * n_bins
            if not available[length]:
                del available[length]
        yield combination, n_bins


def _assign_slots(counts: Mapping[int, int], capacity: int) -> Iterator[tuple]:
    """Yield slots that map a rank range of same-length chunks to consecutive bins."""
    next_rank, sequence_id = Counter(), 0
    for combination, n_bins in plan_bins(counts, capacity):
        offset = 0
        for length, n in combination.items():
            yield length, next_rank[length], next_rank[
                length
            ] + n * n_bins, n, sequence_id, offset
            next_rank[length] += n * n_bins
            offset += n * length
        sequence_id += n_bins


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Rank the chunks of each length from 0, salting to spread common lengths across all tasks."""
    # Several salts per partition even out the load when salts hash to the same partition.
    n_salts = 4 * get_shuffle_partitions(chunks.sparkSession)
    salted = chunks.withColumn("share", F.pmod(F.xxhash64("number"), F.lit(n_salts)))
    counts = salted.groupBy("length", "share").count()
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col(
        "count"
    )
    offsets = counts.select("length", "share", offset.alias("before"))
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "share").orderBy("number")) - 1
    )
    return salted.join(offsets, ["length", "share"]).withColumn(
        "rank", F.col("before") + local_rank
    )


def pack_chunks(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign every row a ``sequence_id`` and an ``offset``, based on its ``length`` column.

    Sequences are numbered from 0, have no gaps and hold at most ``capacity`` tokens. Duplicate rows
    each get their own slot, and empty input produces empty output. Slot assignment among chunks of
    equal length depends on input order. All columns are preserved, except that existing
    ``sequence_id`` and ``offset`` columns are replaced.
    """
    payload = chunks.drop("sequence_id", "offset")
    numbered = payload.select(
        F.struct("*").alias("piece"),
        "length",
        F.monotonically_increasing_id().alias("number"),
    )
    materialised = pinned(numbered, "pieces")
    # Collecting capacity + 1 distinct lengths is enough for `plan_bins` to reject invalid input.
    counts = dict(materialised.groupBy("length").count().limit(capacity + 1).collect())
    slots = literal_frame(
        chunks.sparkSession, list(_assign_slots(counts, capacity)), _SLOTS_SCHEMA
    )
    joined = _rank_within_length(materialised).join(F.broadcast(slots), "length")
    return joined.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV per_bin AS sequence_id",
        "first_offset + (rank - first_rank) % per_bin * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and the ``offsets`` where attention resets."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(
        chunks["ids"], F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    return packed.groupBy("sequence_id").agg(
        ids.alias("ids"), chunks["offset"].alias("offsets")
    )
