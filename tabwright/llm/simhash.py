"""Near-duplicate detection using SimHash fingerprints indexed by per-segment bit counts.

Each fingerprint maps to a point whose coordinates are the set-bit counts of its segments. Flipping
a bit changes one coordinate by one, so Manhattan distance is a lower bound on Hamming distance.
A grid range join finds candidate pairs within that bound, which are then verified by fingerprint.
"""

from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tabwright.llm.components import connected_components
from tabwright.llm.joins import side_table, salted_join
from tabwright.llm.tasks import apply_value_udf, encode_utf8
from tabwright.sources.storage import pinned

BITS = 64
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 16_384
# Shuffling one point into a grid costs roughly as much as this many pairwise comparisons.
_COMPARISONS_PER_ROW = 50
# With a single colour (bit group), texts that only share a passage would cause skewed cells.
_GRID_COLOURS = range(2, 13)


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash near-duplicate detection.

    ``shingle_words`` and ``max_distance`` determine the result; the others only affect performance.
    Increasing ``segments`` or ``grid_colours`` (bit groups per grid) gives finer cells, though the
    latter requires more grids. By default, `choose_grid_colours` balances this trade-off for the
    corpus size. Cells with more than ``tile_rows`` points are searched in tiles.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segments: int = 32
    grid_colours: int | None = None
    tile_rows: int = 512

    def __post_init__(self):
        if self.segments not in (2, 4, 8, 16, 32):
            raise ValueError("segments must be a power of two from 2 to 32.")


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> BITS - 1 << BITS)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    hash_bytes = np.fromiter(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hash_bytes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hash_bytes[start : start + _SHINGLE_BATCH_SIZE]).reshape(
            -1, BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hash_bytes)).view("<i8")[0])


def simhash_fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of each text as a bigint.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, including duplicate
    shingles. ASCII letters are lowercased and words are split on ASCII whitespace. A text with
    fewer than ``shingle_words`` words forms one shingle. Null or blank text has fingerprint zero.
    """
    return apply_value_udf(
        partial(_compute_simhash, shingle_words=shingle_words),
        encode_utf8(text),
        "bigint",
    )


def segment_counts(fingerprint: Column, n_segments: int) -> Column:
    """Map a fingerprint to a point by replacing each segment with its set-bit count in unary.

    Each output bit encodes one threshold test (count > 0, count > 1, ...), so the Manhattan
    distance between two points equals the number of bits that differ between their encodings.
    """
    width = BITS // n_segments
    unary_codes = F.lit([(1 << count) - 1 for count in range(width + 1)]).cast(
        "array<bigint>"
    )
    coordinates = []
    for offset in range(0, BITS, width):
        segment = F.shiftrightunsigned(fingerprint, offset).bitwiseAND((1 << width) - 1)
        coordinates.append(F.shiftleft(unary_codes[F.bit_count(segment)], offset))
    return reduce(lambda point, coordinate: point.bitwiseOR(coordinate), coordinates)


def choose_grid_colours(n_points: int, settings: SimHashSettings) -> int:
    """Return the lowest-cost ``grid_colours`` value for ``n_points`` distinct fingerprints.

    In a fixed grid, random collisions grow quadratically with corpus size. Finer cells keep their
    cost close to the shuffle cost: by default, a million points use 10 grids and 50 billion use 84.
    """
    width = BITS // settings.segments
    distance = settings.max_distance
    p_same_point = (comb(2 * width, width) / 4**width) ** settings.segments

    def estimate_cost_per_point(colours: int) -> float:
        p_same_cell = p_same_point ** (colours / (colours + distance))
        return comb(colours + distance, colours) * (
            _COMPARISONS_PER_ROW + n_points * p_same_cell
        )

    return min(_GRID_COLOURS, key=estimate_cost_per_point)


def build_grid_masks(settings: SimHashSettings) -> list[int]:
    """Build one bitmask per grid so that points within ``max_distance`` share at least one cell.

    Bits are assigned round-robin to ``max_distance + grid_colours`` groups (colours). Each unit of
    distance flips one bit, so nearby points agree on at least ``grid_colours`` groups. There is a
    grid for every such combination, so neighbouring cells never need to be searched.
    """
    n_colours = settings.max_distance + settings.grid_colours
    masks = [
        sum(1 << bit for bit in range(colour, BITS, n_colours))
        for colour in range(n_colours)
    ]
    return [
        _to_signed_int64(sum(subset))
        for subset in combinations(masks, settings.grid_colours)
    ]


def _assign_grid_cells(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Assign each point a cell and ``part`` per grid, splitting oversized cells into ``parts``."""
    masks = F.lit(build_grid_masks(settings)).cast("array<bigint>")
    exploded = fingerprints.select(
        "fingerprint", "point", F.posexplode(masks).alias("grid", "walls")
    )
    cells = exploded.withColumn("cell", F.col("point").bitwiseAND(F.col("walls"))).drop(
        "walls"
    )
    n_parts = F.ceil(F.count("*") / settings.tile_rows).cast("int").alias("parts")
    oversized_cells = side_table(
        cells.groupBy("grid", "cell").agg(n_parts).filter("parts > 1")
    )
    cells_with_parts = cells.join(oversized_cells, ["grid", "cell"], "left").fillna(
        {"parts": 1}
    )
    return cells_with_parts.withColumn(
        "part", F.pmod(F.hash("fingerprint"), F.col("parts"))
    )


def find_similar_pairs(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return all ``(low, high)`` pairs of distinct fingerprints within ``max_distance`` bits."""
    distinct = fingerprints.select("fingerprint").distinct()
    point = segment_counts(F.col("fingerprint"), settings.segments)
    points = pinned(distinct.withColumn("point", point), "points")
    if settings.grid_colours is None:
        settings = replace(
            settings, grid_colours=choose_grid_colours(points.count(), settings)
        )
    cells = _assign_grid_cells(points, settings)
    # Each tile pairs two parts of a cell, which bounds the number of points a task compares.
    j_values = F.sequence("part", F.col("parts") - 1)
    i_values = F.sequence(F.lit(0), "part")
    payload = F.struct("point", "fingerprint")
    left = cells.select(
        "grid",
        "cell",
        F.col("part").alias("i"),
        F.explode(j_values).alias("j"),
        payload,
    )
    right = cells.select(
        "grid", "cell", F.explode(i_values).alias("i"), F.col("part"), payload
    )
    join_keys = ["grid", "cell", "i", "j"]
    candidates = left.toDF(*join_keys, "a").join(right.toDF(*join_keys, "b"), join_keys)

    def hamming_distance(field: str) -> Column:
        return F.bit_count(F.col(f"a.{field}").bitwiseXOR(F.col(f"b.{field}")))

    in_range = candidates.filter(hamming_distance("point") <= settings.max_distance)
    verified = in_range.filter(hamming_distance("fingerprint") <= settings.max_distance)
    # A pair may share a cell in several grids; deduplicate by keeping only the first such grid.
    differing_bits = F.col("a.point").bitwiseXOR(F.col("b.point"))
    shared_grids = [
        F.when(differing_bits.bitwiseAND(mask) == 0, grid)
        for grid, mask in enumerate(build_grid_masks(settings))
    ]
    unique_pairs = verified.filter("i < j OR a.fingerprint < b.fingerprint")
    unique_pairs = unique_pairs.filter(F.col("grid") == F.coalesce(*shared_grids))
    pair_cols = "a.fingerprint", "b.fingerprint"
    return unique_pairs.select(
        F.least(*pair_cols).alias("low"), F.greatest(*pair_cols).alias("high")
    )


def _with_representatives(
    documents: DataFrame, member: Column, text: str, settings: SimHashSettings
):
    """Return each row's member, fingerprint and leader (the smallest member of its group)."""
    fingerprint = simhash_fingerprint(text, settings.shingle_words).alias("fingerprint")
    members = pinned(
        documents.select(member.alias("member"), fingerprint), "fingerprints"
    )
    roots = connected_components(find_similar_pairs(members, settings)).toDF(
        "fingerprint", "root"
    )
    min_members = members.groupBy("fingerprint").agg(F.min("member").alias("smallest"))
    components = min_members.join(roots, "fingerprint", "left")
    components = pinned(
        components.withColumn("root", F.coalesce("root", "fingerprint")), "classes"
    )
    representatives = components.groupBy("root").agg(F.min("smallest").alias("leader"))
    lookup = salted_join(
        components, representatives, ["root"], by=["fingerprint"]
    ).select("fingerprint", "leader")
    return salted_join(members, lookup, ["fingerprint"], by=["member"])


def find_near_duplicate_groups(
    documents: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, fingerprint and component_id (its component's smallest key).

    Fingerprints are deduplicated before the search, so exact duplicates generate no pairs. Null and
    empty texts have fingerprint zero and are matched normally. Duplicate rows are preserved. Null
    keys are ignored for component_id, which is null if all keys in a group are null. Other columns
    are ignored.
    """
    grouped = _with_representatives(documents, F.col(key), text, settings)
    component_id = F.col("leader").alias("component_id")
    return grouped.select(F.col("member").alias(key), "fingerprint", component_id)


def drop_near_duplicates(
    documents: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest key in each near-duplicate group, with all its columns.

    Null keys sort last, and ties are broken by text hash. If both key and text are identical, an
    arbitrary row is kept.
    """
    member = F.struct(
        F.col(key).isNull().alias("unnamed"),
        F.col(key).alias("key"),
        F.xxhash64(encode_utf8(text)).alias("text_hash"),
    )
    grouped = _with_representatives(documents, member, text, settings)
    counts = grouped.groupBy(
        "member", (F.col("member") == F.col("leader")).alias("leads")
    ).count()
    duplicates = side_table(counts.filter("NOT leads OR count > 1").drop("count"))
    rows = documents.select(member.alias("member"), F.struct("*").alias("document"))
    unique_rows = rows.join(duplicates, "member", "left_anti")
    tied_rows = rows.join(duplicates.filter("leads"), "member", "left_semi")
    return unique_rows.union(tied_rows.dropDuplicates(["member"])).select("document.*")
