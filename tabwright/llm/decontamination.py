"""Detect benchmark contamination in documents using approximate string matching.

An item that allows k edits is split into k + 1 segments, so every match contains at least one
segment unchanged. Exact segment matches identify candidate windows, which are verified with Myers'
bit-parallel edit distance algorithm (1999). Distances are word-level; case and punctuation are
ignored.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import compress, count, islice, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.joins import side_table
from tabwright.llm.tasks import decode_utf8, apply_text_udf, encode_utf8
from tabwright.runtime import union_all
from tabwright.sources.storage import pinned

# Kana and Chinese characters are written without spaces, so each counts as a word.
_UNSPACED = r"\u3040-\u30ff\u3400-\u9fff"
_HAS_UNSPACED = re.compile(rf"[{_UNSPACED}]")
_WORD_OR_UNSPACED = re.compile(rf"[^\W{_UNSPACED}]+|\w")
_WORD = re.compile(r"\w+")
_MATCHES_SCHEMA = "array<struct<distance: int, item_id: bigint, item_words: int>>"
_KEY_WORDS = 4


@dataclass(frozen=True)
class MatchSettings:
    """Match thresholds and the benchmark block size that a task holds in memory.

    Up to ``error_rate`` of an item's words may be substituted, deleted or inserted, as long as
    ``min_words`` of them remain. Shorter items are skipped because they would match by chance.
    A benchmark larger than ``block_bytes`` is searched block by block, with the same result.
    """

    error_rate: float = 0.25
    min_words: int = 5
    block_bytes: int = 8 << 20

    def budget(self, num_words: int) -> int:
        """Return the maximum edit distance for an item of this length; negative if too short."""
        return min(int(num_words * self.error_rate), num_words - max(self.min_words, 1))


def tokenize_words(text: str) -> list[str]:
    is_space_delimited = text.isascii() or not _HAS_UNSPACED.search(text)
    return (_WORD if is_space_delimited else _WORD_OR_UNSPACED).findall(text.casefold())


def substring_distance(pattern: Sequence[str], words: Iterable[str]) -> int:
    """Return the minimum edit distance between ``pattern`` and any contiguous span of ``words``.

    One column of the dynamic programming matrix is encoded as two bit vectors, marking the rows
    with vertical deltas of +1 and -1. Python's arbitrary-precision integers allow patterns of any
    length.
    """
    word_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        word_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for word in words:
        match_mask = word_masks.get(word, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


def _merge_windows(windows: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    (start, end), *remaining = sorted(windows)
    for next_start, next_end in remaining:
        if next_start > end:
            yield start, end
            start = next_start
        end = max(end, next_end)
    yield start, end


def _windows(
    pattern: Sequence[str], words: Sequence[str], starts: Iterable[int], max_edits: int
) -> Iterator[Sequence[str]]:
    """Yield candidate windows around ``starts`` that contain enough pattern words to match.

    Each missing word costs an edit. Counting them is much cheaper than computing the edit distance
    and prunes items that only share a common phrase with the text.
    """
    pattern_words = set(pattern)
    spans = [
        (max(start - max_edits, 0), start + len(pattern) + max_edits)
        for start in starts
    ]
    for start, end in _merge_windows(spans):
        if len(pattern_words.difference(window := words[start:end])) <= max_edits:
            yield window


class ItemIndex:
    """Benchmark index that returns ``(distance, item_id, item_words)`` for each item in a text."""

    def __init__(
        self, items: Iterable[tuple[int | None, str]], settings: MatchSettings
    ):
        self.settings = settings
        ids_by_text = defaultdict(set)
        for item_id, text in items:
            if settings.budget(len(words := tokenize_words(text))) >= 0:
                ids_by_text[" ".join(words)].add(item_id)
        self.items = list(ids_by_text.items())
        word_counts = (text.count(" ") + 1 for text in ids_by_text)
        self.key_words = min(
            [_KEY_WORDS, *(n // (settings.budget(n) + 1) for n in word_counts)]
        )

    @cached_property
    def pieces(self) -> dict[int, list[tuple[int, int, int, int]]]:
        """Item segments indexed by prefix hash. These hashes are only stable within a process."""
        segments = defaultdict(list)
        for item_idx, (text, _) in enumerate(self.items):
            words = tuple(text.split(" "))
            num_segments = self.settings.budget(len(words)) + 1
            for start, end in pairwise(
                len(words) * i // num_segments for i in range(num_segments + 1)
            ):
                segment = words[start:end]
                segments[hash(segment[: self.key_words])].append(
                    (item_idx, start, len(segment), hash(segment))
                )
        return segments

    def _alignments(self, words: tuple[str, ...]) -> dict[int, set[int]]:
        """Map each item with a matching segment to its start positions, assuming no edits."""
        ngram_hashes = map(
            hash, zip(*(islice(words, skip, None) for skip in range(self.key_words)))
        )
        starts = defaultdict(set)
        for position in compress(count(), map(self.pieces.__contains__, ngram_hashes)):
            prefix_hash = hash(words[position : position + self.key_words])
            for item_idx, offset, size, segment_hash in self.pieces[prefix_hash]:
                if hash(words[position : position + size]) == segment_hash:
                    starts[item_idx].add(position - offset)
        return starts

    def __call__(self, text: str) -> list[tuple[int, int | None, int]]:
        words, matches = tuple(tokenize_words(text)), []
        for item_idx, starts in self._alignments(words).items():
            item_text, item_ids = self.items[item_idx]
            pattern = item_text.split(" ")
            max_edits = self.settings.budget(len(pattern))
            windows = _windows(pattern, words, starts, max_edits)
            distance = min(
                (substring_distance(pattern, window) for window in windows),
                default=math.inf,
            )
            if distance <= max_edits:
                matches += [(distance, item_id, len(pattern)) for item_id in item_ids]
        return matches


def _iter_index_blocks(
    benchmark: DataFrame, settings: MatchSettings
) -> Iterator[ItemIndex]:
    """Collect and index the benchmark in one or more blocks of about ``block_bytes``, lazily."""
    items = benchmark.select(
        F.col("item_id").cast("bigint"), encode_utf8("text").alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.length("text") + 16)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / settings.block_bytes)
    for block_id in range(num_blocks):
        block_df = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        yield ItemIndex(
            ((item_id, decode_utf8(text)) for item_id, text in block_df.collect()),
            settings,
        )


def _with_matches(
    documents: DataFrame, benchmark: DataFrame, settings: MatchSettings, text_col: str
) -> DataFrame:
    """Wrap each row in a ``document`` struct and add a ``matches`` column.

    The first benchmark block is searched inline. Each additional block gets a separate pass, so a
    task holds only one block at a time. These passes materialize only their matches, keyed by the
    digest of the text.
    """
    wrapped_df = documents.select(F.struct("*").alias("document"))
    doc_text = F.col("document")[text_col]
    digest = F.unhex(F.sha2(encode_utf8(doc_text), 256)).alias("digest")

    def find_matches(index: ItemIndex) -> Column:
        broadcast_index = documents.sparkSession.sparkContext.broadcast(index)
        return apply_text_udf(
            lambda text: broadcast_index.value(text), doc_text, _MATCHES_SCHEMA
        )

    def materialize_matches(index: ItemIndex) -> DataFrame:
        matches_df = wrapped_df.select(
            F.explode(find_matches(index)).alias("match"), digest
        )
        return pinned(matches_df.distinct(), "benchmark-hits")

    blocks = _iter_index_blocks(benchmark, settings)
    annotated_df = wrapped_df.withColumn("matches", find_matches(next(blocks)))
    if not (extra_match_dfs := list(map(materialize_matches, blocks))):
        return annotated_df
    matches_by_digest = (
        union_all(extra_match_dfs)
        .groupBy("digest")
        .agg(F.collect_list("match").alias("further"))
    )
    joined = annotated_df.select("*", digest).join(
        side_table(matches_by_digest), "digest", "left"
    )
    return joined.withColumn(
        "matches", F.coalesce(F.concat("matches", "further"), "matches")
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``key_col`` and a ``matches`` array of ``(distance, item_id, item_words)``.

    ``benchmark`` must have an integer ``item_id`` column and a ``text`` column. Matches are sorted
    by distance, then by id. Null or empty text on either side never matches, and duplicate items
    count once. Documents with null or duplicate keys are preserved, and other columns are ignored.
    """
    annotated_df = _with_matches(
        documents.select(key_col, text_col), benchmark, settings, text_col
    )
    matches = F.sort_array(F.array_distinct("matches"))
    return annotated_df.select(
        F.col("document")[key_col].alias(key_col), matches.alias("matches")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    text_col: str = "text",
) -> DataFrame:
    """Drop rows for which `find_contamination` reports a match, preserving all columns."""
    annotated_df = _with_matches(documents, benchmark, settings, text_col)
    return annotated_df.filter(F.size("matches") == 0).select("document.*")
