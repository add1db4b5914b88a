"""Update token counts incrementally after edits, without re-encoding whole documents.

Text is split into segments at pre-token boundaries, so segment token counts sum to the total. A
segment tree stores the character and token counts of each subtree. An edit locates the affected
segments, re-encodes them and updates the sums in their ancestors.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.tasks import decode_utf8, map_rows, apply_text_udf, encode_utf8
from tabwright.llm.vocabulary import WHITE_SPACE, broadcast_encoder

SEGMENT_CHARS = 256

# Segments end between a word and the following whitespace, a boundary no pre-token crosses.
_SEGMENT = re.compile(rf"(?s).{{1,{SEGMENT_CHARS}}}[{WHITE_SPACE}]*+[^{WHITE_SPACE}]*+")
_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"
_ROOT = 1

TokenCounter = Callable[[str], int]
Edit = tuple[int | None, int | None, str | None]


def _build_sum_tree(leaves: Sequence[int]) -> list[int]:
    """Build a sum tree where node i has children 2i and 2i + 1. Unused leaves are zero."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = [0] * width + list(leaves) + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
    return nodes


def compute_tree_sums(
    text: str, count_tokens: TokenCounter
) -> tuple[list[int], list[int]]:
    """Build the character and token sum trees for ``text``."""
    segments = _SEGMENT.findall(text)
    return _build_sum_tree(list(map(len, segments))), _build_sum_tree(
        list(map(count_tokens, segments))
    )


class SegmentTree:
    """Editable text backed by a segment tree of character and token counts."""

    def __init__(
        self, text: str, chars: list[int], tokens: list[int], count_tokens: TokenCounter
    ):
        self.chars = chars
        self.tokens = tokens
        self.count = count_tokens
        bounds = accumulate(chars[self.width :], initial=0)
        self.segments = [text[start:end] for start, end in pairwise(bounds)]
        self.reencoded_chars = 0

    @property
    def width(self) -> int:
        return len(self.chars) // 2

    @property
    def text(self) -> str:
        return "".join(self.segments)

    def apply(self, edits: Iterable[Edit]) -> None:
        """Apply a batch of edits whose offsets all refer to the text before this call."""
        valid_edits = [
            edit for edit in edits if edit[0] is not None and edit[1] is not None
        ]
        original_length = self.chars[_ROOT]
        cursor = 0
        shift = 0
        for start, end, replacement in sorted(valid_edits, key=lambda edit: edit[:2]):
            start = min(max(start, cursor), original_length)
            cursor = min(max(end, start), original_length)
            self._replace(start + shift, cursor + shift, replacement or "")
            shift = self.chars[_ROOT] - original_length

    def _locate(self, offset: int) -> tuple[int, int]:
        """Return the index and start of the segment containing ``offset``, clamped to the text."""
        offset = max(min(offset, self.chars[_ROOT] - 1), 0)
        node, start = _ROOT, 0
        while node < self.width:
            node *= 2
            if offset >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.width, start

    def _replace(self, start: int, end: int, replacement: str) -> None:
        # Include one unchanged character on each side so that the region's boundaries stay valid.
        first, region_start = self._locate(start - 1)
        last, _ = self._locate(end)
        region = slice(first, last + 1)
        capacity = last + 1 - first
        old_text = "".join(self.segments[region])
        new_text = (
            old_text[: start - region_start]
            + replacement
            + old_text[end - region_start :]
        )
        segments = _SEGMENT.findall(new_text)
        segments += [""] * (capacity - len(segments))
        counts = list(map(self.count, segments))
        self.reencoded_chars += len(new_text)
        self.segments[region] = segments
        if len(segments) == capacity:
            for leaf, (segment, tokens) in enumerate(zip(segments, counts), first):
                self._set_leaf(leaf, len(segment), tokens)
        else:
            leaf_tokens = self.tokens[self.width :]
            leaf_tokens[region] = counts
            self._reshape(leaf_tokens)

    def _set_leaf(self, leaf: int, chars: int, tokens: int) -> None:
        node = self.width + leaf
        char_delta = chars - self.chars[node]
        token_delta = tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def _reshape(self, leaf_tokens: list[int]) -> None:
        """Rebuild the tree without re-encoding, reserving an empty leaf after each segment."""
        non_empty = [leaf for leaf in zip(self.segments, leaf_tokens) if leaf[0]]
        segments, tokens = zip(
            *(leaf for entry in non_empty for leaf in (entry, ("", 0)))
        )
        self.chars, self.tokens = _build_sum_tree(
            list(map(len, segments))
        ), _build_sum_tree(tokens)
        self.segments = [*segments, *[""] * (self.width - len(segments))]


def _version_hash(text: Column | str) -> Column:
    return F.xxhash64(encode_utf8(text))


def _total_tokens() -> Column:
    return F.col("tree.tokens")[_ROOT].cast("bigint").alias("n_tokens")


def build_trees(
    documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Build a segment tree per row, returning ``key``, version (a text hash), tree and n_tokens.

    The trees contain no text and are meant to be stored alongside the documents. Null or empty text
    has 0 tokens. Rows with null or duplicate keys are preserved, and other columns are ignored.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer)
    tree = apply_text_udf(
        lambda value: compute_tree_sums(value, get_encoder().count), text, _TREE_SCHEMA
    )
    trees = documents.select(
        key, _version_hash(text).alias("version"), tree.alias("tree")
    )
    return trees.select("*", _total_tokens())


def apply_edits(
    documents: DataFrame,
    trees: DataFrame,
    tokenizer: str,
    key: str = "doc_id",
    text: str = "text",
    edits: str = "edits",
) -> DataFrame:
    """Apply edits to each row's text and update its tree. Pass only the rows that change.

    ``edits`` names an array column of ``(start, end, replacement)``, with code point offsets into
    the original text. Edits are applied in offset order, and offsets are clamped to the text bounds
    and the end of the previous edit. A null replacement deletes the span; a null array, edit or
    offset is a no-op.

    Returns ``key``, old_version, the updated ``text``, n_edits, reencoded_chars and the columns of
    `build_trees` for each row, so the result can be edited again. Trees are joined on key and
    version; rows with no match or a null key are fully re-encoded. Duplicate rows are preserved.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer)

    def edit_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        count_tokens = get_encoder().count
        for row_key, version, text_bytes, row_edits, stored in rows:
            old_text = decode_utf8(text_bytes)
            sums = (
                (stored["chars"], stored["tokens"])
                if stored
                else compute_tree_sums(old_text, count_tokens)
            )
            tree = SegmentTree(old_text, *sums, count_tokens)
            row_edits = [edit for edit in row_edits or () if edit]
            tree.apply(
                (edit["start"], edit["end"], edit["replacement"]) for edit in row_edits
            )
            reencoded_chars = tree.reencoded_chars + (0 if stored else len(old_text))
            yield row_key, version, tree.text, len(row_edits), reencoded_chars, (
                tree.chars,
                tree.tokens,
            )

    rows = documents.select(
        F.col(key).alias("key"),
        _version_hash(text).alias("version"),
        encode_utf8(text).alias("text"),
        F.col(edits).alias("edits"),
    )
    join_keys = ["key", "version"]
    stored_trees = trees.select(
        F.col(key).alias("key"), "version", "tree"
    ).dropDuplicates(join_keys)
    schema = f"""`{key}` {rows.dtypes[0][1]}, old_version bigint, `{text}` string, n_edits bigint,
        reencoded_chars bigint, tree {_TREE_SCHEMA}"""
    result = map_rows(
        rows.join(stored_trees, join_keys, "left"), edit_partition, schema
    )
    return result.select("*", _version_hash(text).alias("version"), _total_tokens())
