"""Test incremental token counting against re-encoding the full text."""

from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabwright.llm import jobs
from tabwright.llm.secret_scan import SecretScanner
from tabwright.llm.token_counts import (
    SegmentTree,
    apply_edits,
    build_trees,
    compute_tree_sums,
)
from tabwright.llm.vocabulary import Encoder, resolve_tokenizer_path
from tests.compare import assert_rows
from tests.llm.samples import generate_text, with_colliding_columns

TOKENIZER = resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)
EDITED_DOCS_SCHEMA = "doc_id long, text string, edits array<struct<start: int, end: int, replacement: string>>"
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "\x85",
    "\N{IDEOGRAPHIC SPACE}",
    "'s",
    "'",
]
TEXT_FRAGMENTS += ["É", "Σ", "İ", "ß", "中文"]
TEXT_FRAGMENTS += [
    "\N{COMBINING ACUTE ACCENT}",
    "word",
    "12",
    "!?",
    "😀",
    "<|endoftext|>",
    generate_text(1, 30),
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
LONG_TEXTS = st.builds(lambda text, n: text * n, TEXTS, st.integers(1, 30))
EDITS = st.lists(
    st.tuples(st.integers(-2, 1500), st.integers(-2, 1500), LONG_TEXTS), max_size=3
)


@cache
def encoders(path):
    return Encoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(path)


def reference_token_count(text):
    return len(encoders(TOKENIZER)[1].encode(text, add_special_tokens=False))


def reference_apply_edits(text, edits):
    parts, cursor = [], 0
    for start, end, replacement in sorted(edits, key=lambda edit: edit[:2]):
        parts += [text[cursor : max(start, cursor)], replacement]
        cursor = max(cursor, start, end)
    return "".join(parts) + text[cursor:]


@pytest.mark.parametrize("name", [jobs.COUNTING_TOKENIZER, jobs.PACKING_TOKENIZER])
@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_per_word_encoding_matches_tokenizer_ids(name, text):
    encoder, tokenizer = encoders(resolve_tokenizer_path(name))
    expected_ids = tokenizer.encode(text, add_special_tokens=False).ids
    assert memoryview(encoder.ids(text)).cast("I").tolist() == expected_ids


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(LONG_TEXTS, st.lists(EDITS, max_size=3))
def test_segment_tree_matches_reference_after_arbitrary_edits(text, edit_batches):
    count_tokens = encoders(TOKENIZER)[0].count
    sums = compute_tree_sums(text, count_tokens)
    for edits in edit_batches:
        tree = SegmentTree(text, *sums, count_tokens)
        tree.apply(edits)
        text = reference_apply_edits(text, edits)
        sums = (tree.chars, tree.tokens)
        assert tree.text == text
    assert sums[1][1] == reference_token_count(text)


def test_edit_at_any_offset_reencodes_only_nearby_text():
    text = generate_text(2, 200)
    count_tokens = encoders(TOKENIZER)[0].count
    for offset in range(len(text)):
        tree = SegmentTree(text, *compute_tree_sums(text, count_tokens), count_tokens)
        tree.apply([(offset, offset + 1, "")])
        assert (
            tree.tokens[1] == reference_token_count(tree.text)
            and tree.reencoded_chars < 550
        )


def test_counts_tokens_in_edge_case_rows_after_two_edit_passes(spark):
    long_text = generate_text(3, 100_000)
    rows = [
        (1, None, [(0, 9, "new text")]),
        (2, "all gone", [(0, 99, None), None, (None, 1, "no")]),
        (None, "no key", None),
        *[(3, "a b", [(1, 2, "")])] * 2,
        (4, long_text, [(len(long_text), len(long_text), " end")]),
    ]
    edited_texts = ["new text", "", "no key", "ab", "ab", f"{long_text} end"]
    docs = with_colliding_columns(spark.createDataFrame(rows, EDITED_DOCS_SCHEMA))
    edited_df = apply_edits(docs, build_trees(docs, TOKENIZER), TOKENIZER)
    prefix_edit = F.expr(
        "array(named_struct('start', 0, 'end', 0, 'replacement', 'un'))"
    )
    actual = apply_edits(
        edited_df.withColumn("edits", prefix_edit), edited_df, TOKENIZER
    ).collect()
    expected = [
        (f"un{text}", reference_token_count(f"un{text}")) for text in edited_texts
    ]
    assert_rows([(row.text, row.n_tokens) for row in actual], expected)
    assert max(row.reencoded_chars for row in actual) < 300
    assert apply_edits(
        docs.limit(0), build_trees(docs.limit(0), TOKENIZER), TOKENIZER
    ).isEmpty()


def test_job_counts_tokens_before_and_after_redaction(spark, usual_dir):
    scanner, expected = SecretScanner(), []
    for row in jobs.read_table(spark, usual_dir, "documents").collect():
        edits = [(start, end, jobs.REDACTED) for _, start, end in scanner(row.text)]
        before = reference_token_count(row.text)
        after = (
            reference_token_count(reference_apply_edits(row.text, edits))
            if edits
            else before
        )
        expected.append((row.doc_id, before, len(edits), after))
    assert_rows(
        jobs.count_redacted_tokens(spark, usual_dir).drop("reencoded_chars"), expected
    )
