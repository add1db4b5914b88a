"""Test sequence packing against the reference tokenizer and a brute-force search."""

import math
import struct
import zlib
from collections import Counter
from itertools import combinations, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabwright.llm import jobs
from tabwright.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    plan_bins,
)
from tabwright.llm.vocabulary import resolve_tokenizer_path
from tabwright.runtime import with_settings
from tests.compare import assert_rows
from tests.llm.samples import (
    make_documents,
    largest_partition_fraction,
    generate_text,
    with_colliding_columns,
)
from tests.session import NO_BROADCASTS

TOKENIZER = resolve_tokenizer_path(jobs.PACKING_TOKENIZER)


def expected_chunks(rows):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for index, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            yield doc_id, index, start, len(chunk), zlib.crc32(
                struct.pack(f"<{len(chunk)}I", *chunk)
            )


def count_contiguous_sequences(packed, capacity=2048):
    sorted_rows = sorted(packed, key=lambda row: (row.sequence_id, row.offset))
    for _, chunks in groupby(sorted_rows, key=lambda row: row.sequence_id):
        end = 0
        for row in chunks:
            assert row.offset == end
            end += row.length
        assert end <= capacity
    return len({row.sequence_id for row in packed})


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 30), max_size=10))
def test_each_bin_maximizes_fill_given_longest_remaining_chunk(lengths):
    remaining = Counter(lengths)
    for combination, num_bins in plan_bins(remaining.copy(), 30):
        for _ in range(num_bins):
            longest, *others = sorted(remaining.elements(), reverse=True)
            sums = (
                longest + sum(subset)
                for n in range(10)
                for subset in combinations(others, n)
            )
            assert sum(combination.elements()) == max(
                total for total in sums if total <= 30
            )
            assert combination <= remaining
            remaining -= combination
    assert not remaining


def test_rejects_chunks_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_chunks(spark.range(1, 500).toDF("length"), capacity=10)


def test_skewed_chunk_lengths_are_balanced_across_partitions(spark):
    chunks = with_colliding_columns(
        spark.range(6000).selectExpr("3 AS length", "id AS offset")
    )
    with with_settings(spark, NO_BROADCASTS):
        packed = pack_chunks(chunks, capacity=10)
        assert largest_partition_fraction(packed) < 0.4
    assert count_contiguous_sequences(packed.collect(), 10) == 2000
    assert packed.first()["rank"] == "rank"


def test_packs_edge_case_documents(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "twice"),
        (None, "twice"),
        (3, generate_text(1, 50_000)),
    ]
    rows += [(4, "a " * 2047), (5, "a " * 2048), (6, "a <|endoftext|> b")]
    packed = jobs.summarize_packing_layout(make_documents(spark, rows)).collect()
    assert_rows([row[:5] for row in packed], expected_chunks(rows))
    count_contiguous_sequences(packed)
    assert jobs.summarize_packing_layout(make_documents(spark, [])).collect() == []


def test_sequences_contain_each_chunk_at_its_offset(spark):
    docs = make_documents(spark, [(n, generate_text(n, 3 * n)) for n in range(20)])
    packed = pack_chunks(chunk_documents(docs, TOKENIZER, capacity=64), capacity=64)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for chunk in packed.collect():
        _, ids, offsets = sequences[chunk.sequence_id]
        assert chunk.offset in offsets and ids[4 * chunk.offset :].startswith(chunk.ids)


def test_job_sequence_count_is_within_one_percent_of_lower_bound(spark, usual_dir):
    rows = (
        jobs.read_table(spark, usual_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    packed = jobs.pack_documents(spark, usual_dir).collect()
    assert_rows([row[:5] for row in packed], expected_chunks(rows))
    lower_bound = math.ceil(sum(row.length for row in packed) / 2048)
    assert count_contiguous_sequences(packed) <= 1.01 * lower_bound
