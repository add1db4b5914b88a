"""Test the secret scanner against full-text regex matching. All credentials are fake."""

import hashlib
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm import jobs
from tabwright.llm.__main__ import main
from tabwright.llm.secret_scan import (
    BASE58,
    BASE62,
    PLAIN_SECRET_TYPES,
    SecretScanner,
    find_secret_spans,
)
from tests.compare import assert_rows
from tests.llm.samples import make_documents

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
TEXT_FRAGMENTS = [
    "password",
    "PassWd",
    "secret",
    "ſecret",
    "TOKEN",
    "api_key",
    "apiKey",
    "AKIA",
    "akia",
]
TEXT_FRAGMENTS += [
    ":",
    "=",
    " ",
    '"',
    "é😀",
    "ABCDEF12",
    "0123456789ab",
    "deadbeef",
    "x",
    "\n",
]


def reference_spans(text):
    matches = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    for rank, kind, pattern in (1, "access", "AKIA[A-Z0-9]{16,}"), (
        2,
        "hex",
        "[0-9a-f]{24,}",
    ):
        matches += [
            (m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text)
        ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def encode_base_n(number, alphabet, width):
    base = len(alphabet)
    return "".join(
        alphabet[number // base**power % base] for power in reversed(range(width))
    )


def service_token():
    body = "MadeUpForTheTestOnlyXyz0123456"
    return f"ghp_{body}{encode_base_n(zlib.crc32(body.encode()), BASE62, 6)}"


def wallet_key():
    data = bytes.fromhex("0488ade4") + bytes(9) + bytes(range(65))
    checksum = hashlib.sha256(hashlib.sha256(data).digest()).digest()[:4]
    return encode_base_n(int.from_bytes(data + checksum), BASE58, 111)


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_prefilter_has_no_false_negatives(text):
    assert SecretScanner(PLAIN_SECRET_TYPES)(text) == reference_spans(text)


def test_rejected_match_still_consumes_input():
    assert SecretScanner()("secret: token: abcdefg") == []


@pytest.mark.parametrize(
    "kind, secret",
    [
        ("service_token", service_token()),
        ("wallet_key", wallet_key()),
        # Encodes a key of 32 identical bytes.
        ("age_key", "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"),
        ("card", "4111 1111 1111 1111"),
    ],
)
def test_checksummed_secrets_require_valid_checksum(kind, secret):
    assert SecretScanner()(f"é {secret}.") == [(kind, 2, 2 + len(secret))]
    assert SecretScanner()(f"é {secret[:-1]}7.") == []


def test_scans_edge_case_rows_independently(spark):
    long_text = "😀" * 1_000_000 + "token=abcdef"
    rows = [(1, None), (2, ""), (None, "f" * 24), (None, "f" * 24), (3, long_text)]
    spans_df = make_documents(spark, rows).select(find_secret_spans("text"))
    hex_spans = [("hex", 0, 24)]
    assign_spans = [("assign", 1_000_000, 1_000_012)]
    assert [spans for (spans,) in spans_df.collect()] == [
        [],
        [],
        hex_spans,
        hex_spans,
        assign_spans,
    ]
    assert make_documents(spark, []).select(find_secret_spans("text")).collect() == []


def test_job_writes_counts_and_span_digest_for_plain_secret_types(
    spark, usual_dir, tmp_path
):
    expected = []
    for row in jobs.read_table(spark, usual_dir, "documents").collect():
        spans = reference_spans(row.text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [
            sum(span[0] == kind.name for span in spans) for kind in PLAIN_SECRET_TYPES
        ]
        expected.append(
            (row.doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    main(["scan_secrets", usual_dir, f"{tmp_path}/secrets"])
    assert_rows(spark.read.parquet(f"{tmp_path}/secrets").drop("spans"), expected)
