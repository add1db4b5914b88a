"""Test ARC to WARC conversion. All archives, including the corrupt ones, are synthetic."""

import gzip
import hashlib
import uuid

import pytest
from pyspark.sql import functions as F

from tabwright.llm.archive_records import arc_records, warc_records
from tabwright.llm.warc import convert_arc_to_warc, read_arc, read_warc, write_archives

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# Contains every byte value, plus lines that look like record headers.
ADVERSARIAL_PAYLOAD = (
    bytes(range(256))
    + b"\nhttp://x/ 0.0.0.0 19990101000000 text/html 1\n\r\n\r\nWARC/1.1\r\n"
)


def make_arc_record(url, block, version=1, date="19961104142103", length=None):
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    header = f"{url} 192.0.2.7 {date} text/html{v2_fields} {len(block) if length is None else length}\n"
    return header.encode() + block + b"\n"


def make_arc_file_header(version):
    return make_arc_record(
        "filedesc://old.arc", b"%d 0 Test\nURL and so on\n" % version, version
    )


def digest(data):
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archives")
    (folder / "arc").mkdir()
    v1_records = [
        make_arc_file_header(1),
        make_arc_record("http://a/late copy", HTTP_HEADERS + ADVERSARIAL_PAYLOAD),
    ]
    v1_records += [
        make_arc_record("ftp://a/file", ADVERSARIAL_PAYLOAD),
        make_arc_record("http://a/empty", HTTP_HEADERS),
    ]
    v1_records += [make_arc_record("http://a/small", HTTP_HEADERS + b"x" * 99)] * 2
    v2_records = [
        make_arc_file_header(2),
        make_arc_record(
            "http://b/early", HTTP_HEADERS + ADVERSARIAL_PAYLOAD, 2, "19961006023000"
        ),
    ]
    v2_records += [
        b"noise\n",
        make_arc_record("dns:b", b"b. A 192.0.2.7", 2, "19961104"),
    ]
    v2_records += [
        make_arc_record(
            "http://b/cut", HTTP_HEADERS + ADVERSARIAL_PAYLOAD, 2, length=9999
        )
    ]
    (folder / "arc/first.arc").write_bytes(b"".join(v1_records))
    (folder / "arc/second.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))
    problems = convert_arc_to_warc(spark, f"{folder}/arc", f"{folder}/warc")
    assert sorted(row.problem for row in problems.collect()) == [
        "bad_header",
        "truncated",
    ]
    return folder


@pytest.fixture(scope="module")
def converted(spark, folder):
    return read_warc(spark, f"{folder}/warc").collect()


def test_converted_records_have_expected_type_id_and_digest(spark, folder, converted):
    types = sorted(row.header["warc-type"] for row in converted)
    assert types == ["resource", *["response"] * 6, "revisit", "warcinfo", "warcinfo"]
    by_id = {row.header["warc-record-id"]: row for row in converted}
    for arc in read_arc(spark, f"{folder}/arc").filter("header IS NOT NULL").collect():
        warc = by_id[
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{arc.file}#{arc.offset}').urn}>"
        ]
        expected_payload = b"" if warc.header["warc-type"] == "revisit" else arc.payload
        assert (warc.problem, warc.http_head, warc.payload) == (
            None,
            arc.http_head,
            expected_payload,
        )
        assert warc.header["warc-block-digest"] == digest(warc.http_head + warc.payload)
        assert ("warc-truncated" in warc.header) == (arc.problem == "truncated")


def test_duplicate_payload_refers_to_earliest_capture(converted):
    by_uri = {row.header.get("warc-target-uri"): row.header for row in converted}
    original = by_uri["http://b/early"]
    revisit = by_uri["http://a/late%20copy"]
    assert revisit["warc-refers-to"] == original["warc-record-id"]
    assert (
        revisit["warc-refers-to-date"]
        == original["warc-date"]
        == "1996-10-06T02:30:00Z"
    )
    assert (
        revisit["warc-payload-digest"]
        == original["warc-payload-digest"]
        == digest(ADVERSARIAL_PAYLOAD)
    )


def test_output_files_are_valid_gzip(spark, folder, tmp_path):
    for path in (folder / "warc").glob("part-*"):
        assert path.name.endswith(".warc.gz")
        assert gzip.decompress(path.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
    large_record = F.repeat(F.lit("x"), 17 << 20).cast("binary")
    write_archives(
        spark.range(2, numPartitions=1), large_record, f"{tmp_path}/large", ".gz"
    )
    (path,) = (tmp_path / "large").glob("*.gz")
    assert gzip.decompress(path.read_bytes()) == b"x" * (34 << 20)


@pytest.mark.parametrize(
    "content, problems",
    [
        (b"", []),
        (make_arc_record("http://a/", b"no opening", 2), [None]),
        (
            make_arc_file_header(1)
            + make_arc_file_header(2)
            + make_arc_record("http://a/", b"", 2),
            [None] * 3,
        ),
        (
            make_arc_file_header(2) + make_arc_record("http://a/", b"version 1"),
            [None, "bad_header"],
        ),
        (make_arc_record("http://a/", b"", date="19961399"), ["bad_header"]),
        (
            make_arc_record("ftp://a/", b"ab\nc", length=1) + make_arc_file_header(1),
            ["wrong_length", "bad_header", None],
        ),
        (make_arc_record("http://a/", b"ab", length=10**17), ["truncated"]),
        (
            gzip.compress(make_arc_file_header(1))
            + gzip.compress(make_arc_file_header(1))[:30],
            [None, "bad_gzip"],
        ),
    ],
    ids=range(8),
)
def test_parser_reports_corrupt_records_and_continues(content, problems):
    assert [record.problem for record in arc_records(content)] == problems


def test_parses_folded_and_mixed_case_warc_headers():
    (record,) = warc_records(
        b"WARC/1.0\r\nNote: a\r\n\tb\r\ncontent-LENGTH: 2\r\n\r\nhi\r\n\r\n"
    )
    assert (record.header["note"], record.payload) == ("a b", b"hi")


def test_empty_input_directory_produces_no_records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    assert convert_arc_to_warc(spark, f"{tmp_path}/arc", f"{tmp_path}/warc").isEmpty()
    assert read_warc(spark, f"{tmp_path}/warc").isEmpty()
