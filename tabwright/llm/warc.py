"""Convert legacy ARC web archives to WARC 1.1 (ISO 28500), and read both formats.

Each task holds one raw archive file in memory at a time and decompresses it record by record. ARC
files are about 100 MB by convention; Spark cannot read binary files larger than 2 GB.
"""

import gzip
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.archive_records import TRUNCATED, Record, arc_records, warc_records
from tabwright.llm.joins import side_table, salted_join
from tabwright.llm.tasks import map_rows, apply_value_udf
from tabwright.sources.storage import hadoop_path, list_names, pinned

MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ARC_HEADER_SCHEMA = """struct<version: int, url: string, ip: string, date: timestamp_ntz,
    content_type: string, status: string, checksum: string, location: string>"""


def _read_archives(
    spark: SparkSession,
    path: str,
    parse: Callable[[bytes], Iterator[Record]],
    header_schema: str,
) -> DataFrame:
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_rows(
        files,
        lambda rows: (
            (name, *record) for name, content in rows for record in parse(content)
        ),
        f"""file string, offset bigint, problem string, header {header_schema}, http_head binary,
        payload binary""",
    )


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read ARC v1 or v2 records as rows of file, offset, problem, header, http_head and payload.

    Files may be uncompressed or gzipped. Corrupt data never fails the job: ``problem`` is
    "truncated" or "wrong_length" for a record that does not match its declared length, and
    "bad_header" or "bad_gzip" in a placeholder row for unreadable bytes. Parsing resumes at the
    next valid header line.
    """
    return _read_archives(spark, path, arc_records, _ARC_HEADER_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files like `read_arc`; ``header`` maps lowercase field names to values."""
    return _read_archives(spark, path, warc_records, "map<string, string>")


def _truncated_gzip_member(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, the high byte of the member's size field."""
    member = gzip.compress(record, compresslevel=1, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def write_archives(df: DataFrame, record: Column, path: str, suffix: str) -> None:
    """Write one file per partition to the new directory ``path``, with one gzip member per record.

    Spark has no binary file writer, but its text writer passes bytes through and commits task
    output safely on any file system. The line separator supplies each member's last byte.
    """
    members = df.select(
        apply_value_udf(_truncated_gzip_member, record, "binary").cast("string")
    )
    members.write.text(path, compression="none", lineSep="\0")
    for name in list_names(df.sparkSession, path):
        file_system, src_path = hadoop_path(df.sparkSession, f"{path}/{name}")
        _, dst_path = hadoop_path(
            df.sparkSession, f"{path}/{name.removesuffix('.txt')}{suffix}"
        )
        if not file_system.rename(src_path, dst_path):
            raise OSError(f"Could not rename {path}/{name}.")


def _record_id() -> Column:
    """Build a UUIDv5 from the ARC record's file and offset, so task retries produce the same ID."""
    location = F.format_string("%s#%d", "file", "offset").cast("binary")
    digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), location))
    variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    first = digest.substr(1, 8)
    second = digest.substr(9, 4)
    third = digest.substr(14, 3)
    parts = first, second, third, variant, digest.substr(18, 3), digest.substr(21, 12)
    return F.format_string("<urn:uuid:%s-%s-5%s-%s%s-%s>", *parts)


def _digest(data: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(data, 256))


def _read_captures(spark: SparkSession, source: str) -> DataFrame:
    """Read ARC records and add their WARC record ID, URI, date, type and payload digest."""
    url = F.col("header.url")
    is_response = (F.length("http_head") > 0) | url.startswith("dns:")
    record_type = F.when(url.startswith("filedesc:"), "warcinfo").when(
        is_response, "response"
    )
    date = F.replace(F.col("header.date").cast("string"), F.lit(" "), F.lit("T"))
    uri = F.replace(F.replace(url, F.lit(" "), F.lit("%20")), F.lit("\r"), F.lit("%0D"))
    identity = (
        _record_id().alias("id"),
        uri.alias("uri"),
        F.concat(date, F.lit("Z")).alias("date"),
    )
    return read_arc(spark, source).withColumns(
        {
            "identity": F.struct(*identity),
            "kind": record_type.otherwise("resource"),
            "digest": _digest(F.col("payload")),
        }
    )


def _find_revisits(index: DataFrame, min_bytes: int) -> DataFrame:
    """Return the file, offset and ``original`` record of each response with a duplicate payload."""
    eligible = index.filter("kind = 'response' AND problem IS NULL").filter(
        F.col("size") >= min_bytes
    )
    first_identity = F.min(F.struct("precedence", "file", "offset", "identity"))[
        "identity"
    ]
    originals = eligible.groupBy("digest").agg(first_identity.alias("original"))
    joined = salted_join(eligible, originals, ["digest"], by=["file", "offset"])
    return joined.filter("identity.id != original.id").select(
        "file", "offset", "original"
    )


def _build_warc_record() -> Column:
    is_revisit = F.col("original").isNotNull()
    is_warcinfo = F.col("kind") == "warcinfo"
    block = F.when(is_revisit, F.col("http_head")).otherwise(
        F.concat("http_head", "payload")
    )
    is_http = F.length("http_head") > 0
    content_type = F.when(is_http, "application/http; msgtype=response")
    has_ip = ~is_warcinfo & ~F.col("header.ip").isin("", "-", "0.0.0.0")
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise(F.col("kind")),
        "WARC-Record-ID": F.col("identity.id"),
        "WARC-Date": F.col("identity.date"),
        "WARC-Target-URI": F.when(~is_warcinfo, F.col("identity.uri")),
        "WARC-IP-Address": F.when(has_ip, F.col("header.ip")),
        "WARC-Refers-To": F.col("original.id"),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": F.col("original.date"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Truncated": F.when(F.col("problem") == TRUNCATED, "unspecified"),
        "WARC-Payload-Digest": F.when(~is_warcinfo, F.col("digest")),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": content_type.otherwise(F.col("header.content_type")),
        "Content-Length": F.length(block).cast("string"),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines).cast("binary")
    sep = F.lit(b"\r\n\r\n")
    return F.concat(header, sep, block, sep)


def convert_arc_to_warc(
    spark: SparkSession,
    source: str,
    destination: str,
    precedence: Column | str = "header.date",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Convert the ARC files at ``source`` to ``*.warc.gz`` in the new directory ``destination``.

    A file description becomes a warcinfo record, an HTTP or DNS capture a response, and anything
    else a resource. Responses with identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the first is stored in full and the rest become revisit records. They are ordered
    by ascending ``precedence`` (an expression over `read_arc`'s columns, nulls first), then by
    file and offset.

    Empty payloads and duplicate records are converted normally, and truncated records are flagged.
    Returns ``(file, offset, problem)`` for records that were truncated or could not be converted.
    The files are read twice so that finding revisits shuffles digests rather than payloads.
    """
    captures = _read_captures(spark, source)
    sort_key = F.col(precedence) if isinstance(precedence, str) else precedence
    annotated = captures.withColumns(
        {"precedence": sort_key, "size": F.length("payload")}
    )
    index = pinned(annotated.drop("header", "http_head", "payload"), "arc-index")
    readable = captures.filter(
        F.col("problem").isNull() | (F.col("problem") == TRUNCATED)
    )
    revisits = side_table(_find_revisits(index, min_revisit_bytes))
    records = readable.join(revisits, ["file", "offset"], "left")
    write_archives(records, _build_warc_record(), destination, ".warc.gz")
    return index.filter("problem IS NOT NULL").select("file", "offset", "problem")
