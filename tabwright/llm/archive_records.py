"""Split an ARC or WARC file into records using the content lengths declared in its headers."""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime
from typing import NamedTuple

# Fields that follow the URL in an ARC header line, keyed by format version.
ARC_FIELDS = {
    1: ("ip", "date", "content_type", "length"),
    2: (
        "ip",
        "date",
        "content_type",
        "status",
        "checksum",
        "location",
        "offset",
        "file",
        "length",
    ),
}
TRUNCATED, WRONG_LENGTH = "truncated", "wrong_length"
BAD_HEADER, BAD_GZIP = "bad_header", "bad_gzip"

_READ_BYTES = 1 << 20
_LENGTH = re.compile(r"[0-9]{1,18}")
_ARC_DATE = re.compile(
    r"([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})?([0-9]{2})?([0-9]{2})?"
)
_HTTP_HEAD = re.compile(rb"HTTP/.*?\r?\n\r?\n", re.DOTALL)


class Record(NamedTuple):
    """A parsed record or an unreadable section at ``offset`` in the uncompressed file."""

    offset: int
    problem: str | None = None
    header: dict | None = None
    http_head: bytes | None = None
    payload: bytes | None = None


class _ArchiveReader:
    """Reader for a plain or gzipped file that decompresses incrementally."""

    def __init__(self, content: bytes):
        self.stream = io.BytesIO(content)
        if content.startswith(b"\x1f\x8b"):
            self.stream = gzip.GzipFile(fileobj=self.stream)
        self.offset = 0

    def line(self) -> bytes:
        line = self.stream.readline()
        self.offset += len(line)
        return line

    def block(self, length: int) -> tuple[bytes, str | None]:
        """Read a record's content block and return it with an error code, if any.

        Reads in chunks so that a corrupt length cannot trigger a huge up-front allocation.
        """
        chunks = []
        while length and (chunk := self.stream.read(min(length, _READ_BYTES))):
            chunks.append(chunk)
            length -= len(chunk)
            self.offset += len(chunk)
        error = TRUNCATED if length else WRONG_LENGTH if self.line().strip() else None
        return b"".join(chunks), error


def _iter_records(
    content: bytes, read_record: Callable[[str, int, _ArchiveReader], Record | None]
) -> Iterator[Record]:
    """Try ``read_record`` at each line, reporting consecutive invalid lines as a single error."""
    source, in_sync = _ArchiveReader(content), True
    try:
        while line := source.line():
            if line.isspace():
                continue
            offset = source.offset - len(line)
            record = read_record(
                line.decode("utf-8", "replace").rstrip("\r\n"), offset, source
            )
            if record or in_sync:
                yield record or Record(offset, BAD_HEADER)
            in_sync = record is not None
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield Record(source.offset, BAD_GZIP)


def _split_http_block(block: bytes, is_http: bool) -> tuple[bytes, bytes]:
    match = _HTTP_HEAD.match(block) if is_http else None
    return (match[0], block[match.end() :]) if match else (b"", block)


def _parse_arc_header(line: str, version: int) -> dict | None:
    """Parse an ARC header, splitting from the right because old crawlers left spaces in URLs."""
    names = ("url", *ARC_FIELDS[version])
    fields = dict(zip(names, line.rsplit(" ", len(names) - 1)))
    date_match = _ARC_DATE.fullmatch(fields.get("date", ""))
    if not date_match or not _LENGTH.fullmatch(fields.get("length", "")):
        return None
    try:
        return fields | {
            "version": version,
            "date": datetime(*map(int, date_match.groups("0"))),
        }
    except ValueError:
        return None


def arc_records(content: bytes) -> Iterator[Record]:
    """Iterate over ARC records. A ``filedesc:`` record sets the version for subsequent records."""
    versions = tuple(ARC_FIELDS)

    def read_record(line: str, offset: int, source: _ArchiveReader) -> Record | None:
        nonlocal versions
        is_filedesc = line.startswith("filedesc:")
        candidates = ARC_FIELDS if is_filedesc else versions
        header = next(
            filter(None, (_parse_arc_header(line, version) for version in candidates)),
            None,
        )
        if header is None:
            return None
        block, error = source.block(int(header["length"]))
        if is_filedesc:
            declared_versions = tuple(
                v for v in ARC_FIELDS if block.startswith(b"%d " % v)
            )
            versions = declared_versions or (header["version"],)
        return Record(offset, error, header, *_split_http_block(block, not is_filedesc))

    return _iter_records(content, read_record)


def _read_warc_record(line: str, offset: int, source: _ArchiveReader) -> Record | None:
    if not line.startswith("WARC/"):
        return None
    header, name = {}, ""
    while field := source.line().decode("utf-8", "replace").rstrip():
        if field[0] in " \t" and name:
            header[name] += f" {field.strip()}"
        else:
            name, _, value = field.partition(":")
            header[name := name.lower()] = value.strip()
    if not _LENGTH.fullmatch(header.get("content-length", "")):
        return None
    block, error = source.block(int(header["content-length"]))
    is_http = header.get("content-type", "").startswith("application/http")
    return Record(offset, error, header, *_split_http_block(block, is_http))


def warc_records(content: bytes) -> Iterator[Record]:
    """Iterate over WARC records, lowercasing header names."""
    return _iter_records(content, _read_warc_record)
