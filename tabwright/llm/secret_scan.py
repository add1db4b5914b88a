"""Detect credentials in text.

A single Aho-Corasick pass finds the keywords for all secret types. Each type's regular expression
runs only at its keyword matches, and formats with an embedded checksum must also pass validation.
"""

import hashlib
import re
import zlib
from collections.abc import Callable, Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits, hexdigits
from typing import NamedTuple

import ahocorasick
from pyspark.sql import Column

from tabwright.llm.tasks import apply_text_udf

# Standard encoding alphabets and the Bech32 checksum generator (BIP 173).
BASE62 = digits + ascii_uppercase + ascii_lowercase
BASE58 = "".join(digit for digit in BASE62 if digit not in "0OIl")
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def _decode_base_n(text: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), text, 0
    )


def _has_valid_crc32(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _decode_base_n(match["check"], BASE62)


def _has_valid_base58_checksum(match: re.Match) -> bool:
    data = _decode_base_n(match[0], BASE58).to_bytes(82)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def _has_valid_bech32_checksum(match: re.Match) -> bool:
    prefix, _, data = match[0].lower().rpartition("1")
    prefix_bytes = prefix.encode()
    values = [
        *(byte >> 5 for byte in prefix_bytes),
        0,
        *(byte & 31 for byte in prefix_bytes),
    ]
    checksum = 1
    for value in [*values, *map(BECH32.index, data)]:
        carry = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(BECH32_GENERATOR):
            checksum ^= term * (carry >> bit & 1)
    return checksum == 1


def _has_valid_luhn_checksum(match: re.Match) -> bool:
    values = [int(digit) for digit in reversed(match[0]) if digit.isdigit()]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


class SecretType(NamedTuple):
    """A secret detection rule. Every valid ``pattern`` match must start with one of ``keywords``.

    Keyword matching is case-insensitive and treats all hexadecimal digits as equivalent, so formats
    without a fixed prefix can have keywords too. No keyword may contain another of the same type.
    """

    name: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[re.Match], bool]


PLAIN_SECRET_TYPES = (
    SecretType(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    SecretType(
        "access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20
    ),
    SecretType("hex", ("0" * 24,), r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
)
CHECKSUM_SECRET_TYPES = (
    SecretType(
        "service_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"(gh[pousr]|npm)_(?P<body>[A-Za-z0-9]{30})(?P<check>[A-Za-z0-9]{6})(?![A-Za-z0-9])",
        _has_valid_crc32,
    ),
    SecretType(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        rf"[xyz]prv[{BASE58}]{{107}}\b",
        _has_valid_base58_checksum,
    ),
    SecretType(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}\b",
        _has_valid_bech32_checksum,
    ),
    SecretType(
        "card",
        ("0" * 16, "0000 0000 0000 0000", "0000-0000-0000-0000"),
        r"(?<!\d\.)\b(?:4\d|5[1-5]|2[2-7]|6[05])\d\d([ -]?)\d{4}\1\d{4}\1\d{4}\b",
        _has_valid_luhn_checksum,
    ),
)
SECRET_TYPES = PLAIN_SECRET_TYPES + CHECKSUM_SECRET_TYPES

_NORMALIZATION_TABLE = bytes.maketrans(
    hexdigits.encode(), b"0" * len(hexdigits)
).lower()


def _normalize_for_keywords(text: str) -> str:
    """Normalize ``text`` for keyword matching, preserving character offsets."""
    return text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode()


class SecretScanner:
    """Scan a single text and return a ``(kind, start, end)`` span for each secret."""

    def __init__(self, secret_types: Sequence[SecretType] = SECRET_TYPES):
        self.kinds = secret_types
        self.patterns = [
            re.compile(secret_type.pattern, re.ASCII) for secret_type in secret_types
        ]
        self.keywords = ahocorasick.Automaton()
        for index, secret_type in enumerate(secret_types):
            for keyword in map(_normalize_for_keywords, secret_type.keywords):
                entries = self.keywords.get(keyword, ())
                self.keywords.add_word(keyword, (*entries, (len(keyword), index)))
        self.keywords.make_automaton()

    def __call__(self, text: str) -> list[tuple[str, int, int]]:
        last_ends, spans = [0] * len(self.kinds), []
        for keyword_end, entries in self.keywords.iter(_normalize_for_keywords(text)):
            for keyword_length, index in entries:
                start = keyword_end + 1 - keyword_length
                if start >= last_ends[index] and (
                    match := self.patterns[index].match(text, start)
                ):
                    last_ends[index] = match.end()
                    if self.kinds[index].is_valid(match):
                        spans.append((start, index, match.end()))
        return [
            (self.kinds[index].name, start, end) for start, index, end in sorted(spans)
        ]


def find_secret_spans(
    text: Column | str, secret_types: Sequence[SecretType] = SECRET_TYPES
) -> Column:
    """Scan each text in full and return its secrets as an array of ``(kind, start, end)``.

    Offsets are zero-based, measured in code points, and end-exclusive. Spans are sorted by start,
    then by the order of ``secret_types``. Matches of the same type are leftmost and
    non-overlapping, and a match that fails validation still consumes its span. Spans of different
    types may overlap. Null or empty text returns an empty array. Rows are scanned independently
    without a shuffle, so duplicates and other columns do not affect the result.
    """
    return apply_text_udf(
        SecretScanner(secret_types),
        text,
        "array<struct<kind: string, start: bigint, end: bigint>>",
    )
