"""Fallback parser for the rare JSON lines that may exceed the limits of Spark's parser.

Spark rejects field names longer than 50,000 characters and nesting deeper than 1,000 levels, even
in fields outside the requested schema. Python's JSON parser also has a depth limit, so it is only
used to decode strings.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.shipping import ship_package

STRING_TAG, NUMBER_TAG = "'", "#"
JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"

_SAFE_BYTES, _SAFE_BRACKETS = 40_000, 900
_LEXEME = re.compile(
    r'[ \t\r\n]*+(?:(?P<s>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")'
    rf"|(?P<n>{JSON_NUMBER_PATTERN}|NaN|-?Infinity)|(?P<w>true|false|null)|(?P<mark>[][{{}}:,]))"
)
# Lexeme kinds that can start a value or a key, given as punctuation or as the group names above.
_VALUE, _NAME = "snw[{", "s"


def _build_token(lexemes: list[str]) -> str | None:
    first = lexemes[0]
    if first in "[{":
        return "".join(lexeme.replace('"', f'"{STRING_TAG}', 1) for lexeme in lexemes)
    if first[0] == '"':
        return STRING_TAG + json.loads(first).encode(errors="replace").decode()
    return {"null": None, "true": first, "false": first}.get(first, NUMBER_TAG + first)


def _parse_entries(line: str) -> list[tuple[str, str | None]] | None:
    """Return the line's (tagged key, token) pairs, or None unless it is exactly one object."""
    members, bracket_stack, lexemes = {}, [], []
    allowed, expects_key, position = "{", False, 0
    while allowed and (match := _LEXEME.match(line, position)):
        position = match.end()
        text = match[match.lastgroup]
        kind = text if match.lastgroup == "mark" else match.lastgroup
        if kind not in allowed:
            return None
        if len(bracket_stack) == 1 and kind in ",}" and lexemes:
            members[_build_token(lexemes[:1])], lexemes = _build_token(lexemes[2:]), []
        elif bracket_stack:
            lexemes.append(text)
        if kind in "[{":
            bracket_stack.append("]" if kind == "[" else "}")
        elif kind in "]}":
            bracket_stack.pop()
        if kind in "[{,:":
            expects_key = kind != ":" and bracket_stack[-1] == "}"
            allowed = (_NAME if expects_key else _VALUE) + (
                bracket_stack[-1] if kind in "[{" else ""
            )
        else:
            after_value = "," + bracket_stack[-1] if bracket_stack else ""
            allowed = ":" if expects_key and kind == "s" else after_value
            expects_key = False
    return (
        None if allowed or line[position:].strip(" \t\r\n") else list(members.items())
    )


def may_be_oversized(line: Column) -> Column:
    size = F.octet_length(line)
    num_brackets = size - F.octet_length(
        F.replace(F.replace(line, F.lit("[")), F.lit("{"))
    )
    return (size > _SAFE_BYTES) | (size > 2 * _SAFE_BRACKETS) & (
        num_brackets > _SAFE_BRACKETS
    )


def parse_oversized_tokens(line: Column) -> Column:
    """Parse objects flagged by `may_be_oversized` into a map of tagged keys to tokens, else null.

    Only flagged lines are sent from the JVM to the Python worker.
    """
    ship_package()

    @F.arrow_udf("map<string, string>")
    def parse_batch(lines: pa.Array) -> pa.Array:
        map_type = pa.map_(pa.string(), pa.string())
        if lines.null_count == len(lines):
            return pa.nulls(len(lines), map_type)
        texts = (data and data.decode(errors="replace") for data in lines.to_pylist())
        return pa.array([text and _parse_entries(text) for text in texts], map_type)

    return parse_batch(F.when(may_be_oversized(line), line.cast("binary")))
