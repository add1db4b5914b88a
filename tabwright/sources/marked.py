"""Marker-delimited text: each value follows ``<name>=``, with no separator between fields."""

import re
from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.sources.lines import (
    LINE,
    OnMalformed,
    read_lines,
    extract_records,
    skip_blank,
    with_text_record,
)


def _build_markers(fields: Sequence[str]) -> list[str]:
    markers = [f"{name}=" for name in fields]
    for marker, other_marker in permutations(markers, 2):
        if marker in other_marker:
            raise ValueError(
                f"The marker {marker!r} cannot be told from {other_marker!r}."
            )
    return markers


def _extract_marker_value(marker: str, line: Column, markers: Sequence[str]) -> Column:
    value = F.substr(line, F.instr(line, marker) + len(marker))
    for delimiter in markers:
        value = F.substring_index(value, delimiter, 1)
    return F.when(line.contains(marker), value)


def parse_marked(
    lines: DataFrame, fields: Sequence[str], positional: bool = False, trim: bool = True
) -> DataFrame:
    """Parse ``fields`` as strings; rejection reasons are ``missing_field`` and ``empty_field``.

    A value runs from its marker's first occurrence to the next marker or the end of the line; text
    before the first marker is ignored. With ``positional``, values are assigned to fields in order,
    regardless of the preceding marker, and may be empty. ``trim`` strips surrounding spaces.
    """
    line = F.col(LINE)
    markers = _build_markers(fields)
    if positional:
        tokens = F.split(line, "|".join(map(re.escape, markers)), len(fields) + 2)
        values = [F.get(tokens, i) for i in range(1, len(fields) + 1)]
    else:
        values = [_extract_marker_value(marker, line, markers) for marker in markers]
    values_by_field = dict(zip(fields, map(F.trim, values) if trim else values))
    return with_text_record(lines, values_by_field, allow_empty=positional)


def read_marker_delimited(
    spark: SparkSession,
    path: str,
    fields: Sequence[str],
    positional: bool = False,
    trim: bool = True,
    on_malformed: OnMalformed = "fail",
) -> DataFrame:
    """Read marker-delimited files into one string column per field; see `parse_marked`."""
    lines = skip_blank(read_lines(spark, path))
    return extract_records(parse_marked(lines, fields, positional, trim), on_malformed)
