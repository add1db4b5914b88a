"""Line-based text file reading and malformed line handling.

A *parser* takes rows with a ``line_text`` column and adds a ``record`` struct and a rejection
``reason``, which is null for a well-formed line. Parsers work on files, stored lines and streams.
"""

import operator
from collections.abc import Mapping
from functools import reduce
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.sources.numbering import add_row_numbers
from tabwright.sources.storage import REASON, Sifted, write_with_quarantine

FILE = "file_name"
LINE = "line_text"
RECORD = "record"

OnMalformed = Literal["fail", "null", "drop"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` into one row per line, with ``file_name`` and ``line_text``."""
    lines = spark.read.text(path)
    return lines.select(
        F.col("_metadata.file_path").alias(FILE), F.col("value").alias(LINE)
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, the 1-based position in the file, to unfiltered rows from `read_lines`.

    Large files are still read in parallel splits. This writes one copy of the rows to storage,
    so select only the required columns first.
    """
    return add_row_numbers(
        lines, "line_no", F.col("_metadata.file_block_start"), by=[FILE]
    )


def is_blank(line: Column) -> Column:
    """Return true if the line is empty or contains only spaces and tabs."""
    return F.btrim(line, F.lit(" \t")) == ""


def skip_blank(lines: DataFrame) -> DataFrame:
    return lines.filter(~is_blank(F.col(LINE)))


def with_text_record(
    lines: DataFrame, fields: Mapping[str, Column], allow_empty: bool
) -> DataFrame:
    """Add ``record`` and ``reason`` for a format whose string fields are all required."""
    values = [F.col(RECORD)[name] for name in fields]
    reason = F.when(reduce(operator.or_, map(F.isnull, values)), "missing_field")
    if not allow_empty:
        reason = reason.when(F.lit("").isin(values), "empty_field")
    record = F.struct(*(value.alias(name) for name, value in fields.items()))
    return lines.withColumn(RECORD, record).withColumn(REASON, reason)


def extract_records(parsed_df: DataFrame, on_malformed: OnMalformed) -> DataFrame:
    """Expand records into columns. Malformed lines fail the job, yield nulls, or are dropped."""
    if on_malformed not in get_args(OnMalformed):
        raise ValueError(
            f"on_malformed must be one of {get_args(OnMalformed)}: {on_malformed!r}"
        )
    records = F.when(F.isnull(REASON), F.array(RECORD))
    if on_malformed == "fail":
        message = F.format_string("Malformed line (%s) in %s: %s", REASON, FILE, LINE)
        records = records.otherwise(F.raise_error(message))
    # Avoid a filter: predicate pushdown would parse every line a second time.
    return parsed_df.select(
        F.inline_outer(records) if on_malformed == "null" else F.inline(records)
    )


def flatten_for_storage(parsed_df: DataFrame) -> DataFrame:
    """Flatten the record struct into columns, keeping the raw text only for malformed lines."""
    malformed_text = F.when(F.isnotnull(REASON), F.col(LINE))
    return (
        parsed_df.withColumn(LINE, malformed_text)
        .select("*", f"{RECORD}.*")
        .drop(RECORD)
    )


def write_records(parsed_df: DataFrame, path: str) -> Sifted:
    """Write flattened records to ``path``, quarantining malformed lines with file name and text.

    Downstream steps read Parquet, so the text is parsed only once.
    """
    stored = write_with_quarantine(flatten_for_storage(parsed_df), path)
    return Sifted(
        stored.accepted.drop(FILE, LINE), stored.quarantine.select(FILE, LINE, REASON)
    )
