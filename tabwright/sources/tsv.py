"""Tab-separated text without a header, quoting, escapes or comments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.sources.lines import (
    LINE,
    OnMalformed,
    read_lines,
    extract_records,
    skip_blank,
    with_text_record,
)


def parse_tsv(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse leading fields verbatim; rejection reasons are ``missing_field`` and ``empty_field``.

    Extra fields are ignored. Lines are split manually because Spark's CSV reader would flag lines
    with extra fields as corrupt and would not retain the raw text of lines with an empty field.
    """
    tokens = F.split(LINE, "\t", len(columns) + 1)
    fields = {name: F.get(tokens, i) for i, name in enumerate(columns)}
    return with_text_record(lines, fields, allow_empty=False)


def read_tsv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    on_malformed: OnMalformed = "fail",
) -> DataFrame:
    """Read tab-separated files into the given string ``columns``; see `parse_tsv`."""
    return extract_records(
        parse_tsv(skip_blank(read_lines(spark, path)), columns), on_malformed
    )
