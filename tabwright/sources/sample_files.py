"""Loading and line-level validation for the three sample file formats in a delivery."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.runtime import run_together
from tabwright.schema import EXTRA_FEATURES, JSON_RECORD_SCHEMA, KEY, LABEL
from tabwright.sources.json_lines import parse_json
from tabwright.sources.lines import (
    FILE,
    LINE,
    RECORD,
    is_blank,
    read_lines,
    skip_blank,
    write_records,
)
from tabwright.sources.marked import parse_marked
from tabwright.sources.storage import REASON, Sifted
from tabwright.sources.tsv import parse_tsv


@dataclass(frozen=True)
class SampleFormat:
    """A sample file format: the extension of its files (or part-file directories) and a parser."""

    name: str
    extension: str
    parse: Callable[[DataFrame], DataFrame]

    def files(self, input_dir: str) -> str:
        return f"{input_dir}/*.{self.extension}"

    def load(self, spark: SparkSession, input_dir: str, output: str) -> Sifted:
        """Parse this format's files in ``input_dir`` into the table ``<output>/<name>``."""
        lines = skip_blank(read_lines(spark, self.files(input_dir)))
        return write_records(self.parse(lines), f"{output}/{self.name}")

    def judge(self, lines: DataFrame) -> DataFrame:
        """Validate lines, adding ``source``, a ``blank`` flag and a ``reason`` if malformed."""
        blank = is_blank(F.col(LINE))
        columns = {
            "source": F.lit(self.name),
            "blank": blank,
            REASON: F.when(~blank, F.col(REASON)),
        }
        return self.parse(lines).drop(RECORD).withColumns(columns)


_parse_extra = partial(parse_marked, fields=(KEY, *EXTRA_FEATURES))

JSON_FILES = SampleFormat(
    "json", "json", partial(parse_json, schema=JSON_RECORD_SCHEMA)
)
MARKER_FILES = SampleFormat("marker", "custom", _parse_extra)
POSITIONAL_MARKER_FILES = SampleFormat(
    "marker", "custom", partial(_parse_extra, positional=True, trim=False)
)
LABEL_FILES = SampleFormat("label", "tsv", partial(parse_tsv, columns=(KEY, LABEL)))

Formats = Sequence[SampleFormat]
FORMATS = (JSON_FILES, MARKER_FILES, LABEL_FILES)
POSITIONAL_FORMATS = (JSON_FILES, POSITIONAL_MARKER_FILES, LABEL_FILES)


def load_sample_files(
    spark: SparkSession, input_dir: str, output: str, formats: Formats = FORMATS
) -> dict[str, DataFrame]:
    """Return each format's records in merge order; quarantine malformed lines under ``output``."""
    tables = run_together(
        spark, [partial(fmt.load, spark, input_dir, output) for fmt in formats]
    )
    return {fmt.name: table.accepted for fmt, table in zip(formats, tables)}


def malformed_lines(validated_df: DataFrame) -> DataFrame:
    """Return the non-blank malformed lines from the numbered output of `SampleFormat.judge`."""
    # Avoid a filter: predicate pushdown would rerun the parsers for each term of the predicate.
    reason = F.explode(F.when(F.isnotnull(REASON), F.array(REASON)))
    return validated_df.select("source", FILE, "line_no", LINE, reason.alias(REASON))


def summarize_file_validation(validated_df: DataFrame) -> DataFrame:
    """Report each file's total, blank and malformed line counts and if a strict load would pass."""
    return validated_df.groupBy("source", FILE).agg(
        F.count("*").alias("n_lines"),
        F.count_if("blank").alias("n_blank"),
        F.count(REASON).alias("n_malformed"),
        F.min(F.when(F.isnotnull(REASON), F.col("line_no"))).alias("first_bad_line"),
        (F.count(REASON) == 0).alias("passed"),
    )
