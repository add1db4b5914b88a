"""Jobs that validate raw input lines and loaded string values before downstream processing."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.columns import profile_cast_failures
from tabwright.runtime import union_all
from tabwright.schema import EXTRA_FEATURES, LABEL
from tabwright.sources.sample_files import (
    FORMATS,
    summarize_file_validation,
    malformed_lines,
)
from tabwright.sources.storage import new_temp_path, write_table
from tabwright.sources.tables import read_table


def _validate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all(
        fmt.judge(read_table(spark, data_dir, f"{fmt.name}_lines")) for fmt in FORMATS
    )


def validate_sample_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each input file would pass a strict load, and its first malformed line."""
    return summarize_file_validation(_validate_lines(spark, data_dir))


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write malformed lines to a quarantine table, with their location and rejection reason."""
    # Few lines are malformed; without the rebalance every scan task would write a tiny file.
    malformed = malformed_lines(_validate_lines(spark, data_dir)).hint("rebalance")
    return write_table(malformed, output or new_temp_path(spark, "quarantine"))


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the strings that fail a numeric cast, and report the most frequent one per column."""
    extra = read_table(spark, data_dir, "extra_features")
    labels = read_table(spark, data_dir, "user_labels")
    reports = [profile_cast_failures(extra, name, "double") for name in EXTRA_FEATURES]
    return union_all([*reports, profile_cast_failures(labels, LABEL, "int")])
