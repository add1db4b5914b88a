"""Jobs that read a folder of ``*.json``, ``*.custom`` and ``*.tsv`` sample files.

Each file is parsed once into ``<output>/loaded/<format>``. Blank lines are skipped, and malformed
lines are written there under ``part=quarantine`` with their file name and raw text.
"""

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.keys import audit_merge
from tabwright.operators.merged_profile import merged_class_balance, profile_merged
from tabwright.operators.profiling import schema_report, table_shape
from tabwright.plans.reports import publish
from tabwright.plans.samples import merge_typed, cast_sources
from tabwright.plans.workflow import (
    FitOn,
    predict_unlabelled,
    run_tuning_workflow,
    run_workflow,
)
from tabwright.runtime import run_together, union_all
from tabwright.schema import KEY, LABEL, USER_ROLES
from tabwright.sources.lines import LINE, read_lines, with_line_numbers
from tabwright.sources.sample_files import (
    FORMATS,
    Formats,
    summarize_file_validation,
    load_sample_files,
)
from tabwright.sources.storage import new_temp_path, write_table


def validate_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    formats: Formats = FORMATS,
) -> DataFrame:
    """Report whether each file would pass a strict load, and its first malformed line."""
    validated = (fmt.judge(read_lines(spark, fmt.files(folder))) for fmt in formats)
    summary = summarize_file_validation(
        union_all(with_line_numbers(lines.drop(LINE)) for lines in validated)
    )
    return publish({"files": summary}, output or new_temp_path(spark, "validate"))[
        "files"
    ]


def merge_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    formats: Formats = FORMATS,
) -> DataFrame:
    """Merge the files into the typed table ``<output>/samples``, and report on each join."""
    output = output or new_temp_path(spark, "merge")
    sources = load_sample_files(spark, folder, f"{output}/loaded", formats)
    samples = write_table(merge_typed(sources), f"{output}/samples")
    reports = {
        "merge_audit": audit_merge(sources, KEY),
        "merged_schema": schema_report(samples),
        "merged_shape": table_shape(samples),
    }
    publish(reports, output)
    return samples


def profile_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    formats: Formats = FORMATS,
) -> DataFrame:
    """Report the type, missing values and statistics of each column of the merged files.

    Also writes a class balance report. The join is never materialized, so users duplicated in all
    three files do not cause join fan-out.
    """
    output = output or new_temp_path(spark, "profile")
    sources = cast_sources(
        load_sample_files(spark, folder, f"{output}/loaded", formats)
    )
    reports = {
        "class_balance": merged_class_balance(sources, KEY, LABEL),
        "column_profile": profile_merged(sources, KEY, USER_ROLES.numeric),
    }
    return publish(reports, output)["column_profile"]


def classify_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    formats: Formats = FORMATS,
    fit_on: FitOn = "train",
) -> DataFrame:
    """Train logistic regression, decision tree and random forest models; return test metrics."""
    output = output or new_temp_path(spark, "classify")
    sources = load_sample_files(spark, folder, f"{output}/loaded", formats)
    return run_workflow(sources, fit_on=fit_on, output=output)["metrics"]


def tune_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    formats: Formats = FORMATS,
    fit_on: FitOn = "train",
) -> DataFrame:
    """Train four classifiers and a tuned GBT model on the files, and return their test AUCs.

    The tuned model is saved to ``<output>/model``, ready to score new samples.
    """
    output = output or new_temp_path(spark, "tune")
    sources = load_sample_files(spark, folder, f"{output}/loaded", formats)
    return run_tuning_workflow(sources, fit_on=fit_on, output=output)["metrics"]


def predict_from_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    formats: Formats = FORMATS,
) -> DataFrame:
    """Classify users that have features but no label, using the best of three classifiers."""
    output = output or new_temp_path(spark, "predict")
    return predict_unlabelled(
        load_sample_files(spark, folder, f"{output}/loaded", formats), output
    )
