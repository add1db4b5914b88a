"""Small diagnostic reports that longer-running jobs write and log."""

import logging
from collections.abc import Mapping
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame

from tabwright.operators.profiling import class_balance, profile_columns, schema_report
from tabwright.runtime import run_together
from tabwright.schema import ColumnRoles
from tabwright.sources.storage import write_table

MAX_LOGGED_ROWS = 50

log = logging.getLogger(__name__)


def profile_reports(samples: DataFrame, roles: ColumnRoles) -> dict[str, DataFrame]:
    """Build reports on the schema, class balance, and per-column missing values and statistics."""
    return {
        "merged_schema": schema_report(samples),
        "class_balance": class_balance(samples, roles.label),
        "column_profile": profile_columns(samples, roles.numeric),
    }


def _publish_report(name: str, report: DataFrame, output: str) -> DataFrame:
    path = f"{output}/reports/{name}"
    written_df = write_table(report, path)
    if log.isEnabledFor(logging.INFO):
        preview_rows = written_df.orderBy(*written_df.columns).take(MAX_LOGGED_ROWS)
        preview = pd.DataFrame(preview_rows, columns=written_df.columns, dtype=object)
        log.info("%s\n%s", path, preview.to_string(index=False))
    return written_df


def publish(reports: Mapping[str, DataFrame], output: str) -> dict[str, DataFrame]:
    """Write each report to ``<output>/reports/<name>``, log a preview, and return them by name."""
    spark = next(iter(reports.values())).sparkSession
    steps = [
        partial(_publish_report, name, report, output)
        for name, report in reports.items()
    ]
    return dict(zip(reports, run_together(spark, steps)))
