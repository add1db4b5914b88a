"""Helpers for comparing results against DuckDB queries and expected rows."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tabwright.schema import TABLES

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "DOUBLE[]": "array<double>"}


def query(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run ``sql`` in an in-process DuckDB that has a view for each table."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection.execute(sql)


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with exact values first, so floating-point error cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    doubles = [value for value in row if isinstance(value, float | None)]
    doubles += [item for value in row if isinstance(value, list) for item in value]
    return exact_values, [
        repr(value and value + 0.0 or value is None) for value in doubles
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-12)
    return left == right


def assert_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for doubles."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _values_match(left, right)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (got, wanted): {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    result = query(data_dir, sql)
    dtypes = [
        (name, SPARK_TYPES.get(str(t), str(t).lower()))
        for name, t, *_ in result.description
    ]
    assert actual.dtypes == dtypes, f"{actual.dtypes} instead of {dtypes}"
    assert_rows(actual, result.fetchall())
