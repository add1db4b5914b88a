"""Tests for column casting, column selection and single-table profiling."""

import math

import pytest

from tabwright.operators import profiling
from tabwright.operators.columns import (
    cast_columns,
    normalize_types,
    select_model_columns,
)
from tabwright.operators.validation import quarantine_invalid_rows
from tabwright.runtime import literal_frame
from tabwright.schema import ColumnRoles
from tests.compare import assert_rows


@pytest.fixture(scope="module")
def samples(spark):
    rows = [
        ("u1", "1.0", "A", "9.5", 1.0),
        ("u2", "0", "B", "10.5", math.nan),
        ("u3", "0.7", None, "2.0", None),
        ("u4", "yes", "A", "8.0", math.inf),
        ("u5", None, "A", " nan", 3.0),
    ]
    return literal_frame(
        spark, rows, "id string, y string, kind string, text string, x double"
    )


def test_cast_returns_null_for_invalid_values(spark):
    rows = [("1.9", 3e9, "2025-03-03"), ("1d", 2.5, "no")]
    df = literal_frame(spark, rows, "a string, b double, c string")
    assert_rows(cast_columns(df, ["a", "b"], "int").drop("c"), [(1, None), (None, 2)])
    assert cast_columns(df, ["c"], "date").filter("c IS NULL").count() == 1


def test_types_are_normalized_in_place(samples):
    typed_df = normalize_types(samples, "y", keep=["id", "kind"])
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "string",
        "int",
        "string",
        "double",
        "double",
    ]
    assert [row.y for row in typed_df.collect()] == [1, 0, 0, None, None]


def test_model_columns_are_selected_in_fixed_order(samples):
    assert select_model_columns(samples, "y", ["x", "kind"]).columns == [
        "y",
        "x",
        "kind",
    ]
    with_key_and_vector = select_model_columns(samples, "y", ["x"], "id", "text")
    assert with_key_and_vector.columns == ["text", "id", "y", "x"]


def test_column_roles_reject_reserved_names_and_unknown_categoricals():
    with pytest.raises(ValueError, match=r"Rename \['label', 'side'\]"):
        ColumnRoles("id", "y", ("side", "label"))
    with pytest.raises(ValueError, match="not features"):
        ColumnRoles("id", "label", ("x",), categorical=("kind",))


def test_shape_and_schema(samples):
    assert_rows(profiling.table_shape(samples), [(5, 5)])
    assert tuple(profiling.schema_report(samples).collect()[-1]) == (
        5,
        "x",
        "double",
        True,
    )


def test_class_balance_keeps_null_as_a_class(samples):
    balance = profiling.class_balance(samples, "kind")
    assert_rows(balance, [("A", 3, 0.6), ("B", 1, 0.2), (None, 1, 0.2)])


def test_nan_and_null_are_counted_separately(samples):
    counts = profiling.missing_counts(samples, ["kind", "text", "x"])
    assert_rows(counts, [("kind", 0, 1), ("text", 1, 0), ("x", 1, 1)])
    assert profiling.missing_counts(samples).count() == 5


def test_statistics_are_numeric_and_skip_non_finite_values(samples):
    stats_df = profiling.describe_columns(samples, exclude=["id", "y", "kind"])
    text_stats = ("text", 5, 4, 7.5, math.sqrt(14.5), 2.0, 10.5)
    assert_rows(stats_df, [text_stats, ("x", 4, 2, 2.0, math.sqrt(2), 1.0, 3.0)])


def test_distinct_values_are_reported_as_strings(samples):
    value_counts = profiling.count_values(samples.filter("id < 'u4'"), ["kind", "x"])
    expected = {"kind": ["A", "B", None], "x": ["1.0", "NaN", None]}
    assert_rows(
        value_counts,
        [(name, value, 1) for name in expected for value in expected[name]],
    )


def test_invalid_rows_are_quarantined_once_with_all_reasons(spark, samples, tmp_path):
    roles = ColumnRoles("id", "y", ("kind", "text", "x"), categorical=("kind",))
    quarantine_invalid_rows(
        normalize_types(samples, "y", ["id", "kind"]), roles, f"{tmp_path}/rows"
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/rows/part=accepted").select("id"), [("u1",)]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/rows/part=quarantine").select("id", "reason"),
        [
            ("u2", "x: nan"),
            ("u3", "kind: null, x: null"),
            ("u4", "y: null, x: infinite"),
            ("u5", "y: null, text: nan"),
        ],
    )
