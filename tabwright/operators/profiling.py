"""Data profiling: shape, schema, class balance, missing values and summary statistics.

Each report is a single aggregation, however many columns it covers.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tabwright.functions.numbers import finite_or_null, is_nan
from tabwright.operators.columns import cast_columns
from tabwright.runtime import literal_frame

STATISTICS = ("mean", "stddev", "min", "max")


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_cols``."""
    return df.agg(F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_cols"))


def schema_report(df: DataFrame) -> DataFrame:
    """Return one row per column with its 1-based position, name, data type and nullability."""
    rows = [
        (position, field.name, field.dataType.simpleString(), field.nullable)
        for position, field in enumerate(df.schema, start=1)
    ]
    ddl = "position int, column_name string, dtype string, nullable boolean"
    return literal_frame(df.sparkSession, rows, ddl)


def with_fraction(counts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``fraction``: ``n`` divided by the grand total, or by its ``within`` group's total."""
    if within:
        total = F.sum("n").over(Window.partitionBy(*within))
    else:
        total = counts.agg(F.sum("n")).scalar()
    return counts.withColumn("fraction", F.col("n") / total)


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Return the row count and fraction for each label, treating null as a separate label."""
    return with_fraction(df.groupBy(label).agg(F.count("*").alias("n")))


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[StructField], dict[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and ``column_name`` with the aggregates from ``build_aggs``.

    All columns are aggregated in wide format, and only the results are unpivoted.
    """
    agg_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            *(
                expr.alias(metric)
                for metric, expr in build_aggs(df.schema[name]).items()
            ),
        )
        for name in columns
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*agg_structs).alias("_all"))
        .select(*by, F.inline("_all"))
    )


def complete_column_report(
    report_df: DataFrame, columns: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Add rows for ``columns`` missing from the report, with zero ``counts`` and null elsewhere."""
    names_df = literal_frame(
        report_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(report_df, "column_name", "left").fillna(0, list(counts))


def _missing_count_exprs(field: StructField) -> dict[str, Column]:
    value = F.col(field.name)
    return {
        "n_null": F.count("*") - F.count(value),
        "n_nan": F.count_if(is_nan(value, field.dataType)),
    }


def _statistic_exprs(field: StructField) -> dict[str, Column]:
    finite_value = finite_or_null(F.col(field.name))
    return {
        "n_finite": F.count(finite_value),
        "mean": F.avg(finite_value),
        "stddev": F.stddev_samp(finite_value),
        "min": F.min(finite_value),
        "max": F.max(finite_value),
    }


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count NaN and null values separately per column. Strings that parse as NaN count as NaN."""
    counts_df = aggregate_per_column(
        df, df.columns if columns is None else columns, _missing_count_exprs
    )
    return counts_df.select("column_name", "n_nan", "n_null")


def describe_columns(
    df: DataFrame, exclude: Collection[str] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample stddev, min and max for columns not in ``exclude`` or ``by``.

    Strings are cast to double first, so min and max are numeric rather than lexicographic. ``n``
    counts non-null values. The statistics use only the ``n_finite`` finite values, since a single
    NaN would propagate to the results.
    """
    columns = [name for name in df.columns if name not in exclude and name not in by]
    numeric_df = cast_columns(df, columns, "double")
    return aggregate_per_column(
        numeric_df,
        columns,
        lambda field: {"n": F.count(field.name), **_statistic_exprs(field)},
        by,
    )


def profile_columns(
    df: DataFrame, numeric_columns: Collection[str], by: Sequence[str] = ()
) -> DataFrame:
    """Report each column's type, row count and missing counts, plus statistics for numeric ones."""
    null_statistics = {
        "n_finite": F.lit(None).cast("bigint"),
        **dict.fromkeys(STATISTICS, F.lit(None).cast("double")),
    }

    def build_aggs(field: StructField) -> dict[str, Column]:
        return {
            "dtype": F.lit(field.dataType.simpleString()),
            "n_rows": F.count("*"),
            **_missing_count_exprs(field),
            **(
                _statistic_exprs(field)
                if field.name in numeric_columns
                else null_statistics
            ),
        }

    return aggregate_per_column(
        df, [name for name in df.columns if name not in by], build_aggs, by
    )


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` per column and distinct ``value`` (as a string), including null."""
    string_df = cast_columns(df.select(*columns), columns, "string")
    unpivoted_df = string_df.unpivot([], list(columns), "column_name", "value")
    return unpivoted_df.groupBy("column_name", "value").agg(F.count("*").alias("n"))
