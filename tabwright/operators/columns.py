"""Cast and select columns."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from tabwright.functions.numbers import to_number


def cast_columns(
    df: DataFrame, columns: Sequence[str], dtype: DataType | str
) -> DataFrame:
    """Cast ``columns`` to ``dtype``. Values that cannot be cast become null instead of raising."""
    target_type = DataType.fromDDL(dtype) if isinstance(dtype, str) else dtype
    if not isinstance(target_type, NumericType):
        return df.withColumns(
            {name: df[name].try_cast(target_type) for name in columns}
        )
    return df.withColumns(
        {
            name: to_number(df[name], df.schema[name].dataType, target_type)
            for name in columns
        }
    )


def normalize_types(df: DataFrame, label: str, keep: Collection[str]) -> DataFrame:
    """Cast the label, if present, to int and every other column not in ``keep`` to double."""
    numeric_cols = [name for name in df.columns if name != label and name not in keep]
    cast_df = cast_columns(df, numeric_cols, "double")
    return cast_columns(cast_df, [label], "int") if label in df.columns else cast_df


def select_model_columns(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    key: str | None = None,
    vector: str | None = None,
) -> DataFrame:
    """Select the feature vector, key, label and feature columns, in that order."""
    return df.select(*(name for name in (vector, key) if name), label, *features)


def profile_cast_failures(
    df: DataFrame, column: str, dtype: DataType | str
) -> DataFrame:
    """Return one row counting the values of ``column`` that are null, castable and not castable.

    ``top_lost_text`` is the most frequent value that fails the cast; ties go to the smallest.
    """
    cast_df = cast_columns(
        df.select(column, df[column].alias("_text")), [column], dtype
    )
    is_converted = F.col("converted")
    failed_value = F.col("lost")
    n = F.col("count")
    outcomes = cast_df.groupBy(
        cast_df[column].isNotNull().alias("converted"),
        F.when(cast_df[column].isNull(), F.col("_text").cast("string")).alias("lost"),
    ).count()
    conditions = {
        "n_null": ~is_converted & failed_value.isNull(),
        "n_converted": is_converted,
        "n_lost": failed_value.isNotNull(),
    }
    return outcomes.agg(
        F.lit(column).alias("column_name"),
        *(
            F.zeroifnull(F.sum(F.when(cond, n))).alias(name)
            for name, cond in conditions.items()
        ),
        F.min(F.when(failed_value.isNotNull(), F.struct(-n, failed_value)))[
            "lost"
        ].alias("top_lost_text"),
    )
