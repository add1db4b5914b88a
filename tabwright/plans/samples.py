"""Shared preparation steps: casting and merging sources, and the default train/test split."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tabwright.operators.columns import normalize_types, select_model_columns
from tabwright.operators.features import Encoding, fit_features
from tabwright.operators.keys import Sources
from tabwright.operators.merge import merge_sources
from tabwright.operators.split import split_train_test
from tabwright.operators.validation import is_valid
from tabwright.schema import KEY, LABEL, SOURCE_TABLES, USER_ROLES, ColumnRoles
from tabwright.sources.tables import read_sources, read_table


def cast_source(source: DataFrame, roles: ColumnRoles = USER_ROLES) -> DataFrame:
    """Cast the label to integer, and numeric features stored as non-numeric types to double."""
    numeric_cols = {
        field.name for field in source.schema if isinstance(field.dataType, NumericType)
    }
    passthrough_cols = [
        name
        for name in source.columns
        if name in numeric_cols or name not in roles.numeric
    ]
    return normalize_types(source, roles.label, passthrough_cols)


def cast_sources(
    sources: Sources, roles: ColumnRoles = USER_ROLES
) -> dict[str, DataFrame]:
    return {name: cast_source(source, roles) for name, source in sources.items()}


def read_typed_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return cast_sources(read_sources(spark, data_dir))


def merge_typed(sources: Sources, roles: ColumnRoles = USER_ROLES) -> DataFrame:
    """Build the typed sample table, casting first so the join shuffles numbers, not strings."""
    merged = merge_sources(cast_sources(sources, roles), roles.key)
    return select_model_columns(merged, roles.label, roles.features, roles.key)


def cast_sources_with_load_day(sources: Sources) -> Sources:
    """Cast each source and replace ``loaded_at`` with a ``<source>_day`` date column."""
    return {
        name: cast_source(df)
        .withColumn(f"{name}_day", F.to_date("loaded_at"))
        .drop("loaded_at")
        for name, df in sources.items()
    }


def with_ready_day(merged: DataFrame) -> DataFrame:
    """Select the sample columns and add ``ready_day``, the latest load date across sources.

    Expects the merged output of `cast_sources_with_load_day`.
    """
    ready_day = F.greatest(*(f"{name}_day" for name in SOURCE_TABLES)).alias(
        "ready_day"
    )
    return merged.select(KEY, LABEL, *USER_ROLES.features, ready_day)


def read_valid_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled samples that have a user ID, a binary label and no missing features."""
    return read_table(spark, data_dir, "labelled_samples").filter(is_valid(USER_ROLES))


class EncodedSplit(NamedTuple):
    """Training and test sets with a ``features`` vector column, and the fitted encoding."""

    train: DataFrame
    test: DataFrame
    encoding: Encoding


def encode_split(
    train: DataFrame,
    test: DataFrame,
    roles: ColumnRoles = USER_ROLES,
    fit_on: DataFrame | None = None,
) -> EncodedSplit:
    """Fit an encoding on ``fit_on`` (default: ``train``) and apply it to both splits."""
    fit_df = train if fit_on is None else fit_on
    encoding = fit_features(fit_df, roles.categorical, roles.numeric, "keep")
    train, test = (
        encoding.transform(df).withColumnRenamed(roles.label, LABEL)
        for df in (train, test)
    )
    return EncodedSplit(train, test, encoding)


def user_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Split the valid samples 80/20 by user, so no test user leaks into the training set."""
    return split_train_test(read_valid_samples(spark, data_dir), key=KEY)


def encode_user_split(spark: SparkSession, data_dir: str) -> EncodedSplit:
    return encode_split(*user_split(spark, data_dir))
