"""Row-level validation of model input, with rejection reasons for invalid rows."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.numbers import is_binary, is_finite
from tabwright.schema import ColumnRoles
from tabwright.sources.storage import REASON, Sifted, write_with_quarantine


def has_valid_features(categorical: Sequence[str], numeric: Sequence[str]) -> Column:
    """Check that all categorical features are non-null and all numeric features are finite."""
    checks = [
        *map(F.isnotnull, categorical),
        *(is_finite(F.col(name)) for name in numeric),
    ]
    return reduce(operator.and_, checks)


def is_valid(roles: ColumnRoles) -> Column:
    """Check that a row can be encoded, split and used for training."""
    has_key_and_label = F.isnotnull(roles.key) & is_binary(F.col(roles.label))
    return has_key_and_label & has_valid_features(roles.categorical, roles.numeric)


def _validation_errors(roles: ColumnRoles) -> dict[str, Column]:
    """Map each validated column to an error code expression that is null for valid values."""
    errors = {
        name: F.when(F.isnull(name), "null")
        for name in (roles.key, roles.label, *roles.features)
    }
    errors[roles.label] = errors[roles.label].when(
        ~is_binary(F.col(roles.label)), "not_binary"
    )
    for name in roles.numeric:
        error = errors[name].when(F.isnan(name), "nan")
        errors[name] = error.when(~is_finite(F.col(name)), "infinite")
    return errors


def with_rejection_reason(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Add a ``reason`` column, e.g. ``label: null, feature_4: nan``. It is null for valid rows."""
    messages = [
        F.concat(F.lit(f"{name}: "), error)
        for name, error in _validation_errors(roles).items()
    ]
    return df.withColumn(REASON, F.when(~is_valid(roles), F.concat_ws(", ", *messages)))


def quarantine_invalid_rows(df: DataFrame, roles: ColumnRoles, path: str) -> Sifted:
    """Write valid rows and invalid rows (with reasons) to separate tables under ``path``."""
    return write_with_quarantine(with_rejection_reason(df, roles), path)


def list_validation_errors(df: DataFrame, row_id: str, roles: ColumnRoles) -> DataFrame:
    """Return one row per invalid value, with its row ID, ``column_name`` and ``problem``.

    The error codes are ``null``, ``nan``, ``infinite`` and, for the label, ``not_binary``.
    """
    errors = _validation_errors(roles)
    wide_df = df.select(row_id, *(error.alias(name) for name, error in errors.items()))
    return wide_df.unpivot(row_id, list(errors), "column_name", "problem").dropna(
        subset="problem"
    )
