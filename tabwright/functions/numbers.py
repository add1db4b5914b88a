"""Column expressions for parsing numeric strings and detecting missing or non-finite values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

# A numeric string is an optional sign followed by a decimal with an optional exponent, or by NaN,
# Infinity or inf (case-insensitive). Leading and trailing spaces are allowed.
NUMBER_PATTERN = r"(?i)\A *+[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|nan|infinity|inf) *+\z"


def parse_number(text: Column) -> Column:
    """Parse a numeric string as a double, returning null for any other text.

    A plain cast would also accept Java literals such as ``1d`` and ``0x1p3``, and would reject
    ``-nan``, the only numeric string that needs the fallback below.
    """
    return F.when(
        text.rlike(NUMBER_PATTERN), F.coalesce(text.try_cast("double"), F.lit(math.nan))
    )


def to_number(
    value: Column, dtype: DataType, target_type: DataType | str = "double"
) -> Column:
    """Cast a column from ``dtype`` to the numeric ``target_type``, returning null on failure.

    Casts to an integer type truncate toward zero, so the string ``1.0`` becomes 1.
    """
    number = parse_number(value) if isinstance(dtype, StringType) else value
    return number.try_cast(target_type)


def is_finite(number: Column) -> Column:
    """Check that a number is not null, infinite or NaN (which Spark sorts last). Never null."""
    return number.isNotNull() & (number > -math.inf) & (number < math.inf)


def finite_or_null(number: Column) -> Column:
    """Cast to double and replace non-finite values with null so that aggregates skip them."""
    double = number.cast("double")
    return F.when(F.abs(double) < math.inf, double)


def is_nan(value: Column, dtype: DataType) -> Column:
    """Check whether a value is NaN or a string that parses as NaN."""
    if isinstance(dtype, StringType):
        return value.rlike(r"(?i)\A *+[+-]?nan *+\z")
    if isinstance(dtype, DoubleType | FloatType):
        return F.isnan(value)
    return F.lit(False)


def is_binary(label: Column) -> Column:
    """Check whether a label is 0 or 1. Never null."""
    return label.isNotNull() & label.isin(0, 1)


def double_array(values: Sequence[float]) -> Column:
    """Build a constant array of doubles whose expression tree stays small at any length."""
    strings = F.split(F.lit(",".join(map(repr, values))), ",") if values else F.array()
    return strings.cast("array<double>")
