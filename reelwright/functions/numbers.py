"""Number and boolean parsing, plus arithmetic helpers. Invalid input returns null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
_FLOAT_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def whole_number(text: Column, data_type: str = "int") -> Column:
    """Parse a plain decimal number, truncating toward zero. Return null if it overflows ``data_type``."""
    return F.when(
        text.rlike(_PLAIN_NUMBER_PATTERN),
        F.substring_index(text, ".", 1).try_cast(data_type),
    )


def truncated_int(value: Column) -> Column:
    """Truncate a double toward zero. Return null for NaN, infinities and values outside the 32-bit range."""
    return F.when((value > -(2.0**31) - 1) & (value < 2.0**31), value.cast("int"))


def is_finite(value: Column) -> Column:
    """Return false for NaN and both infinities. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def nan_to_null(value: Column) -> Column:
    return F.when(~F.isnan(value), value)


def parse_finite_double(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation."""
    value = text.try_cast("double")
    return F.when(text.rlike(_FLOAT_PATTERN) & is_finite(value), value)


def probability(text: Column) -> Column:
    """Parse a number in [0, 1] in decimal or scientific notation."""
    value = text.try_cast("double")
    return F.when(text.rlike(_FLOAT_PATTERN) & value.between(0.0, 1.0), F.abs(value))


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false`` case-insensitively. Unlike a cast, this rejects ``1``, ``yes`` and padding."""
    lowered = F.lower(text)
    return F.when(lowered == "true", True).when(lowered == "false", False)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum a column over a group, optionally filtered by ``where``. Return 0 if there are no values."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def in_range_flag(value: Column, low: int, high: int) -> Column:
    """Return 1 if ``value`` is between ``low`` and ``high`` inclusive, otherwise 0 (including for null)."""
    return F.when(value.between(low, high), 1).otherwise(0)
