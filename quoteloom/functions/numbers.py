"""Numeric expressions that handle nulls, NaN, infinities and non-numeric strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteloom.functions.columns import ColumnOrName, as_column

# Relative tolerance: smaller differences are treated as floating-point error.
TOLERANCE = 1e-9

_DECIMAL_PATTERN = r"^ *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is neither NaN nor infinite; null for null input."""
    # Spark sorts NaN above infinity, so one comparison excludes both.
    return F.abs(value) < math.inf


def is_positive(value: ColumnOrName) -> Column:
    """Return whether the value is finite and positive; null for null input."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), as_column(value))


def positive_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return F.when(is_positive(value), as_column(value))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal with optional sign, exponent and padding; null if invalid.

    A plain cast is too lenient: it also accepts ``NaN``, ``inf``, ``1d`` and hexadecimal.
    """
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def pct_change(base: ColumnOrName, value: ColumnOrName) -> Column:
    """Return the percent change from ``base``; null if it is 0 or either input is not finite."""
    base = finite_or_null(base)
    return F.try_divide(finite_or_null(value) - base, base) * 100


def exceeds(
    value: ColumnOrName, threshold: ColumnOrName, scale: ColumnOrName
) -> Column:
    """Return whether ``value`` exceeds ``threshold`` by more than ``abs(scale) * TOLERANCE``."""
    return as_column(value) - as_column(threshold) > F.abs(scale) * TOLERANCE


def floor_divide(value: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers without loss of precision, rounding toward negative infinity."""
    value, divisor = as_column(value), F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
