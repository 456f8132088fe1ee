"""Numeric column expressions that represent missing values as null, never NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number and propagates it through sums."""
    return F.when(~F.isnan(value), value)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number. Anything else yields null, including castable strings such as ``15d``."""
    number = F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(number) < math.inf, number)


def truncate(value: Column) -> Column:
    """Truncate a double of any magnitude toward zero."""
    return value - value % 1


def to_int(value: Column) -> Column:
    """Truncate toward zero and cast to int, returning null on overflow."""
    return truncate(value).try_cast("int")


def clip(value: Column, low: float | None, high: float | None) -> Column:
    """Clamp a value to the bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def is_outside(value: Column, low: float | None, high: float | None) -> Column:
    """Check whether a value is strictly outside the bounds. Comparisons with null count as false."""
    return F.coalesce((value < low) | (value > high), F.lit(False))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round a double using its exact binary value; ``round`` and ``bround`` use its decimal representation."""
    return F.replace(F.format_number(value, decimals), F.lit(","), F.lit("")).cast(
        "double"
    )
