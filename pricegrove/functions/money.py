"""Column expressions for price formatting and the suggested range around an estimate."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricegrove.functions.numbers import nan_to_null

# The suggested range is a fixed +/-10% band, not a confidence interval.
LOW_FACTOR, HIGH_FACTOR = 0.9, 1.1


def format_millions(price_m: Column) -> Column:
    """Format a price in millions: ``1234.5`` becomes ``1,234.50 M``."""
    return F.concat(_format_with_commas(nan_to_null(price_m), 2), F.lit(" M"))


def format_lkr(price_m: Column) -> Column:
    """``12.3456`` becomes ``LKR 12,345,600``."""
    return F.concat(
        F.lit("LKR "), _format_with_commas(nan_to_null(price_m) * 1_000_000, 0)
    )


def price_range_columns(price: Column) -> dict[str, Column]:
    """Return the ``low_price`` and ``high_price`` columns of the suggested range."""
    return {"low_price": price * LOW_FACTOR, "high_price": price * HIGH_FACTOR}


def formatted_price_columns(price_m: Column) -> dict[str, Column]:
    """Return display columns for the price in millions, the price in whole rupees and the suggested range."""
    return {
        "price_text": format_millions(price_m),
        "lkr_text": format_lkr(price_m),
        "low_text": format_millions(price_m * LOW_FACTOR),
        "high_text": format_millions(price_m * HIGH_FACTOR),
    }


def _format_with_commas(value: Column, decimals: int) -> Column:
    """Format a double with thousands separators, rounding its exact value half to even.

    ``format_number`` pads a double with zeros after 17 digits. Doubles that large are integers,
    so values of up to 37 digits are reconstructed exactly as decimals instead.
    """
    low_bits = value % 2**62
    exact_decimal = ((value - low_bits) / 2**62).cast("bigint").cast(
        "decimal(19)"
    ) * 2**62 + low_bits.cast("bigint")
    needs_decimal = F.abs(value).between(2.0**53, 2.0**124)
    return F.when(needs_decimal, F.format_number(exact_decimal, decimals)).otherwise(
        F.format_number(value, decimals)
    )
