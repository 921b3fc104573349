"""Exact integer and decimal arithmetic that avoids binary floating point."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough to sum microseconds over trillions of rows, with headroom for the scaling in rounded_ratio.
WIDE_DECIMAL = "decimal(30,2)"


def truncated_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the quotient as a bigint, truncated towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Return the quotient as a bigint, rounded down. ``divisor`` must be positive."""
    return truncated_div(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def rounded_div(dividend: Column, divisor: Column) -> Column:
    """Return the quotient as a bigint, rounded half away from zero."""
    return truncated_div(dividend * 2, divisor) - truncated_div(dividend, divisor)


def rounded_ratio(
    numerator: Column, denominator: Column, precision: int, scale: int
) -> Column:
    """Return the ratio as ``decimal(precision, scale)``, rounded half away from zero, or null for a zero denominator.

    Both operands must be integers or have at most two decimal places. This avoids double rounding: Spark's decimal
    division already rounds once, and rounding that result again can give the wrong last digit.
    """
    divisor = denominator.cast(WIDE_DECIMAL)
    unscaled_value = rounded_div(numerator.cast(WIDE_DECIMAL) * 10**scale, divisor)
    ratio = unscaled_value.cast("decimal(19,0)") * F.lit(Decimal(1).scaleb(-scale))
    return F.when(divisor != 0, ratio.cast(f"decimal({precision},{scale})"))


def rounded_percent(part: Column, total: Column, precision: int, scale: int) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded as in :func:`rounded_ratio`."""
    return rounded_ratio(part * 100, total, precision, scale)


def money_sum(amount: Column | str, precision: int = 20) -> Column:
    """Return the exact sum of a monetary column, or null if it has no non-null values."""
    return F.sum(amount).cast(f"decimal({precision},2)")


def coalesce_zero(value: Column | str) -> Column:
    """Replace nulls in ``value`` with zero."""
    return F.coalesce(value, F.lit(0))
