"""Arithmetic for monetary amounts and rates. Results are rounded once, half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column, denominator: Column, places: int = 0) -> Column:
    """Return the exact ratio rounded to ``places`` decimals, or null if the denominator is zero.

    Spark's decimal division already rounds, and double rounding can be off by a cent. Instead, the
    quotient is truncated to one extra digit, which is all that rounding depends on. The numerator
    may have up to four decimal places.
    """
    scale = places + 1
    scaled = numerator.cast("decimal(30,4)") * 10**scale
    truncated = F.call_function("div", scaled, F.when(denominator != 0, denominator))
    return F.round(truncated * F.lit(Decimal(1).scaleb(-scale)), places)


def rounded_mean(value: Column, places: int = 0) -> Column:
    """Aggregate non-null values to their exact mean, rounded to ``places`` decimals."""
    return rounded_ratio(F.sum(value), F.count(value), places)


def rounded_percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a rounded percentage of ``total``, or null if ``total`` is zero."""
    return rounded_ratio(100 * part, total).cast("int")


def float_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid decimal precision loss; return null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def scale_by_percent(value: Column, percent: Column) -> Column:
    """Apply a percentage change to an integer and round the result to a bigint."""
    return scale_by_percent_decimal(value, percent).cast("bigint")


def scale_by_percent_decimal(value: Column, percent: Column) -> Column:
    """Like ``scale_by_percent``, but return a decimal to avoid overflow."""
    return F.round(
        value.cast("decimal(20,0)") * (percent + 100) * F.lit(Decimal("0.01"))
    )
