"""Exact arithmetic on decimal amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, try_mod

from chargemart.functions.expressions import sum_or_zero


def rounded_ratio(
    numerator: Column, denominator: Column, precision: int = 12, scale: int = 2
) -> Column:
    """Return the exact quotient rounded once, half away from zero; null for a zero denominator.

    ``round(a / b)`` causes double rounding, since Spark's decimal division keeps as few as six decimal places.
    Truncating the quotient one digit past ``scale`` makes the final cast the only rounding step.
    """
    scale_factor = 10 ** (scale + 1)
    scaled = numerator * scale_factor
    truncated = try_divide(scaled - try_mod(scaled, denominator), denominator)
    return (truncated / scale_factor).cast(f"decimal({precision},{scale})")


def rounded_mean(amount: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Aggregate function: return the mean of the non-null amounts, rounded once; null if there are none."""
    return rounded_ratio(F.sum(amount), count(amount), precision, scale)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double; null for a zero denominator."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def dollar_total(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum of the amounts as ``decimal(38,2)``; 0 if there are none."""
    return sum_or_zero(amount).cast("decimal(38,2)")


def times_discharges(amount: Column | str) -> Column:
    """Multiply a row's average amount per stay by its ``total_discharges``."""
    return (col(amount) if isinstance(amount, str) else amount) * col(
        "total_discharges"
    )
