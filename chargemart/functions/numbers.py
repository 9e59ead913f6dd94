"""Strict parsing of numeric strings.

Spark's casts are too lenient on their own (they accept non-ASCII digits and control characters), so each number
format pairs its cast with regex validation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, when


@dataclass(frozen=True)
class NumberFormat:
    """Validation patterns and a cast for one numeric type.

    ``numeral`` matches every allowed format. ``usual`` is the fast-path pattern for common values, which are known to
    fit ``data_type`` without casting. ``convert`` never raises, but its result is meaningful only for valid input.
    """

    data_type: str
    numeral: str
    usual: str
    convert: Callable[[Column], Column]

    def is_readable(self, text: Column) -> Column:
        """Check that ``text`` is null or an in-range number; a sign and surrounding ASCII whitespace are allowed."""
        return text.isNull() | (
            text.rlike(rf"\A\s*+[+-]?{self.numeral}\s*+\z")
            & self.convert(text).isNotNull()
        )


def _to_integer(text: Column) -> Column:
    return text.try_cast("int")


def _to_amount(text: Column) -> Column:
    """Cast to decimal, rounding to cents half away from zero.

    Scientific notation is range-checked as a double first, because the decimal cast hangs or throws on exponents
    such as ``1e-999999999``. The result itself is never derived from the double.
    """
    has_exponent = text.contains("e") | text.contains("E")
    magnitude = F.abs(text.try_cast("double"))
    safe_text = (
        when(~has_exponent, text)
        .when(magnitude < 1e-3, "0")
        .when(magnitude < 1e11, text)
    )
    return safe_text.try_cast("decimal(12,2)")


# The fast-path patterns match only non-negative integers and amounts of at least one dollar.
INTEGER = NumberFormat(
    "int", numeral="[0-9]++", usual="[0-9]{1,9}+", convert=_to_integer
)
AMOUNT = NumberFormat(
    "decimal(12,2)",
    numeral=r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    usual=r"[1-9][0-9]{0,8}+(?:\.[0-9]*+)?+",
    convert=_to_amount,
)


def all_match_fast_path(
    columns: Sequence[Column], formats: Sequence[NumberFormat]
) -> Column:
    """Check that every column is non-null and matches its format's fast-path pattern; never returns null.

    This costs one regex match per row and lets nearly all rows skip per-value validation and casts.
    """
    separator = lit("|")
    joined = concat(*(part for column in columns for part in (column, separator)))
    pattern = "".join(rf"{number_format.usual}\|" for number_format in formats)
    return coalesce(joined.rlike(rf"\A{pattern}\z"), lit(False))
