"""Keys and categories derived from hospital and procedure attributes."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    length,
    lit,
    lpad,
    md5,
    substring,
    substring_index,
    translate,
    trim,
    when,
)

NOT_RATED = "Not Rated"
RATING_TIERS = ("High", "Average", "Low", NOT_RATED)

# The dbt_utils null placeholder, used so that surrogate keys match those generated by dbt projects.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"

_CCN_DIGITS = 6


def surrogate_key(*parts: Column) -> Column:
    """Return the lowercase hex MD5 hash of the parts joined by hyphens."""
    return md5(
        concat_ws(
            "-", *(coalesce(part.cast("string"), lit(NULL_KEY_PART)) for part in parts)
        )
    )


def repaired_ccn(ccn: Column) -> Column:
    """Trim a hospital CCN and left-pad it to restore leading zeros dropped by spreadsheets."""
    trimmed = trim(ccn)
    return when(
        length(trimmed) < _CCN_DIGITS, lpad(trimmed, _CCN_DIGITS, "0")
    ).otherwise(trimmed)


def rating_tier(rating: Column) -> Column:
    """Map a star rating to High (4 or more), Average (3), Low (2 or fewer) or Not Rated (null)."""
    return (
        when(rating.isNull(), NOT_RATED)
        .when(rating > 3, "High")
        .when(rating < 3, "Low")
        .otherwise("Average")
    )


def drg_prefix(description: Column) -> Column:
    """Return a DRG's service line: the first word of its description, or a single word minus its last character."""
    all_but_last = substring(description, 1, length(description) - 1)
    return when(
        description.contains(" "), substring_index(description, " ", 1)
    ).otherwise(all_but_last)


def area(ruca_code: Column) -> Column:
    """Map the integer part of a RUCA code to an urban or rural category."""
    primary_code = substring_index(ruca_code, ".", 1)
    return (
        when(primary_code.isin("1", "2", "3"), "metro")
        .when(primary_code.isin("4", "5", "6"), "large_town")
        .when(primary_code.isin("7", "8", "9"), "small_town")
        .when(primary_code == "10", "rural")
        .otherwise("unknown")
    )


def place_name(text: Column) -> Column:
    """Trim ``text`` and uppercase its ASCII letters only; return null if the result is empty."""
    trimmed = trim(text)
    return when(
        trimmed != "",
        translate(trimmed, string.ascii_lowercase, string.ascii_uppercase),
    )
