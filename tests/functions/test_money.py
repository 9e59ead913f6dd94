"""Tests for decimal arithmetic, using exact fractions as the reference."""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from chargemart.functions.money import (
    dollar_total,
    safe_divide,
    rounded_mean,
    rounded_ratio,
)
from chargemart.sources.lake import create_small_df


def round_fraction(quotient: Fraction, scale: int) -> Fraction:
    unscaled_value = math.floor(abs(quotient) * 10**scale + Fraction(1, 2))
    return Fraction(unscaled_value if quotient >= 0 else -unscaled_value, 10**scale)


@pytest.mark.parametrize("scale", [0, 1, 2])
def test_ratio_avoids_double_rounding_near_midpoint_for_large_counts(spark, scale):
    rng = Random(scale)
    cases = []
    for _ in range(300):
        count = 200 * rng.randint(1, 10 ** rng.randint(1, 10))
        midpoint_total = (
            Decimal(2 * rng.randint(-(10**6), 10**6) + 1) * count / 2 / 10**scale
        )
        cases += [
            (midpoint_total + Decimal(cents) / 100, count) for cents in (-1, 0, 1)
        ]
    df = create_small_df(spark, cases, "total decimal(38,2), count bigint")
    for total, count, ratio in df.select(
        "*", rounded_ratio(col("total"), col("count"), 18, scale)
    ).collect():
        assert Fraction(ratio) == round_fraction(Fraction(total) / count, scale)


def test_mean_just_below_half_a_cent_rounds_down(spark):
    amounts_df = spark.range(20_001).select(
        (col("id") % 2 / 100).cast("decimal(12,2)").alias("amount")
    )
    assert amounts_df.agg(
        rounded_mean("amount"), F.round(avg("amount"), 2)
    ).first() == (0, Decimal("0.01"))


def test_handles_all_null_input_and_division_by_zero(spark):
    df = create_small_df(spark, [(None,)], "amount decimal(12,2)")
    one, zero = lit(Decimal(1)), lit(0)
    result_df = df.agg(
        rounded_mean("amount"),
        dollar_total("amount"),
        rounded_ratio(one, zero),
        safe_divide(one, zero),
    )
    assert result_df.first() == (None, 0, None, None)
