"""Exact and approximate charge percentiles per DRG."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
)

from chargemart.functions.expressions import integer_divide
from chargemart.functions.money import safe_divide
from chargemart.operators.joins import join_lookup
from chargemart.operators.ranking import amount_at_position, rank_distinct_amounts
from chargemart.session import checkpoint, run_concurrently
from chargemart.warehouse.clean import CHARGE, PAIR_KEY

_EXACT_PERCENTS = (10, 25, 50, 75, 90)
_SKETCHED_PERCENTS = (50, 90, 99)


def _interpolated_percentile(percent: int) -> Column:
    """Build a percentile aggregate over ranked amounts, using decimals so only the final cast loses precision."""
    scaled_position = percent * (col("group_rows") - 1)
    position = integer_divide(scaled_position, 100)
    lower = amount_at_position(CHARGE, position)
    upper = amount_at_position(CHARGE, position + 1)
    return (
        lower + (upper - lower) * F.max(scaled_position % 100).cast("int") / 100
    ).cast("double")


def drg_percentiles(prices: DataFrame) -> DataFrame:
    """Compute exact, linearly interpolated charge percentiles for each DRG in a cleaned run."""
    percentiles = (
        _interpolated_percentile(percent).alias(f"p{percent}")
        for percent in _EXACT_PERCENTS
    )
    return (
        rank_distinct_amounts(prices, ["drg_code"], CHARGE)
        .groupBy("drg_code")
        .agg(F.max("group_rows").alias("hospitals"), *percentiles)
        .withColumn("p90_to_p10", col("p90") / col("p10"))
    )


def percentile_ranks(prices: DataFrame) -> DataFrame:
    """Compute the exact national and state rank of each charge in a cleaned run within its DRG; ties share a rank."""
    output_cols = [*PAIR_KEY, "state", CHARGE]
    prices = checkpoint(
        prices.withColumnRenamed("provider_state", "state").select(*output_cols)
    )
    # Wrap state in a struct to make the join key null-safe, so rows with a null state still get a national rank.
    prices = prices.withColumn("place", struct("state"))
    national_ranks, state_ranks = run_concurrently(
        prices.sparkSession,
        lambda: rank_distinct_amounts(prices, ["drg_code"], CHARGE),
        lambda: rank_distinct_amounts(prices, ["drg_code", "place"], CHARGE),
    )
    rows_below = col("below")
    percentile = coalesce(safe_divide(rows_below, col("group_rows") - 1), lit(0.0))
    ranks = national_ranks.select(
        "drg_code",
        CHARGE,
        (rows_below + 1).alias("national_rank"),
        percentile.alias("national_percentile"),
    ).join(
        state_ranks.select("drg_code", "place", CHARGE, "below"), ["drg_code", CHARGE]
    )
    return join_lookup(prices, ranks, ["drg_code", "place", CHARGE]).select(
        *output_cols,
        "national_rank",
        "national_percentile",
        when(isnotnull("state"), rows_below + 1).alias("state_rank"),
    )


def approximate_quantiles(charges: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate median and tail charges per DRG from mergeable sketches, with relative rank error ``1 / accuracy``."""
    quantiles = percentile_approx(
        CHARGE, [percent / 100 for percent in _SKETCHED_PERCENTS], accuracy
    )
    return (
        charges.filter(isnotnull("drg_code") & (col(CHARGE) > 0))
        .groupBy("drg_code")
        .agg(
            count("*").alias("charge_rows"),
            F.min(CHARGE).alias("min_charge"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(_SKETCHED_PERCENTS)
            ),
            F.max(CHARGE).alias("max_charge"),
        )
    )
