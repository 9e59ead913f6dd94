"""Outlier detection for the charges of a cleaned run. Peers are charges for the same DRG in the same state or city."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from chargemart.functions.expressions import integer_divide
from chargemart.functions.labels import place_name
from chargemart.functions.money import (
    dollar_total,
    times_discharges,
    safe_divide,
    rounded_ratio,
)
from chargemart.operators.joins import join_lookup
from chargemart.operators.ranking import amount_at_position, rank_distinct_amounts
from chargemart.session import checkpoint
from chargemart.warehouse.clean import CHARGE, PAIR_KEY

PEER_KEY = ("drg_code", "state")


def exceeds_peer_mean(charge: Column, factor: int) -> Column:
    """Check whether ``charge > factor * peer_total / peer_rows``, cross-multiplying to avoid division."""
    return charge * col("peer_rows") > factor * col("peer_total")


def ratio_to_peer_mean(charge: Column, precision: int) -> Column:
    """Divide ``charge`` by the exact mean ``peer_total / peer_rows``, to two decimals; null if the mean is zero."""
    return rounded_ratio(charge * col("peer_rows"), col("peer_total"), precision)


def _prepare_peer_prices(prices: DataFrame) -> DataFrame:
    """Drop null states, prune columns and checkpoint, since the result is joined back to its own aggregates."""
    prices_with_state = prices.withColumnRenamed("provider_state", "state").filter(
        "state IS NOT NULL"
    )
    return checkpoint(
        prices_with_state.select(*PAIR_KEY, "state", "total_discharges", CHARGE)
    )


def outlier_scorecard(prices: DataFrame, factor: int = 3) -> DataFrame:
    """Summarize outlier count and size for each hospital with a charge above ``factor`` times the peer mean."""
    prices = _prepare_peer_prices(prices)
    peer_stats = prices.groupBy(*PEER_KEY).agg(
        F.sum(CHARGE).alias("peer_total"), count("*").alias("peer_rows")
    )
    charge = col(CHARGE)
    peer_rows = col("peer_rows")
    is_outlier = exceeds_peer_mean(charge, factor)
    sort_key = struct(
        (-ratio_to_peer_mean(charge, precision=18)).alias("negated_ratio"), "drg_code"
    )
    worst_outlier = F.min(when(is_outlier, sort_key))
    excess = safe_divide(charge * peer_rows - col("peer_total"), peer_rows)
    return (
        join_lookup(prices, peer_stats, PEER_KEY)
        .groupBy("provider_ccn")
        .agg(
            count("*").alias("drgs"),
            count_if(is_outlier).alias("outlier_drgs"),
            worst_outlier["drg_code"].alias("worst_drg"),
            (-worst_outlier["negated_ratio"]).alias("worst_ratio"),
            F.sum(when(is_outlier, times_discharges(excess))).alias("excess_billed"),
        )
        .filter("outlier_drgs > 0")
    )


def quartile_outliers(prices: DataFrame, min_peers: int = 5) -> DataFrame:
    """Return the charges outside Tukey's fences (1.5 * IQR), which are more robust to extreme values than a mean."""
    prices = _prepare_peer_prices(prices)
    peer_count = col("group_rows")
    quartiles = (
        rank_distinct_amounts(prices, PEER_KEY, CHARGE)
        .filter(peer_count >= min_peers)
        .groupBy(*PEER_KEY)
        .agg(
            F.max(peer_count).alias("peers"),
            amount_at_position(CHARGE, integer_divide(peer_count - 1, 4)).alias("q1"),
            amount_at_position(CHARGE, integer_divide(3 * peer_count - 1, 4)).alias(
                "q3"
            ),
        )
    )
    charge = col(CHARGE)
    q1 = col("q1")
    q3 = col("q3")
    margin = (q3 - q1) * Decimal("1.5")
    side = when(charge > q3 + margin, "high").when(charge < q1 - margin, "low")
    return (
        join_lookup(prices, quartiles, PEER_KEY)
        .select(*PAIR_KEY, "state", CHARGE, "peers", "q1", "q3", side.alias("side"))
        .filter("side IS NOT NULL")
    )


def median_cap_savings(prices: DataFrame) -> DataFrame:
    """Compute the savings per state from capping each charge at its peer group's (lower) median."""
    prices = _prepare_peer_prices(prices)
    median = amount_at_position(CHARGE, integer_divide(col("group_rows") - 1, 2))
    caps = (
        rank_distinct_amounts(prices, PEER_KEY, CHARGE)
        .groupBy(*PEER_KEY)
        .agg(median.alias("cap"))
    )
    excess = col(CHARGE) - col("cap")
    return (
        join_lookup(prices, caps, PEER_KEY)
        .groupBy("state")
        .agg(
            count("*").alias("charge_rows"),
            count_if(excess > 0).alias("capped_rows"),
            dollar_total(times_discharges(CHARGE)).alias("billed"),
            dollar_total(when(excess > 0, times_discharges(excess))).alias("savings"),
        )
        .withColumn("savings_share", safe_divide(col("savings"), col("billed")))
    )


def with_normalized_city(prices: DataFrame) -> DataFrame:
    """Add ``state`` and normalized ``city`` columns, dropping rows where either is null."""
    location_cols = {
        "state": col("provider_state"),
        "city": place_name(col("provider_city")),
    }
    return prices.withColumns(location_cols).dropna(subset=list(location_cols))


def city_price_gaps(prices: DataFrame) -> DataFrame:
    """Return the cheapest and most expensive hospital for each city and DRG with more than one hospital."""
    min_charge = F.min(CHARGE)
    max_charge = F.max(CHARGE)
    return (
        with_normalized_city(prices)
        .groupBy("state", "city", "drg_code")
        .agg(
            count("*").alias("hospitals"),
            min_charge.alias("min_charge"),
            max_charge.alias("max_charge"),
            F.min(struct(CHARGE, "provider_ccn"))["provider_ccn"].alias("cheapest_ccn"),
            F.min(struct(-col(CHARGE), "provider_ccn"))["provider_ccn"].alias(
                "dearest_ccn"
            ),
            rounded_ratio(max_charge, min_charge, precision=18).alias("price_ratio"),
            (max_charge >= 10 * min_charge).alias("tenfold"),
        )
        .filter("hospitals > 1")
    )
