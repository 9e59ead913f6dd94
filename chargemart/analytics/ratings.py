"""Analyses of prices by star rating and of rating changes over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from chargemart.analytics.outliers import PEER_KEY
from chargemart.functions.expressions import sum_or_zero
from chargemart.functions.labels import NOT_RATED, RATING_TIERS, rating_tier
from chargemart.functions.money import rounded_mean, rounded_ratio
from chargemart.operators.joins import join_lookup
from chargemart.operators.per_key import count_per_key, top_per_key
from chargemart.operators.ranking import rank_distinct_amounts, sum_preceding
from chargemart.session import checkpoint
from chargemart.warehouse.clean import CHARGE
from chargemart.warehouse.history import run_order_window


def cost_by_rating_as_of_run(
    clean_charges: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Compute the mean charge and payment per run and tier, using each hospital's rating as of that run.

    Charges are aggregated per hospital and run, then unioned with the ratings, which are forward-filled.
    This implements an as-of join with a single window over small partitions.
    """
    totals = clean_charges.groupBy("provider_ccn", "run_date").agg(
        count("*").alias("charges"),
        F.sum(CHARGE).alias("charged"),
        F.sum("avg_medicare_payment").alias("paid"),
    )
    tiers = snapshots.select(
        "provider_ccn", "run_date", rating_tier(col("overall_rating")).alias("tier")
    )
    as_of_window = run_order_window("provider_ccn").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    charge_count = F.sum("charges")
    return (
        totals.unionByName(tiers, allowMissingColumns=True)
        .withColumn(
            "rating_tier",
            coalesce(last("tier", ignorenulls=True).over(as_of_window), lit(NOT_RATED)),
        )
        .filter("charges IS NOT NULL")
        .groupBy("run_date", "rating_tier")
        .agg(
            count("*").alias("hospitals"),
            charge_count.alias("charge_rows"),
            rounded_ratio(F.sum("charged"), charge_count).alias("avg_charge"),
            rounded_ratio(F.sum("paid"), charge_count).alias("avg_medicare_payment"),
        )
    )


def rating_transitions(snapshots: DataFrame) -> DataFrame:
    """Count hospitals per run by tier transition since their previous snapshot, including unchanged tiers."""
    tier = rating_tier(col("overall_rating"))
    previous_tier = lag(tier).over(run_order_window("provider_ccn"))
    transitions = snapshots.select(
        "run_date", previous_tier.alias("from_tier"), tier.alias("to_tier")
    )
    return count_per_key(
        transitions.filter("from_tier IS NOT NULL"), transitions.columns, "hospitals"
    )


def match_coverage(prices: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Count the providers per state that appear in a cleaned run's charges, in the quality data, or in both.

    A provider with charges is assigned to its minimum ``provider_state``; any other uses its quality data state.
    """
    billing = prices.groupBy("provider_ccn").agg(
        F.min("provider_state").alias("billing_state"),
        F.sum("total_discharges").alias("discharges"),
    )
    has_charges = isnotnull("discharges")
    has_quality_data = isnotnull("run_date")
    return (
        billing.join(
            hospitals.filter("provider_ccn IS NOT NULL"), "provider_ccn", "full"
        )
        .groupBy(
            when(has_charges, col("billing_state"))
            .otherwise(col("state"))
            .alias("state")
        )
        .agg(
            count_if(has_charges & has_quality_data).alias("matched"),
            count_if(~has_quality_data).alias("charges_only"),
            count_if(~has_charges).alias("info_only"),
            sum_or_zero("discharges").alias("total_discharges"),
            sum_or_zero(when(isnull("overall_rating"), col("discharges"))).alias(
                "unrated_discharges"
            ),
        )
    )


def tier_price_premium(prices: DataFrame) -> DataFrame:
    """Pivot the mean charge by rating tier for each DRG and state, and add the premium of High over Low."""

    def mean_charge_for_tier(tier: str) -> Column:
        charge = when(col("rating_tier") == tier, col(CHARGE))
        return rounded_mean(charge).alias(f"{tier.lower().replace(' ', '_')}_charge")

    return (
        prices.filter("state IS NOT NULL")
        .groupBy(*PEER_KEY)
        .agg(count("*").alias("hospitals"), *map(mean_charge_for_tier, RATING_TIERS))
        .withColumn("high_premium", col("high_charge") - col("low_charge"))
    )


def cheapest_high_rated(prices: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` cheapest high-rated hospitals per DRG and state, with savings against the all-tier mean."""
    output_cols = ["provider_ccn", "hospital_name", "city", "overall_rating", CHARGE]
    prices = checkpoint(
        prices.filter("state IS NOT NULL").select(
            *PEER_KEY, *output_cols, "rating_tier"
        )
    )
    cheapest = top_per_key(
        prices.filter("rating_tier = 'High'"),
        PEER_KEY,
        [CHARGE, "provider_ccn"],
        n,
        "price_rank",
    )
    means = prices.groupBy(*PEER_KEY).agg(rounded_mean(CHARGE).alias("state_avg"))
    saving = (col("state_avg") - col(CHARGE)).alias("saving")
    return cheapest.join(means, list(PEER_KEY)).select(
        *PEER_KEY, "price_rank", *output_cols, "state_avg", saving
    )


def _centred_rank(rows_below: Column, ties: Column, group_rows: Column) -> Column:
    """Return the mean rank of tied rows minus the mean rank of their group."""
    return rows_below + (ties - group_rows) / 2


def _rank_correlations(rated_prices: DataFrame) -> DataFrame:
    """Compute Spearman's coefficient per DRG by ranking distinct ratings and charges rather than individual rows.

    With zero-centred ranks, it is ``sum(x * y) / sqrt(sum(x ** 2) * sum(y ** 2))``.
    """
    ties = col("ties")
    rating_key = ["drg_code", "overall_rating"]
    lower_rated_rows = sum_preceding("ties", ["drg_code"], "overall_rating")
    rating_rank = _centred_rank(
        lower_rated_rows, ties, F.sum(ties).over(Window.partitionBy("drg_code"))
    )
    rating_ranks = count_per_key(rated_prices, rating_key, "ties").select(
        *rating_key, rating_rank.alias("star_rank")
    )
    ranked_charges = rank_distinct_amounts(
        join_lookup(rated_prices, rating_ranks, rating_key),
        ["drg_code"],
        CHARGE,
        F.sum("star_rank").alias("star_ranks"),
        F.sum(col("star_rank") ** 2).alias("star_squares"),
    )
    charge_rank = _centred_rank(col("below"), ties, col("group_rows"))
    denominator = sqrt(F.sum("star_squares") * F.sum(ties * charge_rank**2))
    coefficient = try_divide(F.sum(col("star_ranks") * charge_rank), denominator)
    return ranked_charges.groupBy("drg_code").agg(
        F.round(coefficient, 6).alias("rank_correlation")
    )


def rating_price_correlation(prices: DataFrame, min_hospitals: int = 3) -> DataFrame:
    """Compute the Pearson and Spearman correlations of rating and charge per DRG; null if either is constant."""
    rated = checkpoint(
        prices.filter("overall_rating BETWEEN 1 AND 5").select(
            "drg_code", "overall_rating", CHARGE
        )
    )
    has_variance = (F.min("overall_rating") < F.max("overall_rating")) & (
        F.min(CHARGE) < F.max(CHARGE)
    )
    pearson = try_divide(
        covar_pop("overall_rating", CHARGE),
        stddev_pop("overall_rating") * stddev_pop(CHARGE),
    )
    return (
        rated.groupBy("drg_code")
        .agg(
            count("*").alias("hospitals"),
            when(has_variance, F.round(pearson, 6)).alias("linear_correlation"),
        )
        .filter(col("hospitals") >= min_hospitals)
        .join(_rank_correlations(rated), "drg_code")
    )
