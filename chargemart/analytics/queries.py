"""Entry points for the analytics queries. Each reads the raw tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargemart.analytics import (
    headlines,
    indexes,
    outliers,
    percentiles,
    ratings,
    revenue,
)
from chargemart.session import run_concurrently
from chargemart.sources.scratch import stored
from chargemart.warehouse.clean import CHARGE, PAIR_KEY
from chargemart.warehouse.history import compute_snapshot_changes
from chargemart.warehouse.models import Models


def widest_charge_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten DRGs with the largest spread between their maximum and minimum charge."""
    return headlines.top_drgs_by_charge_spread(Models.of(spark, data_dir).report)


def cost_by_rating_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean charge and Medicare payment per rating tier across all runs."""
    models = Models.of(spark, data_dir)
    return headlines.cost_by_rating(models.fact, models.dim_hospital)


def costliest_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen states with the highest mean charge across all DRGs."""
    models = Models.of(spark, data_dir)
    hospitals, _ = models.dimensions
    return headlines.costliest_states(models.report, hospitals)


def top_charge_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most extreme charges above three times their state's mean for the DRG."""
    models = Models.of(spark, data_dir)
    # The outlier search scans the charges twice, so cast the few required columns once and materialize them.
    charges, dimensions = run_concurrently(
        spark,
        lambda: stored(models.stage_charges.select(*PAIR_KEY, CHARGE)),
        lambda: models.dimensions,
    )
    return headlines.charge_outliers(charges, *dimensions)


def hospital_outlier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """List hospitals currently charging over three times a state mean, with their worst DRG and excess billed."""
    return outliers.outlier_scorecard(Models.of(spark, data_dir).latest_charges)


def quartile_charge_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current charges that are high or low IQR outliers for their DRG and state."""
    return outliers.quartile_outliers(Models.of(spark, data_dir).latest_charges)


def median_cap_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the savings per state from capping each current charge at the state median for its DRG."""
    return outliers.median_cap_savings(Models.of(spark, data_dir).latest_charges)


def city_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range of current charges per city and DRG, flagging gaps of 10x or more."""
    return outliers.city_price_gaps(Models.of(spark, data_dir).latest_charges)


def drg_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact national percentiles of each DRG's current charges."""
    return percentiles.drg_percentiles(Models.of(spark, data_dir).latest_charges)


def charge_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national and state rank of every current charge within its DRG."""
    return percentiles.percentile_ranks(Models.of(spark, data_dir).latest_charges)


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail charges per DRG across all runs."""
    return percentiles.approximate_quantiles(Models.of(spark, data_dir).stage_charges)


def hospital_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current case-mix-adjusted price index of each hospital."""
    return indexes.hospital_price_index(Models.of(spark, data_dir).latest_charges)


def state_and_tier_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current volume-weighted, case-mix-adjusted price index of each state and rating tier."""
    return indexes.state_and_tier_price_index(Models.of(spark, data_dir).current_prices)


def city_market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's market concentration with its price index."""
    return indexes.city_concentration(Models.of(spark, data_dir).latest_charges)


def state_charge_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the run-over-run change in each state's charges for matched hospitals and DRGs."""
    models = Models.of(spark, data_dir)
    return indexes.state_charge_trend(models.clean_charges, models.clean_run_dates)


def cost_by_rating_as_of_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean charge and payment per run and rating tier, using point-in-time ratings."""
    models = Models.of(spark, data_dir)
    return ratings.cost_by_rating_as_of_run(
        models.clean_charges, models.hospital_snapshots
    )


def rating_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transitions between rating tiers at each refresh."""
    return ratings.rating_transitions(Models.of(spark, data_dir).hospital_snapshots)


def provider_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match coverage between current charges and quality data per state, including unrated discharges."""
    models = Models.of(spark, data_dir)
    return ratings.match_coverage(models.latest_charges, models.stage_hospitals)


def tier_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current mean charges of the four rating tiers for each DRG and state."""
    return ratings.tier_price_premium(Models.of(spark, data_dir).current_prices)


def cheapest_high_rated_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three cheapest high-rated hospitals for each DRG and state."""
    return ratings.cheapest_high_rated(Models.of(spark, data_dir).current_prices)


def rating_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between current charges and star rating for each DRG."""
    return ratings.rating_price_correlation(Models.of(spark, data_dir).current_prices)


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current metrics by DRG, state and tier, with all subtotals and the grand total."""
    return revenue.dashboard_totals(Models.of(spark, data_dir).current_prices)


def service_line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate current revenue and unpaid charges per service line."""
    return revenue.service_line_revenue(Models.of(spark, data_dir).latest_charges)


def hospital_top_revenue_drgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's top five DRGs by current estimated revenue."""
    return revenue.top_revenue_drgs(Models.of(spark, data_dir).latest_charges)


def markup_by_ownership_and_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current markup over Medicare payments by ownership type and urban or rural area."""
    return revenue.markup_by_ownership_and_area(
        Models.of(spark, data_dir).current_prices
    )


def billing_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each DRG's run-over-run billing change into price, volume, added and removed listing effects."""
    models = Models.of(spark, data_dir)
    return revenue.billing_bridge(
        compute_snapshot_changes(models.clean_charges, models.clean_run_dates)
    )
