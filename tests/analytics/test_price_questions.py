"""Tests for percentiles, outliers, indexes and subtotals, using hand-computed expected values."""

from __future__ import annotations

from decimal import Decimal

import pytest

from chargemart.analytics import indexes, outliers, percentiles, ratings, revenue
from chargemart.warehouse.clean import CHARGE, current_prices
from chargemart.warehouse.staging import stage_charges, stage_hospitals
from tests.support.rows import charge, facility, raw_charges, raw_hospitals

# CCN -> (charge, star rating) for six hospitals in one city, each with ten discharges for the same DRG.
HOSPITALS = {
    "a": (100, 1),
    "b": (200, 2),
    "c": (200, 2),
    "d": (300, 4),
    "e": (400, 4),
    "f": (1800, 5),
}


@pytest.fixture(scope="module")
def charges(spark):
    rows = (charge(ccn, "003", str(amount)) for ccn, (amount, _) in HOSPITALS.items())
    return stage_charges(raw_charges(spark, *rows))


@pytest.fixture(scope="module")
def prices(spark, charges):
    rows = (facility(ccn, str(rating)) for ccn, (_, rating) in HOSPITALS.items())
    return current_prices(charges, stage_hospitals(raw_hospitals(spark, *rows)))


def test_percentiles_are_interpolated(charges):
    assert percentiles.drg_percentiles(charges).collect() == [
        ("003", 6, 150, 200, 250, 375, 1100, 1100 / 150)
    ]


def test_tied_charges_share_a_rank_and_skip_the_next(charges):
    ranks_df = percentiles.percentile_ranks(charges).select(
        "national_rank", "national_percentile"
    )
    assert sorted(ranks_df.collect()) == [
        (1, 0),
        (2, 0.2),
        (2, 0.2),
        (4, 0.6),
        (5, 0.8),
        (6, 1),
    ]


def test_outliers_by_mean_and_by_quartiles(charges):
    assert outliers.outlier_scorecard(charges).collect() == [
        ("f", 1, 1, "003", Decimal("3.60"), 13_000)
    ]
    assert outliers.quartile_outliers(charges).collect() == [
        ("f", "003", "AL", 1800, 6, 200, 400, "high")
    ]


def test_median_cap_savings_uses_lower_median(charges):
    assert outliers.median_cap_savings(charges).collect() == [
        ("AL", 6, 3, 30_000, 19_000, 19 / 30)
    ]


def test_single_city_matches_national_price(charges):
    assert indexes.city_concentration(charges).collect() == [
        ("AL", "ELMFORD", 6, 60, 1 / 6, 1)
    ]


def test_cheapest_high_rated_computes_savings_against_all_tiers(prices):
    cheapest_df = ratings.cheapest_high_rated(prices, n=2).select(
        "price_rank", "provider_ccn", CHARGE, "saving"
    )
    assert sorted(cheapest_df.collect()) == [(1, "d", 300, 200), (2, "e", 400, 100)]


def test_rank_correlation_uses_average_rank_for_ties(prices):
    (result,) = ratings.rating_price_correlation(prices).collect()
    assert result.linear_correlation == round(3700 / (12 * 2_080_000) ** 0.5, 6)
    assert result.rank_correlation == round(16.5 / (16.5 * 17) ** 0.5, 6)


def test_subtotals_average_prices_not_group_means(prices):
    totals_df = revenue.dashboard_totals(prices.filter("provider_ccn != 'a'")).filter(
        "NOT by_drg AND NOT by_state"
    )
    avg_charge_by_tier = dict(totals_df.select("rating_tier", "avg_charge").collect())
    assert avg_charge_by_tier == {"Low": 200, "High": Decimal("833.33"), None: 580}
