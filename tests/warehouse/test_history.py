"""Tests for change tracking between runs, using a hand-computed example."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import month

from chargemart.analytics.indexes import state_charge_trend
from chargemart.analytics.ratings import cost_by_rating_as_of_run
from chargemart.analytics.revenue import billing_bridge
from chargemart.warehouse import history
from chargemart.warehouse.staging import hospital_snapshots, stage_charges
from tests.support.rows import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    MAY,
    charge,
    facility,
    raw_charges,
    raw_hospitals,
)

CALENDAR = [JANUARY, FEBRUARY, MARCH]


@pytest.fixture(scope="module")
def clean(spark):
    """Staged charges for two hospitals: one raises its price and then its volume; the other has no February row."""
    rows = [
        charge("steady", "003", "100", JANUARY),
        charge("steady", "003", "150", FEBRUARY),
        charge("steady", "003", "150", MARCH, tot_dschrgs="12"),
        charge("absent", "003", "200", JANUARY),
        charge("absent", "003", "900", MARCH),
    ]
    return stage_charges(raw_charges(spark, *rows))


@pytest.fixture(scope="module")
def snapshots(spark):
    ratings = {
        "absent": {JANUARY: "4", MARCH: "4", APRIL: None, MAY: "4"},
        "steady": {FEBRUARY: "2", APRIL: "5"},
    }
    rows = (
        facility(ccn, rating, run)
        for ccn in ratings
        for run, rating in ratings[ccn].items()
    )
    return hospital_snapshots(raw_hospitals(spark, *rows))


def collect_by_month(df, *columns: str) -> list[tuple]:
    return sorted(df.select(month("run_date"), *columns).collect())


def test_key_missing_from_one_run_is_removed_then_added(clean):
    changes = collect_by_month(
        history.compute_snapshot_changes(clean, CALENDAR),
        "change_type",
        "old_charge",
        "new_charge",
    )
    assert changes == [
        (2, "changed", 100, 150),
        (2, "removed", 200, None),
        (3, "added", None, 900),
        (3, "changed", 150, 150),
    ]
    turnover = collect_by_month(
        history.compute_hospital_turnover(clean, CALENDAR),
        "provider_ccn",
        "change_type",
    )
    assert turnover == [(2, "absent", "stopped"), (3, "absent", "started")]


def test_billing_bridge_components_sum_to_total_change(clean):
    bridge_df = billing_bridge(history.compute_snapshot_changes(clean, CALENDAR))
    assert collect_by_month(bridge_df, *bridge_df.columns[2:]) == [
        (2, 500, 0, 0, -2000, -1500),
        (3, 0, 300, 9000, 0, 9300),
    ]


def test_unmatched_pairs_do_not_affect_chained_index(clean):
    trend = collect_by_month(
        state_charge_trend(clean, CALENDAR),
        "matched_pairs",
        "link_ratio",
        "chained_index",
    )
    assert trend == [(1, 0, None, 100), (2, 1, 1.5, 150), (3, 1, 1, 150)]


def test_reverted_values_create_scd2_version_but_missing_snapshot_does_not(snapshots):
    versions_df = history.build_hospital_history(
        snapshots.filter("provider_ccn = 'absent'")
    )
    intervals_df = versions_df.select(
        "version_no", "overall_rating", month("valid_from"), month("valid_to")
    )
    assert sorted(intervals_df.collect()) == [
        (1, 4, 1, 4),
        (2, None, 4, 5),
        (3, 4, 5, None),
    ]


def test_charges_join_to_latest_rating_as_of_run_date(clean, snapshots):
    assert collect_by_month(
        cost_by_rating_as_of_run(clean, snapshots), "rating_tier", "avg_charge"
    ) == [
        (1, "High", 200),
        (1, "Not Rated", 100),
        (2, "Low", 150),
        (3, "High", 900),
        (3, "Low", 150),
    ]
