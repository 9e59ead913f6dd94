"""Tests for price deduplication and its shuffle volume in the price alerts job."""

from __future__ import annotations

from random import Random

import pytest

from chargemart.datasets import INPATIENT
from chargemart.session import overriding
from chargemart.streaming import price_alerts
from chargemart.streaming.price_alerts import PriceAlerts
from chargemart.warehouse.clean import (
    CHARGE,
    PRICE_KEY,
    clean_charges,
    get_valid_charges,
)
from tests.support.comparing import assert_same_rows
from tests.support.rows import FEBRUARY, JANUARY, MARCH, add_file, charge, raw_charges
from tests.support.settings import LARGE_DATA_SETTINGS
from tests.support.work import ExecutionMetrics


def test_text_columns_are_not_shuffled_for_non_conflicting_prices(
    spark, lake, tmp_path
):
    # Use random synthetic descriptions so that no codec can compress them much.
    rng = Random(5)
    prices = {JANUARY: "100", FEBRUARY: "200"}
    rows = [
        charge(str(ccn), "003", amount, run, drg_desc=rng.randbytes(500).hex())
        for ccn in range(200)
        for run, amount in prices.items()
    ]
    add_file(
        lake.root,
        INPATIENT.table,
        [*rows, charge("0", "003", "101", FEBRUARY, drg_desc="")],
    )
    job = PriceAlerts(lake)
    metrics = ExecutionMetrics(spark, tmp_path / "events", lambda: job.catch_up(lake))
    assert metrics.shuffled_bytes() < sum(len(row["drg_desc"]) for row in rows) / 4
    assert job.result().count() == 199


@pytest.mark.parametrize(
    ("slots", "settings"), [(None, {}), (None, LARGE_DATA_SETTINGS), (40, {}), (1, {})]
)
def test_deduplicated_prices_match_clean_charges_despite_hash_collisions(
    spark, monkeypatch, slots, settings
):
    # Synthetic rows with null, empty and unparseable values.
    rng = Random(6)
    text_columns = (
        "rndrng_prvdr_org_name",
        "rndrng_prvdr_st",
        "rndrng_prvdr_ruca_desc",
        "drg_desc",
    )
    rows = [
        charge(
            rng.choice([None, "", *"12345678"]),
            rng.choice([None, "", "003", "004"]),
            rng.choice([None, "*", "0", "90", "100", "100.001", "200"]),
            rng.choice([JANUARY, FEBRUARY]),
            tot_dschrgs=rng.choice(["9", "10"]),
            avg_tot_pymt_amt=rng.choice([None, "50", "60"]),
            **{column: rng.choice([None, "", *"aaaaab"]) for column in text_columns},
        )
        for _ in range(300)
    ]
    if slots:
        monkeypatch.setattr(price_alerts, "_KEY_SLOTS", slots)
    raw_df = raw_charges(spark, *rows, *rows[:50], *[charge("1", "003", "300")] * 100)
    with overriding(spark, settings):
        assert_same_rows(
            price_alerts.deduplicate_prices(get_valid_charges(raw_df)),
            clean_charges(raw_df).select(*PRICE_KEY, CHARGE),
        )


def test_resumes_from_log_bucketed_at_ingestion(lake, monkeypatch):
    add_file(
        lake.root,
        INPATIENT.table,
        [charge("1", "003"), charge("1", "003", "110", FEBRUARY)],
    )
    with monkeypatch.context() as patch:
        patch.setattr(PriceAlerts, "bucket_when_merged", False)
        PriceAlerts(lake).catch_up(lake)
    superseding_row = charge("1", "003", "200", FEBRUARY, rndrng_prvdr_org_name=None)
    add_file(
        lake.root, INPATIENT.table, [superseding_row, charge("1", "003", "300", MARCH)]
    )
    PriceAlerts(lake).catch_up(lake)
    assert sorted(
        alert.change_pct for alert in PriceAlerts(lake).result().collect()
    ) == [50, 100]
