"""Tests that a resumed stream matches a fresh run when table changes go beyond simple appends."""

from __future__ import annotations

import pytest

from chargemart.catalog import QUERIES
from chargemart.datasets import (
    API_RESPONSES,
    HOSPITAL_INFO,
    INPATIENT,
    LANDED_FILES,
    RUN_MANIFESTS,
)
from chargemart.ingest.landing import ingest
from chargemart.sources.batches import BatchTable
from chargemart.sources.lake import Lake
from chargemart.streaming.price_alerts import PriceAlerts
from tests.support.comparing import assert_same_rows
from tests.support.rows import (
    FEBRUARY,
    JANUARY,
    add_file,
    manifest_entry,
    charge,
    complete_scan,
    facility,
    folder,
    create_df,
    response,
)


def resume_query(name: str, lake: Lake):
    return QUERIES[name](lake.spark, lake.root, lake.folder("out"))


def assert_matches_fresh_run(name: str, lake: Lake):
    resumed_df = resume_query(name, lake)
    assert_same_rows(resumed_df, QUERIES[name](lake.spark, lake.root))
    return resumed_df


def test_rating_change_updates_all_runs_without_new_charges(lake):
    add_file(
        lake.root,
        INPATIENT.table,
        [charge("1", "003", run=run) for run in (JANUARY, FEBRUARY)],
    )
    add_file(lake.root, HOSPITAL_INFO.table, [facility("1", "2")])
    assert {
        row.rating_tier
        for row in resume_query("stream_charge_variation", lake).collect()
    } == {"Low"}
    add_file(lake.root, HOSPITAL_INFO.table, [facility("1", "5", FEBRUARY)])
    assert [
        row.rating_tier
        for row in assert_matches_fresh_run("stream_charge_variation", lake).collect()
    ] == ["High"] * 2


@pytest.mark.parametrize("announced_again", [False, True])
def test_late_invalid_folder_retracts_loaded_run(lake, announced_again):
    add_file(lake.root, LANDED_FILES, folder(1, [charge("1", "003")] * 3))
    add_file(lake.root, RUN_MANIFESTS, [manifest_entry(JANUARY)])
    assert resume_query("stream_load_completed_runs", lake).collect() == [
        ("inpatient", JANUARY, "loaded", 3, 1)
    ]

    add_file(lake.root, LANDED_FILES, folder(2, [charge("2", "003")], manifest_rows=2))
    if announced_again:
        add_file(lake.root, RUN_MANIFESTS, [manifest_entry(JANUARY, source_id=2)])
    assert assert_matches_fresh_run("stream_load_completed_runs", lake).collect() == [
        ("inpatient", JANUARY, "rejected", 0, 0)
    ]


def test_run_is_not_ready_when_source_fails_on_first_page(spark, lake):
    ingest(
        create_df(
            spark,
            API_RESPONSES,
            [*complete_scan(1, [charge("1", "003")]), response(2, 0, "denied", 403)],
        ),
        lake,
    )
    assert resume_query("stream_landing_progress", lake).select(
        "folders", "ready"
    ).collect() == [(2, False)]
    assert resume_query("stream_load_completed_runs", lake).select(
        "outcome", "stored_rows"
    ).collect() == [("rejected", 0)]


def test_interrupted_revision_is_not_visible_and_is_recomputed(lake, monkeypatch):
    original_write = BatchTable.write

    def fail_on_bases_write(table, df, batch_id):
        if table.name.endswith("_bases"):
            raise InterruptedError("stopped on purpose")
        return original_write(table, df, batch_id)

    add_file(lake.root, INPATIENT.table, [charge("1", "003")])
    PriceAlerts(lake).catch_up(lake)
    add_file(lake.root, INPATIENT.table, [charge("1", "003", "200", FEBRUARY)])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(BatchTable, "write", fail_on_bases_write)
        PriceAlerts(lake).catch_up(lake)
    assert PriceAlerts(lake).result().isEmpty()
    PriceAlerts(lake).catch_up(lake)
    assert [alert.change_pct for alert in PriceAlerts(lake).result().collect()] == [100]


def test_alerts_resume_from_compacted_batches(lake):
    for month in range(1, 10):
        add_file(
            lake.root,
            INPATIENT.table,
            [charge("1", "003", str(2**month), f"2026-0{month}-01")],
        )
        if month >= 8:
            PriceAlerts(lake).catch_up(lake, files_per_batch=1)
    assert lake.exists("price_alerts_input_merged")
    assert [alert.change_pct for alert in PriceAlerts(lake).result().collect()] == [
        100
    ] * 8
