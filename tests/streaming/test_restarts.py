"""Streaming results match the reference SQL regardless of input order, batch boundaries and restarts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.streaming import DataStreamWriter

from chargemart.catalog import QUERIES
from chargemart.datasets import API_RESPONSES, INPATIENT, LANDED_FILES, RUN_MANIFESTS
from chargemart.ingest.landing import ingest
from chargemart.sources.lake import Lake
from chargemart.streaming.charge_checks import ChargeValidator
from chargemart.streaming.fetch_health import FetchHealth
from chargemart.streaming.hospitals import LatestHospitals
from chargemart.streaming.landing import LandingProgress, RunLoader
from chargemart.streaming.price_alerts import PriceAlerts
from chargemart.warehouse.staging import HOSPITALS
from tests.support.comparing import assert_same_rows, run_reference_sql
from tests.support.odd_tables import generate_edge_case_rows
from tests.support.rows import (
    FEBRUARY,
    JANUARY,
    MARCH,
    NOON,
    add_file,
    charge,
    complete_scan,
    create_df,
    response,
)

STREAMS = [name for name in QUERIES if name.startswith("stream_")]


def crash_before_commit(monkeypatch: pytest.MonkeyPatch) -> None:
    """Make every micro-batch fail after writing its output, so that a restart must replay it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_foreach_batch(writer, handler):
        def process_then_crash(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise InterruptedError("stopped on purpose")

        return original_foreach_batch(writer, process_then_crash)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)


@pytest.fixture(scope="module")
def streamed(spark, tmp_path_factory):
    """Return each stream's output lake and result after three incremental loads, with a crash during the second."""
    root = tmp_path_factory.mktemp("streams")
    tables = generate_edge_case_rows()
    output_lakes = {name: Lake(spark, f"{root}/{name}/out") for name in STREAMS}

    def run_increment(name: str, increment: int):
        for table, rows in tables.items():
            add_file(f"{root}/{name}", table, rows[increment::3])
        return QUERIES[name](spark, f"{root}/{name}", output_lakes[name].root)

    def run_all_streams(increment: int):
        with ThreadPoolExecutor() as pool:
            return {
                name: pool.submit(run_increment, name, increment) for name in STREAMS
            }

    assert not any(future.exception() for future in run_all_streams(0).values())
    with pytest.MonkeyPatch.context() as monkeypatch:
        crash_before_commit(monkeypatch)
        assert all(
            "stopped on purpose" in str(future.exception())
            for future in run_all_streams(1).values()
        )
    return {
        name: (output_lakes[name], future.result())
        for name, future in run_all_streams(2).items()
    }


@pytest.mark.parametrize("name", STREAMS)
def test_final_result_matches_reference_sql(streamed, odd_dir, name):
    _, result_df = streamed[name]
    assert_same_rows(result_df, run_reference_sql(name, odd_dir))


def test_charge_rows_are_written_exactly_once(streamed):
    lake, counts_df = streamed["stream_charge_checks"]
    job = ChargeValidator(lake)
    written_counts = dict(job.quarantined().groupBy("verdict").count().collect()) | {
        "passed": job.passed().count()
    }
    assert written_counts == dict(
        counts_df.groupBy("verdict").sum("row_count").collect()
    )
    assert sum(written_counts.values()) == len(
        generate_edge_case_rows()[INPATIENT.table]
    )


def test_unparseable_hospital_rows_are_quarantined_exactly_once(
    spark, streamed, odd_dir
):
    lake, _ = streamed["stream_latest_hospitals"]
    quarantined_df = LatestHospitals(lake).quarantined()
    assert_same_rows(
        quarantined_df, HOSPITALS.unreadable(Lake(spark, odd_dir).raw_hospitals())
    )


def test_late_arriving_run_retracts_alert(lake):
    for prices in ({JANUARY: "100", MARCH: "125"}, {FEBRUARY: "110"}):
        add_file(
            lake.root,
            INPATIENT.table,
            [charge("010001", "003", amount, run) for run, amount in prices.items()],
        )
    job = PriceAlerts(lake)
    job.catch_up(lake, files_per_batch=1)
    feed_df = job.feed.read().select("batch_id", "change_pct", "withdrawn")
    assert sorted(feed_df.collect()) == [(0, 25, False), (1, 25, True)]
    assert job.result().isEmpty()


def test_late_responses_are_counted_and_deduplicated_with_rocksdb_state(lake):
    responses = [
        response(1, 0, "[]", received_at=NOON + timedelta(days))
        for days in (900, 901, 0)
    ]
    for row in (*responses, responses[0]):
        add_file(lake.root, API_RESPONSES, [row])
    job = FetchHealth(lake)
    job.catch_up(lake.stream(API_RESPONSES, files_per_batch=1))
    assert [window.responses for window in job.windows().collect()] == [1, 1, 1]
    assert any(Path(lake.root).glob("checkpoints/*/state/**/*.changelog"))


def test_reingest_with_fewer_rows_propagates_to_raw_table(spark, lake):
    progress = LandingProgress(lake, lake)
    loader = RunLoader(lake, lake)
    for num_rows in (5, 1):
        ingest(
            create_df(
                spark,
                API_RESPONSES,
                complete_scan(1, [charge("010001", "003")] * num_rows),
            ),
            lake,
        )
        progress.catch_up(lake.stream(LANDED_FILES))
        loader.catch_up(lake.stream(RUN_MANIFESTS))
    assert loader.outcomes().collect() == [("inpatient", JANUARY, "loaded", 1, 1)]
    assert progress.progress().select("record_count", "ready").collect() == [(1, True)]
