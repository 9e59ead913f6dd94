"""Monthly refresh job: ingest, archive and load the latest runs, then rebuild and test the warehouse."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from chargemart.datasets import (
    DATASETS,
    HOSPITAL_INFO,
    INPATIENT,
    LANDED_FILES,
    RUN_KEY,
)
from chargemart.ingest.archive import archive_files
from chargemart.ingest.landing import ingest
from chargemart.ingest.load import check_runs, store_runs
from chargemart.operators.runs import get_latest_runs, filter_by_runs, list_run_dates
from chargemart.plans.build import Warehouse, build_warehouse
from chargemart.quality.status import record_start, record_status
from chargemart.session import run_concurrently
from chargemart.sources.lake import Lake

REFRESH_JOB = "refresh"


def _describe_scan_failures(scans_df: DataFrame) -> list[str]:
    """Return one message per run with failed or empty scans. A source returns empty scans during an outage."""
    has_failed = col("status") == "failed"
    failures_df = (
        scans_df.filter(has_failed | (col("row_count") == 0))
        .groupBy(*RUN_KEY)
        .agg(count_if(has_failed).alias("failed"), count_if(~has_failed).alias("empty"))
    )
    return sorted(
        f"{run.dataset} {run.run_date}: {run.failed} scans failed and {run.empty} have no records"
        for run in failures_df.collect()
    )


def refresh(
    responses: DataFrame,
    lake: Lake,
    archive_dir: str,
    latest_only: bool = False,
    all_fields: bool = False,
) -> Warehouse:
    """Refresh ``lake`` with the latest run of each dataset in the response log.

    Loading is all-or-nothing, so a failure cannot cause charges to be joined to ratings from a different month.
    The warehouse is rebuilt either way, from all charge runs or only the latest if ``latest_only`` is set. The job
    status is stored as ``refresh_status`` and is marked failed if a run is missing or not loaded, or if any data
    test fails.
    """
    runs, _ = run_concurrently(
        lake.spark,
        lambda: get_latest_runs(responses),
        lambda: record_start(lake, REFRESH_JOB),
    )
    scans_df = ingest(filter_by_runs(responses, runs), lake)
    files_df = filter_by_runs(lake.read_or_empty(LANDED_FILES), runs)
    _, check_results, problems = run_concurrently(
        lake.spark,
        lambda: archive_files(files_df, archive_dir),
        lambda: check_runs(files_df, runs, all_fields),
        lambda: _describe_scan_failures(scans_df),
    )
    problems += [
        f"{r.dataset} {r.run_date}: {r.reason or r.outcome}"
        for r in check_results
        if not r.accepted
    ]
    if not problems:
        store_runs(files_df, lake, check_results)
    problems += [
        f"{name} has no run to load"
        for name in DATASETS
        if all(run.dataset != name for run in runs)
    ]

    charges_df = lake.read_or_empty(INPATIENT.table)
    hospitals_df = lake.read_or_empty(HOSPITAL_INFO.table)
    if latest_only:
        charges_df = charges_df.filter(
            col("_run_date").isin(list_run_dates(charges_df)[-1:])
        )
    warehouse = build_warehouse(charges_df, hospitals_df, lake)
    if not warehouse.status.passed:
        problems.append(f"{len(warehouse.status.problems)} data tests failed")
    return replace(warehouse, status=record_status(lake, REFRESH_JOB, problems))
