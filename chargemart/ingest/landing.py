"""Write pages and manifests to the raw zone.

The raw zone is the ``landed_files`` table, partitioned by dataset and run, with one row per file
``DATASET/RUN_DATE/SOURCE_ID/FILE_NAME``. Storing files as rows avoids the small files problem of listing and opening
millions of objects; :mod:`chargemart.ingest.archive` converts to and from plain files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, struct, to_json

from chargemart.datasets import LANDED_FILES, RUN_KEY, RUN_MANIFESTS, SCAN_KEY, Run
from chargemart.ingest.records import MANIFEST_NAME, UNFINISHED_NAME, page_file_name
from chargemart.ingest.scans import (
    find_failed_scans,
    extract_page_texts,
    summarize_scans,
    resolve_scan_pages,
)
from chargemart.operators.joins import join_lookup
from chargemart.operators.runs import filter_by_dataset, filter_by_runs, list_runs
from chargemart.session import checkpoint, run_concurrently, utc_now
from chargemart.sources.lake import Lake

FAILED_SCANS = "failed_scans"
FAILED_SCANS_SCHEMA = (
    "dataset string, run_date string, source_id bigint, source_url string, failed_page bigint, http_status int, "
    "reason string"
)


def replace_scans(
    lake: Lake, table: str, df: DataFrame, scans: DataFrame, runs: Sequence[Run]
) -> None:
    """Replace the rows of ``scans`` in ``table`` with ``df``, preserving other scans. ``runs`` must cover ``scans``."""
    if lake.exists(table):
        existing_df = filter_by_runs(lake.read(table, df.schema), runs)
        df = df.unionByName(
            join_lookup(existing_df, scans.select(*SCAN_KEY), SCAN_KEY, "left_anti")
        )
    lake.replace_partitions(table, df, RUN_KEY, even_if_empty=runs)


def _to_file_rows(df: DataFrame, name: Column, text: Column) -> DataFrame:
    return df.select(
        *SCAN_KEY,
        name.alias("file_name"),
        text.alias("file_text"),
        current_timestamp().alias("modified_at"),
    )


def to_page_files(pages: DataFrame) -> DataFrame:
    """Convert pages (scan key, ``page_no`` and ``file_text``) to ``landed_files`` rows."""
    return _to_file_rows(pages, page_file_name(col("page_no")), col("file_text"))


def write_manifests(lake: Lake, scans: DataFrame) -> None:
    """Write a manifest file per scan, then record it in ``run_manifests``. The pages must already have landed."""
    manifests = scans.select(
        "source_id",
        *RUN_KEY,
        "source_url",
        "page_count",
        "row_count",
        lit(utc_now()).alias("ingested_at"),
    )
    counts = col("page_count").alias("pages"), col("row_count").alias("rows")
    manifest_json = to_json(
        struct(*RUN_KEY, "source_url", *counts, "ingested_at"), {"pretty": "true"}
    )
    lake.append(
        LANDED_FILES,
        _to_file_rows(manifests, lit(MANIFEST_NAME), manifest_json),
        RUN_KEY,
    )
    lake.append(RUN_MANIFESTS, manifests)


def _drop_redundant_truncated_scans(
    pages: DataFrame, lake: Lake, runs: Sequence[Run]
) -> DataFrame:
    """Drop the pages of truncated scans whose folder already contains a complete scan."""
    manifests = filter_by_runs(lake.read_or_empty(LANDED_FILES), runs).filter(
        col("file_name") == MANIFEST_NAME
    )
    redundant_scans = manifests.select(*SCAN_KEY, lit("cut").alias("status"))
    return join_lookup(pages, redundant_scans, redundant_scans.columns, "left_anti")


def ingest(
    responses: DataFrame, lake: Lake, dataset: str | None = None, max_pages: int = 0
) -> DataFrame:
    """Write the scans in a response log to the raw zone, optionally for one dataset, and return a summary per scan.

    Each scan's folder is fully overwritten, so a rerun leaves no stale pages. A scan that failed (even on its first
    page) or was truncated by ``max_pages`` writes the pages it read and, instead of a manifest, a marker file with the
    reason. This blocks all loaders from loading its run, and the scan is recorded in ``failed_scans``. A truncated scan
    never overwrites a complete one.
    """
    if dataset is not None:
        responses = filter_by_dataset(responses, dataset)
    pages = resolve_scan_pages(responses, max_pages)
    scans = scans_to_write = checkpoint(summarize_scans(pages))
    runs = list_runs(scans)
    if max_pages:
        pages = _drop_redundant_truncated_scans(pages, lake, runs)
        scans_to_write = checkpoint(summarize_scans(pages))
    failures = find_failed_scans(pages)
    failure_markers = _to_file_rows(
        failures, lit(UNFINISHED_NAME), to_json(struct("*"), {"pretty": "true"})
    )
    files = to_page_files(extract_page_texts(responses, pages)).union(failure_markers)
    run_concurrently(
        lake.spark,
        lambda: replace_scans(lake, LANDED_FILES, files, scans_to_write, runs),
        lambda: replace_scans(lake, FAILED_SCANS, failures, scans_to_write, runs),
    )
    write_manifests(lake, scans.filter("status = 'complete'"))
    return scans
