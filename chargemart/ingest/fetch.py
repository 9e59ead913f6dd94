"""Parallel fetching of paginated sources whose page counts are not known in advance."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence

from chargemart.datasets import API_RESPONSES, LANDED_FILES, SCHEMAS, Dataset
from chargemart.ingest.landing import FAILED_SCANS, FAILED_SCANS_SCHEMA, replace_scans
from chargemart.ingest.scans import (
    SCAN_COLUMNS,
    records_received,
    require_complete,
    extract_scan_records,
    summarize_scans,
    resolve_scan_pages,
)
from chargemart.operators.runs import filter_by_dataset, list_runs, select_run
from chargemart.session import checkpoint, utc_today
from chargemart.sources.batches import BatchTable
from chargemart.sources.lake import Lake, create_small_df
from chargemart.sources.web import PageClient

Sender = Callable[[DataFrame], DataFrame]

_SCAN_SCHEMA = "dataset string, run_date string, source_id bigint, source_url string, page_size int"
_INITIAL_BATCH_PAGES = 4


def source_id(url: str) -> int:
    """Hash a URL into a deterministic source ID that is independent of the other sources being fetched."""
    return int.from_bytes(sha256(url.encode()).digest()[:8]) >> 1


def plan_scans(
    spark: SparkSession,
    dataset: Dataset,
    urls: Sequence[str],
    run_date: str | None = None,
) -> DataFrame:
    """Return one scan per URL. ``run_date`` defaults to today (UTC)."""
    run_date = run_date or utc_today()
    scans = [
        (dataset.name, run_date, source_id(url), url, dataset.page_size) for url in urls
    ]
    return create_small_df(spark, scans, _SCAN_SCHEMA)


def plan_retries(
    lake: Lake, dataset: Dataset, run_date: str | None = None
) -> DataFrame:
    """Return a run's failed scans with their original IDs and run date; defaults to the latest run with failures."""
    failures = filter_by_dataset(
        lake.read_or_empty(FAILED_SCANS, FAILED_SCANS_SCHEMA), dataset.name
    )
    scans = select_run(failures, run_date, "run_date").withColumn(
        "page_size", lit(dataset.page_size)
    )
    return checkpoint(scans.select(*SCAN_COLUMNS))


def abandon_scans(lake: Lake, scans: DataFrame) -> None:
    """Delete scans (e.g. those of a mistyped URL) from their runs so that the remaining sources can be loaded."""
    runs = list_runs(scans)
    for table, schema in (
        (API_RESPONSES, None),
        (LANDED_FILES, None),
        (FAILED_SCANS, FAILED_SCANS_SCHEMA),
    ):
        replace_scans(
            lake, table, lake.read_or_empty(table, schema).limit(0), scans, runs
        )


def _page_batches(max_pages: int) -> Iterator[range]:
    """Yield ranges of page numbers that double in size, from 0 up to ``max_pages`` (0 means no limit)."""
    start, batch_size = 0, _INITIAL_BATCH_PAGES
    while not max_pages or start < max_pages:
        yield range(
            start,
            min(start + batch_size, max_pages) if max_pages else start + batch_size,
        )
        start = start + batch_size
        batch_size = 2 * batch_size


def fetch_scans(
    scans: DataFrame, max_pages: int = 0, send: Sender = PageClient().send
) -> DataFrame:
    """Fetch up to ``max_pages`` pages of each scan (0 means no limit) and return the response log.

    Pages are requested in batches that double in size, and a scan continues only if all its pages were full. A million
    pages take 18 batches, at the cost of up to twice the requests due to empty pages past the end. Each batch is
    written to storage before it is inspected, so losing an executor never causes a completed batch to be refetched.
    """
    if max_pages < 0:
        raise ValueError("max_pages cannot be negative")
    response_log = BatchTable(
        Lake.for_output(scans.sparkSession), API_RESPONSES, SCHEMAS[API_RESPONSES]
    )
    page_size = col("page_size").cast("bigint")
    is_full = records_received() >= page_size
    pending_scans = scans.select(*SCAN_COLUMNS).distinct()
    for batch_id, batch in enumerate(_page_batches(max_pages)):
        offsets = sequence(batch[0] * page_size, batch[-1] * page_size, page_size)
        requests = pending_scans.withColumn("page_offset", explode(offsets))
        full_page_counts = (
            response_log.write(send(requests), batch_id)
            .filter(is_full)
            .groupBy(*SCAN_COLUMNS)
            .count()
        )
        pending_scans = checkpoint(
            full_page_counts.filter(col("count") == len(batch)).drop("count")
        )
        if pending_scans.isEmpty():
            break
    return response_log.read().drop("batch_id")


def fetch_and_store(
    lake: Lake,
    scans: DataFrame,
    max_pages: int = 0,
    expected_rows: int | None = None,
    send: Sender = PageClient().send,
) -> DataFrame:
    """Fetch ``scans``, overwrite any earlier attempts in ``api_responses``, and return the responses.

    A mismatch with ``expected_rows`` raises and stores nothing, since the data could be mistaken for a complete fetch.
    """
    responses = fetch_scans(scans, max_pages, send)
    if expected_rows is not None:
        require_complete(
            summarize_scans(resolve_scan_pages(responses, max_pages)), expected_rows
        )
    replace_scans(lake, API_RESPONSES, responses, scans, list_runs(scans))
    return responses


def read_paged(
    spark: SparkSession,
    dataset: Dataset,
    url: str,
    max_pages: int = 0,
    expected_rows: int | None = None,
    send: Sender = PageClient().send,
) -> DataFrame:
    """Read one URL's records as string columns with their page and position, without writing to the raw zone."""
    responses = fetch_scans(plan_scans(spark, dataset, [url]), max_pages, send)
    pages = resolve_scan_pages(responses, max_pages)
    require_complete(summarize_scans(pages), expected_rows)
    return extract_scan_records(responses, pages, dataset).drop("run_date", "source_id")
