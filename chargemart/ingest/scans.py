"""Reconstruct scans from a paginated API's response log: resolve each page's response and each scan's last page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lit,
    min_by,
    stack,
    struct,
    when,
)

from chargemart.datasets import SCAN_KEY, Dataset
from chargemart.errors import IncompleteScanError
from chargemart.functions.expressions import reused, sum_or_zero, integer_divide
from chargemart.functions.json_pages import bare_page, body_outline
from chargemart.ingest.records import parse_page_rows
from chargemart.operators.joins import join_lookup
from chargemart.operators.runs import filter_by_dataset
from chargemart.session import checkpoint
from chargemart.sources.web import MAX_RETRIES, is_retryable, succeeded

# The scan key, plus the columns that are constant within a scan.
SCAN_COLUMNS = (*SCAN_KEY, "source_url", "page_size")


def unwrap_bodies(responses: DataFrame) -> DataFrame:
    """Return the ``shape`` and ``record_count`` of each distinct successful response, without shuffling the bodies."""
    parsed = responses.filter(succeeded()).withColumn(
        "outline", body_outline(col("body"))
    )
    return parsed.select("response_id", "dataset", "outline.*").distinct()


@reused
def records_received() -> Column:
    """Return the record count of a logged response, or null if the request failed or the body is invalid."""
    return when(succeeded(), body_outline(col("body"))["record_count"])


def _resolve_page_responses(responses: DataFrame) -> DataFrame:
    """Return the first non-retryable response for each page, within the retry limit.

    Placeholder rows are added for page 0 and the page after each logged page, so that gaps can be detected.
    """
    page_no = integer_divide(col("page_offset"), col("page_size"))
    response = struct(
        "attempt",
        "response_id",
        "http_status",
        records_received().alias("record_count"),
    )
    is_final = (col("attempt") <= MAX_RETRIES + 1) & ~is_retryable()
    logged = (page_no, when(is_final, response))
    first_page = (lit(0).cast("bigint"), lit(None))
    next_page = (page_no + 1, lit(None))
    return (
        responses.select(
            *SCAN_COLUMNS,
            stack(lit(3), *logged, *first_page, *next_page).alias("page_no", "answer"),
        )
        .groupBy(*SCAN_COLUMNS, "page_no")
        .agg(F.min("answer").alias("answer"))
        .select(
            *SCAN_COLUMNS,
            "page_no",
            "answer.response_id",
            "answer.http_status",
            "answer.record_count",
        )
    )


def resolve_scan_pages(responses: DataFrame, max_pages: int = 0) -> DataFrame:
    """Return one row per page of each scan, from page 0 to its last page, with the scan's ``status``.

    A scan is ``complete`` at its first partial or empty page. It is ``failed`` if it first reaches a page with no
    response, an HTTP error or an invalid body; only that page has a null ``record_count``. It is ``cut`` if it first
    reads ``max_pages`` full pages (0 for no limit).
    The last page is the lowest-numbered non-full page, so no scan needs sequential or single-task processing.
    """
    if max_pages < 0:
        raise ValueError("max_pages cannot be negative")
    pages = checkpoint(_resolve_page_responses(responses))
    has_failed = isnull("record_count")
    is_full = col("record_count") >= col("page_size")
    is_last = has_failed | ~is_full | (col("page_no") == max_pages - 1)
    incomplete_status = when(min_by(has_failed, "page_no"), "failed").when(
        min_by(is_full, "page_no"), "cut"
    )
    status = incomplete_status.otherwise("complete")
    scan_ends = (
        pages.filter(is_last)
        .groupBy(*SCAN_KEY)
        .agg(F.min("page_no").alias("last_page"), status.alias("status"))
    )
    return (
        join_lookup(pages, scan_ends, SCAN_KEY)
        .filter("page_no <= last_page")
        .drop("page_size")
    )


def summarize_scans(pages: DataFrame) -> DataFrame:
    """Count the non-empty pages and the records of each scan from :func:`resolve_scan_pages`."""
    return pages.groupBy(*SCAN_KEY, "source_url", "status").agg(
        count_if(col("record_count") > 0).alias("page_count"),
        sum_or_zero("record_count").alias("row_count"),
    )


def require_complete(summaries: DataFrame, expected_rows: int | None = None) -> None:
    """Raise if a scan from :func:`summarize_scans` failed, or the total row count is not ``expected_rows``, if given.

    If an API silently caps the page size, the scan appears complete after one page; only the row count reveals this.
    """
    failed_count, row_count = summaries.agg(
        count_if(col("status") == "failed"), sum_or_zero("row_count")
    ).first()
    if failed_count:
        raise IncompleteScanError(f"{failed_count} scans failed")
    if expected_rows not in (None, row_count):
        raise IncompleteScanError(
            f"the scans read {row_count} records, but {expected_rows} were expected"
        )


def find_failed_scans(pages: DataFrame) -> DataFrame:
    """Return each incomplete scan from :func:`resolve_scan_pages`, with the page it stopped at and the reason."""
    reason = (
        when(col("status") == "cut", "page_cap")
        .when(isnull("http_status"), "no_answer")
        .when(succeeded(), "invalid_body")
        .otherwise("refused")
    )
    return pages.filter("status != 'complete' AND page_no = last_page").select(
        *SCAN_KEY,
        "source_url",
        col("page_no").alias("failed_page"),
        "http_status",
        reason.alias("reason"),
    )


def extract_page_texts(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the non-empty ``pages`` with their records as a top-level JSON array in ``file_text``.

    Bodies are shuffled once, by response, which both deduplicates them and distributes a large source across tasks.
    The merge hint prevents Spark from broadcasting them based on their compressed size.
    """
    join_key = [*SCAN_KEY, "response_id"]
    bodies = (
        responses.filter(succeeded()).select(*join_key, "body").dropDuplicates(join_key)
    )
    non_empty = pages.filter("record_count > 0").hint("merge")
    return bodies.join(non_empty, join_key).select(
        *SCAN_KEY, "page_no", bare_page(col("body")).alias("file_text")
    )


def extract_scan_records(
    responses: DataFrame, pages: DataFrame, dataset: Dataset
) -> DataFrame:
    """Return the records of the dataset's non-failed scans as string columns, with their page and record numbers."""
    valid_pages = filter_by_dataset(pages, dataset.name).filter("status != 'failed'")
    return parse_page_rows(
        extract_page_texts(responses, valid_pages),
        dataset,
        ["run_date", "source_id", "page_no"],
    )
