"""Entry points that land, audit, back up, load and export the runs in ``data_dir``.

Output is written to ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``; ``data_dir`` is
not modified. To load in place, pass the same directory for both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chargemart.datasets import (
    API_RESPONSES,
    DATASETS,
    HOSPITAL_INFO,
    INPATIENT,
    LANDED_FILES,
    RUN_KEY,
    Dataset,
)
from chargemart.errors import NoRunError
from chargemart.ingest import landing, preview, scans
from chargemart.operators.per_key import count_per_key
from chargemart.operators.runs import (
    get_latest_runs,
    filter_by_dataset,
    filter_by_runs,
    list_runs,
    select_run,
)
from chargemart.quality.loads import compute_run_sizes, read_lineage
from chargemart.quality.profiles import profile_field_sizes
from chargemart.session import checkpoint, run_concurrently
from chargemart.sources.database import open_database
from chargemart.sources.lake import Lake


def unwrap_response_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each successful response's shape and record count, to distinguish malformed bodies from last pages."""
    return scans.unwrap_bodies(Lake(spark, data_dir).read(API_RESPONSES))


def ingest_api_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dataset: str | None = None,
    max_pages: int = 0,
) -> DataFrame:
    """Land the pages and manifests of the logged scans, and return the status of each scan."""
    responses = Lake(spark, data_dir).read(API_RESPONSES)
    return landing.ingest(
        responses, Lake.for_output(spark, out_dir), dataset, max_pages
    )


def failed_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scans to retry, with the failed page and the reason: no response, HTTP error or invalid body."""
    return scans.find_failed_scans(
        scans.resolve_scan_pages(Lake(spark, data_dir).read(API_RESPONSES))
    )


def _read_paged_records(lake: Lake, out: Lake, dataset: Dataset) -> DataFrame:
    responses = filter_by_dataset(lake.read(API_RESPONSES), dataset.name)
    pages = scans.resolve_scan_pages(responses)
    out.replace(f"failed_{dataset.name}_scans", scans.find_failed_scans(pages))
    return scans.extract_scan_records(responses, pages, dataset)


def scan_paged_charges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the charge records of all complete scans from the response log, and write failed scans to a table."""
    return _read_paged_records(
        Lake(spark, data_dir), Lake.for_output(spark, out_dir), INPATIENT
    )


def scan_paged_hospitals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the hospital records of all complete scans from the response log, and write failed scans to a table."""
    return _read_paged_records(
        Lake(spark, data_dir), Lake.for_output(spark, out_dir), HOSPITAL_INFO
    )


def _read_stored_run(lake: Lake, dataset: Dataset, run_date: str) -> DataFrame:
    return lake.read_or_empty(dataset.table).filter(col("_run_date") == run_date)


def preview_rerun_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that each landed re-run would insert, delete or update, without loading anything."""
    return preview.preview_reruns(Lake(spark, data_dir))
