"""Entry points that stream a table from ``data_dir``, process all available data and return the stored result.

Results and checkpoints are written to ``out_dir``, by default a new folder under ``spark.checkpoint.dir``. Later calls
with the same folder process only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargemart.datasets import API_RESPONSES, LANDED_FILES, RUN_MANIFESTS
from chargemart.sources.lake import Lake
from chargemart.streaming.charge_checks import ChargeValidator
from chargemart.streaming.charge_variation import ChargeVariation
from chargemart.streaming.fetch_health import FetchHealth
from chargemart.streaming.hospitals import LatestHospitals
from chargemart.streaming.landing import LandingProgress, RunLoader
from chargemart.streaming.price_alerts import PriceAlerts


def stream_charge_checks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Route incoming charge rows to a typed table or a quarantine table, and count validation results per run."""
    job = ChargeValidator(Lake.for_output(spark, out_dir))
    job.catch_up(Lake(spark, data_dir))
    return job.counts()


def stream_charge_variation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain charge metrics per run, DRG, state and rating tier, deduplicating redelivered rows."""
    job = ChargeVariation(Lake.for_output(spark, out_dir))
    job.catch_up(Lake(spark, data_dir))
    return job.result()


def stream_price_change_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain alerts for charges that changed by 25% or more since their previous snapshot."""
    job = PriceAlerts(Lake.for_output(spark, out_dir))
    job.catch_up(Lake(spark, data_dir))
    return job.result()


def stream_latest_hospitals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each facility's latest attributes and rating tier, even if rows arrive out of order."""
    job = LatestHospitals(Lake.for_output(spark, out_dir))
    job.catch_up(Lake(spark, data_dir))
    return job.result()


def stream_fetch_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count successes, retryable errors, non-retryable errors and retries per dataset in five-minute windows."""
    job = FetchHealth(Lake.for_output(spark, out_dir))
    job.catch_up(Lake(spark, data_dir).stream(API_RESPONSES))
    return job.windows()


def stream_landing_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track landed files and report for each run whether all its folders are complete and valid."""
    lake = Lake(spark, data_dir)
    job = LandingProgress(lake, Lake.for_output(spark, out_dir))
    job.catch_up(lake.stream(LANDED_FILES))
    return job.progress()


def stream_load_completed_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each landed run into the raw tables when its manifest arrives, and return the load outcomes."""
    lake = Lake(spark, data_dir)
    job = RunLoader(lake, Lake.for_output(spark, out_dir))
    job.catch_up(lake.stream(RUN_MANIFESTS))
    return job.outcomes()
