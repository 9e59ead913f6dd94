"""Entry points that run end-to-end jobs on the tables in ``data_dir``.

Output is written to ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. To recover from
an interruption, rerun the job with the same directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chargemart.datasets import API_RESPONSES
from chargemart.operators.runs import list_run_dates, select_run
from chargemart.plans import publish, refresh, upsert
from chargemart.session import checkpoint
from chargemart.sources.database import open_database
from chargemart.sources.lake import Lake
from chargemart.warehouse.clean import clean_charges
from chargemart.warehouse.marts import REPORT
from chargemart.warehouse.models import Models


def publish_checked_marts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish marts for the latest cleaned run if they pass validation, and return the currently published report."""
    models = Models.of(spark, data_dir)
    output_lake = Lake.for_output(spark, out_dir)
    publish.publish_marts(models.latest_charges, models.stage_hospitals, output_lake)
    return publish.get_published_marts(output_lake).read(REPORT)


def upsert_fact_by_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert all cleaned runs into a fact table with one row per hospital and DRG, and return it.

    Earlier runs are backfilled in a single merge to avoid rewriting the table once per run. The latest run is
    then merged separately, as in a monthly incremental load.
    """
    raw_df = Lake(spark, data_dir).raw_charges()
    output_lake = Lake.for_output(spark, out_dir)
    run_dates = list_run_dates(raw_df)
    for batch_dates in (run_dates[:-1], run_dates[-1:]):
        upsert.merge_runs(
            clean_charges(raw_df.filter(col("_run_date").isin(batch_dates))),
            output_lake,
        )
    return upsert.read_merged_fact(output_lake)
