"""Entry points that each build one warehouse model from the raw tables in ``data_dir``.

Output tables are written to ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargemart.sources.lake import Lake
from chargemart.warehouse import clean, history, marts, staging
from chargemart.warehouse.models import Models

CLEAN_QUARANTINE = "clean_charges_quarantine"


def stage_charges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Register the typed charges as the ``stage_charges`` view.

    Unparseable rows are quarantined, or raise an error if ``strict`` is set.
    """
    raw_df = Lake(spark, data_dir).raw_charges()
    return staging.CHARGES.expose(
        staging.stage_charges(raw_df, strict), raw_df, Lake.for_output(spark, out_dir)
    )


def stage_hospitals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Register the latest row per facility as the ``stage_hospitals`` view.

    Unparseable rows are quarantined, or raise an error if ``strict`` is set.
    """
    raw_df = Lake(spark, data_dir).raw_hospitals()
    return staging.HOSPITALS.expose(
        staging.stage_hospitals(raw_df, strict), raw_df, Lake.for_output(spark, out_dir)
    )


def dim_hospital(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the hospital dimension: providers with charges, their quality data and rating tier."""
    return Lake.for_output(spark, out_dir).replace(
        marts.DIM_HOSPITAL, Models.of(spark, data_dir).dim_hospital
    )


def dim_drg(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the procedure dimension: DRG codes, descriptions and service lines."""
    return Lake.for_output(spark, out_dir).replace(
        marts.DIM_DRG, Models.of(spark, data_dir).dim_drg
    )


def fact_procedure_charges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the fact table: every staged charge with its key, revenue, payment gap and percentage paid."""
    return Lake.for_output(spark, out_dir).replace(
        marts.FACT, Models.of(spark, data_dir).fact
    )


def charge_variation_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the dashboard table of charges by DRG, state and rating tier."""
    return Lake.for_output(spark, out_dir).replace(
        marts.REPORT, Models.of(spark, data_dir).report
    )


def clean_charges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the validated snapshots of all runs, and quarantine every other raw row with its rejection reason."""
    charges = clean.split_charges(Lake(spark, data_dir).raw_charges())
    Lake.for_output(spark, out_dir).replace(CLEAN_QUARANTINE, charges.set_aside)
    return charges.clean


def quarantined_charges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the raw charge rows that are unparseable, invalid or duplicate a key, each with its reason."""
    charges = clean.split_charges(Lake(spark, data_dir).raw_charges())
    return Lake.for_output(spark, out_dir).replace(CLEAN_QUARANTINE, charges.set_aside)


def current_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return every hospital's current charge per DRG, with its rating."""
    return Lake.for_output(spark, out_dir).replace(
        "current_prices", Models.of(spark, data_dir).current_prices
    )


def hospital_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the effective-dated version history of each facility."""
    history_df = history.build_hospital_history(
        Models.of(spark, data_dir).hospital_snapshots
    )
    return Lake.for_output(spark, out_dir).replace("hospital_history", history_df)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices added, removed or changed between consecutive monthly snapshots."""
    models = Models.of(spark, data_dir)
    return history.compute_snapshot_changes(
        models.clean_charges, models.clean_run_dates
    )


def hospital_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hospitals that started or stopped billing between consecutive monthly snapshots."""
    models = Models.of(spark, data_dir)
    return history.compute_hospital_turnover(
        models.clean_charges, models.clean_run_dates
    )
