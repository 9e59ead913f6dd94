"""Entry points that test, profile and reconcile the tables in ``data_dir``.

Any output is written to ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chargemart.datasets import HOSPITAL_INFO, INPATIENT, RUN_MANIFESTS
from chargemart.quality import loads, profiles, violations
from chargemart.session import run_concurrently
from chargemart.sources.lake import Lake
from chargemart.sources.scratch import scratch_tables
from chargemart.warehouse.marts import DIM_DRG, DIM_HOSPITAL, FACT, fact_charges
from chargemart.warehouse.models import Models
from chargemart.warehouse.staging import CHARGES, HOSPITALS


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values in both raw tables that staging cannot parse, with their column and run."""
    lake = Lake(spark, data_dir)
    unparseable_charges_df = violations.find_unparseable_values(
        lake.raw_charges(), CHARGES
    )
    return unparseable_charges_df.union(
        violations.find_unparseable_values(lake.raw_hospitals(), HOSPITALS)
    )


def dimension_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hospitals and DRGs with duplicate dimension rows, and the fan-out they cause in fact joins."""
    models = Models.of(spark, data_dir)
    dim_hospital_df, dim_drg_df = models.dimensions
    dimensions = {
        DIM_HOSPITAL: (dim_hospital_df, "provider_ccn"),
        DIM_DRG: (dim_drg_df, "drg_code"),
    }
    return violations.measure_dimension_fanout(models.fact, dimensions)


def damaged_provider_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider CCNs in the charges that fail the ratings join due to spaces or missing leading zeros."""
    models = Models.of(spark, data_dir)
    return violations.find_malformed_provider_keys(
        models.stage_charges, models.stage_hospitals
    )


def profile_raw_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the raw charges as a sanity check."""
    return profiles.profile_raw(Lake(spark, data_dir).raw_charges())


def approx_raw_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write HyperLogLog sketches for each charge run and use them to estimate per-run and overall distinct counts."""
    sketches_df = profiles.build_run_sketches(Lake(spark, data_dir).raw_charges())
    return profiles.estimate_profile(
        Lake.for_output(spark, out_dir).replace("run_summaries", sketches_df)
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, blank and distinct counts and the maximum length of each raw column, per run."""
    lake = Lake(spark, data_dir)
    charges_profile_df = profiles.profile_columns(lake.raw_charges(), INPATIENT)
    return charges_profile_df.union(
        profiles.profile_columns(lake.raw_hospitals(), HOSPITAL_INFO)
    )


def duplicate_charge_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten hospital-DRG pairs that are duplicated within a run."""
    return profiles.sample_duplicate_keys(Lake(spark, data_dir).raw_charges())


def conflicting_charge_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hospital-DRG pairs duplicated within a run, distinguishing exact duplicates from conflicting rows."""
    return profiles.find_conflicting_keys(Lake(spark, data_dir).raw_charges())


def audit_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load history of each run, identifying late, out-of-order and repeated loads."""
    return loads.build_load_history(loads.read_lineage(Lake(spark, data_dir)))
