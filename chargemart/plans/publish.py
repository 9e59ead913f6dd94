"""Write-audit-publish for the marts, so readers only see complete, validated tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chargemart.operators.per_key import first_per_key
from chargemart.quality.rules import Rule, run_checks
from chargemart.quality.status import Status, record_checks
from chargemart.quality.suite import RELEASE_RULES
from chargemart.session import checkpoint, run_concurrently
from chargemart.sources.lake import Lake
from chargemart.sources.releases import ReleaseStore
from chargemart.warehouse import marts

_RELEASE_NAME = "marts"


def publish_marts(
    charges_df: DataFrame,
    hospitals_df: DataFrame,
    lake: Lake,
    rules: Sequence[Rule] = RELEASE_RULES,
) -> Status:
    """Build the four marts from one cleaned run and publish them if all ``rules`` pass.

    Dimensions are deduplicated to one row per key. The check results and overall status are stored with the marts.
    """
    releases = ReleaseStore(lake, _RELEASE_NAME)
    draft = releases.draft()
    charges_df = checkpoint(charges_df)

    def write_dimension(table_name: str, df: DataFrame, key: str) -> DataFrame:
        return draft.create(table_name, first_per_key(df, [key]))

    fact_df, dim_hospital_df, dim_drg_df = run_concurrently(
        lake.spark,
        lambda: draft.create(marts.FACT, marts.fact_charges(charges_df)),
        lambda: write_dimension(
            marts.DIM_HOSPITAL,
            marts.dim_hospital(charges_df, hospitals_df),
            "provider_ccn",
        ),
        lambda: write_dimension(marts.DIM_DRG, marts.dim_drg(charges_df), "drg_code"),
    )
    tables = {
        marts.FACT: fact_df,
        marts.DIM_HOSPITAL: dim_hospital_df,
        marts.DIM_DRG: dim_drg_df,
    }
    tables[marts.REPORT] = draft.create(
        marts.REPORT, marts.charge_variation(fact_df, dim_hospital_df, dim_drg_df)
    )
    status = record_checks(draft, "publish", run_checks(tables, rules))
    if status.passed:
        releases.publish(draft)
    return status


def get_published_marts(lake: Lake) -> Lake:
    """Return the most recently published marts, which remain a consistent snapshot while newer ones are built."""
    return ReleaseStore(lake, _RELEASE_NAME).require_current()
