"""Incremental upserts of snapshots into a fact table with one row per hospital and DRG."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_size,
    col,
    collect_list,
    flatten,
    lit,
    sort_array,
    struct,
)

from chargemart.sources.lake import Lake
from chargemart.sources.releases import ReleaseStore
from chargemart.warehouse.clean import MEASURES, PAIR_KEY, PRICE_KEY
from chargemart.warehouse.marts import FACT, fact_charges

_RELEASE_NAME = "merged_fact"


def merge_runs(clean_df: DataFrame, lake: Lake) -> None:
    """Upsert the cleaned charges of one or more runs into the fact table, keyed by hospital and DRG.

    Each key keeps the values from its latest run and the set of runs it appeared in, so the merge is idempotent
    and runs can arrive out of order. The merged table replaces the previous version only once fully written.
    """
    releases = ReleaseStore(lake, _RELEASE_NAME)
    df = clean_df.select(
        *PRICE_KEY,
        *MEASURES,
        array("run_date").alias("run_dates"),
        lit(True).alias("is_new"),
    )
    if current_release := releases.current():
        df = df.union(
            current_release.read(FACT)
            .withColumn("is_new", lit(False))
            .select(*df.columns)
        )
    merged_df = df.groupBy(*PAIR_KEY).agg(
        F.max(struct("run_date", "is_new", *MEASURES)).alias("newest"),
        sort_array(array_distinct(flatten(collect_list("run_dates")))).alias(
            "run_dates"
        ),
    )
    draft = releases.draft()
    draft.create(
        FACT,
        fact_charges(merged_df.select(*PAIR_KEY, "newest.*", "run_dates"), "run_dates"),
    )
    releases.publish(draft)


def read_merged_fact(lake: Lake) -> DataFrame:
    """Read the merged fact table, adding each key's first run date, run count and whether it is in the latest run."""
    fact_df = ReleaseStore(lake, _RELEASE_NAME).require_current().read(FACT)
    latest_run_date = fact_df.agg(F.max("run_date")).scalar()
    history_cols = {
        "first_run_date": array_min("run_dates"),
        "runs_seen": array_size("run_dates").cast("bigint"),
        "is_current": col("run_date") == latest_run_date,
    }
    return fact_df.withColumns(history_cols).drop("run_dates")
