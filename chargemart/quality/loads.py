"""Load audits that use lineage and manifests to detect incomplete, duplicate and late loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    row_number,
    struct,
    unix_date,
)

from chargemart.datasets import DATASETS, RUN_KEY, SCAN_KEY
from chargemart.operators.per_key import count_per_key
from chargemart.sources.lake import Lake


def read_lineage(lake: Lake) -> DataFrame:
    """Read the dataset, run date, load time and provider of every row in both raw tables.

    A missing table is treated as empty.
    """
    lineage_dfs = (
        lake.read_or_empty(dataset.table).select(
            lit(name), "_run_date", "_loaded_at", dataset.provider_column
        )
        for name, dataset in DATASETS.items()
    )
    return reduce(DataFrame.union, lineage_dfs).toDF(*RUN_KEY, "loaded_at", "provider")


def compute_run_sizes(lineage_df: DataFrame) -> DataFrame:
    """Count the ``stored_rows`` and distinct ``providers`` in each run."""
    return lineage_df.groupBy(*RUN_KEY).agg(
        count("*").alias("stored_rows"), count_distinct("provider").alias("providers")
    )


def reconcile_row_counts(lineage_df: DataFrame, manifests_df: DataFrame) -> DataFrame:
    """Compare each run's stored row count with the total reported by the latest manifest of each of its scans."""
    expected_df = (
        manifests_df.groupBy(*SCAN_KEY)
        .agg(F.max(struct("ingested_at", "row_count")).alias("newest"))
        .groupBy(*RUN_KEY)
        .agg(F.sum("newest.row_count").alias("manifest_rows"))
    )
    counts_df = expected_df.join(
        count_per_key(lineage_df, RUN_KEY, "stored_rows"), list(RUN_KEY), "full"
    ).fillna(0)
    difference = col("stored_rows") - col("manifest_rows")
    return counts_df.withColumns(
        {"difference": difference, "reconciled": difference == 0}
    )


def describe_unreconciled_runs(reconciliation_df: DataFrame) -> list[str]:
    """Return one message per run with mismatched counts in the output of :func:`reconcile_row_counts`."""
    return sorted(
        f"{run.dataset} {run.run_date}: manifests list {run.manifest_rows} rows but {run.stored_rows} are stored"
        for run in reconciliation_df.filter("NOT reconciled").collect()
    )


def build_load_history(lineage_df: DataFrame) -> DataFrame:
    """Return one row per load of each run, with its row count, sequence number, days late and out-of-order flag.

    A load is out of order if a later run was loaded before it. All rows in a load share the same timestamp, so the
    window functions process only one row per load.
    """
    run_date = col("run_date").cast("date")
    loaded_at = col("loaded_at")
    latest_first_window = Window.partitionBy("dataset").orderBy(
        unix_date(run_date).desc()
    )
    later_runs_window = latest_first_window.rangeBetween(Window.unboundedPreceding, -1)
    return count_per_key(lineage_df, [*RUN_KEY, "loaded_at"], "row_count").select(
        "*",
        row_number()
        .over(Window.partitionBy(*RUN_KEY).orderBy(loaded_at))
        .alias("load_no"),
        datediff(loaded_at.cast("date"), run_date).alias("days_late"),
        coalesce(
            F.min(loaded_at).over(later_runs_window) < loaded_at, lit(False)
        ).alias("out_of_order"),
    )
