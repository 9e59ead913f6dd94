"""Change detection between runs.

All inputs have one row per key and run, so the size of a window partition is bounded by the number of runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    get,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    stack,
    struct,
    when,
)

from chargemart.warehouse.clean import CHARGE, MEASURES, PAIR_KEY

_TRACKED_COLUMNS = (
    "hospital_name",
    "hospital_type",
    "ownership",
    "emergency_services",
    "overall_rating",
)


def run_order_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ascending run date."""
    return Window.partitionBy(*keys).orderBy("run_date")


def next_run_date(run_date: Column, run_dates: Sequence[str]) -> Column:
    """Return the next date in the sorted ``run_dates``, or null after the last. ``run_date`` must be listed or null."""
    date_array = lit(list(run_dates)).cast("array<date>")
    return get(date_array, array_position(date_array, run_date).cast("int"))


def previous_run_value(
    value: Column, keys: Sequence[str], run_dates: Sequence[str]
) -> Column:
    """Return a window expression for the key's ``value`` in the preceding run, or null if that run lacks the key."""
    window = run_order_window(*keys)
    is_adjacent = next_run_date(lag("run_date").over(window), run_dates) == col(
        "run_date"
    )
    return when(is_adjacent, lag(value).over(window))


def compare_runs(
    df: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    run_dates: Sequence[str],
) -> DataFrame:
    """For each run after the first, return every key in it or the previous run, with ``old`` and ``new`` value structs.

    This is equivalent to a full outer join of each run with its predecessor. It uses ``lag`` to get the old values and
    ``lead`` to detect keys missing from the next run, so it needs one shuffle and no join.
    """
    current_values = struct(*value_columns)
    next_run = next_run_date(col("run_date"), run_dates)
    windowed_df = df.select(
        *keys,
        "run_date",
        current_values.alias("now"),
        previous_run_value(current_values, keys, run_dates).alias("before"),
        when(
            ~next_run.eqNullSafe(lead("run_date").over(run_order_window(*keys))),
            next_run,
        ).alias("dropped_on"),
    )
    upsert_row = ("run_date", "before", "now")
    delete_row = ("dropped_on", "now", lit(None))
    stacked_df = windowed_df.select(
        *keys, stack(lit(2), *upsert_row, *delete_row).alias("run_date", "old", "new")
    )
    return stacked_df.filter(col("run_date").isin(*run_dates[1:]))


def compute_snapshot_changes(
    clean_df: DataFrame, run_dates: Sequence[str]
) -> DataFrame:
    """Return the prices added, removed or changed in each of ``run_dates`` relative to the previous run."""
    old, new = col("old"), col("new")
    return (
        compare_runs(clean_df, PAIR_KEY, MEASURES, run_dates)
        .filter(~old.eqNullSafe(new))
        .select(
            "run_date",
            *PAIR_KEY,
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change_type"),
            old[CHARGE].alias("old_charge"),
            new[CHARGE].alias("new_charge"),
            old["total_discharges"].alias("old_discharges"),
            new["total_discharges"].alias("new_discharges"),
        )
    )


def compute_hospital_turnover(
    clean_df: DataFrame, run_dates: Sequence[str]
) -> DataFrame:
    """Return the hospitals that started or stopped billing in each run, with their DRG and discharge counts.

    Many hospitals stopping in one run and restarting in the next indicates missing pages rather than closures.
    """
    hospital_totals = clean_df.groupBy("provider_ccn", "run_date").agg(
        count("*").alias("drgs"), F.sum("total_discharges").alias("total_discharges")
    )
    return (
        compare_runs(
            hospital_totals, ["provider_ccn"], ["drgs", "total_discharges"], run_dates
        )
        .filter("old IS NULL OR new IS NULL")
        .withColumn("change_type", when(isnull("old"), "started").otherwise("stopped"))
        .withColumn("size", coalesce("new", "old"))
        .select("run_date", "provider_ccn", "change_type", "size.*")
    )


def build_hospital_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each facility's name, type, ownership, emergency services and rating.

    A version is valid until a tracked column changes; a facility's absence from a run does not close it.
    """
    facility_window = run_order_window("provider_ccn")
    attributes = struct(*_TRACKED_COLUMNS)
    return (
        snapshots.withColumn(
            "unchanged", attributes.eqNullSafe(lag(attributes).over(facility_window))
        )
        .filter("NOT unchanged")
        .select(
            "provider_ccn",
            row_number().over(facility_window).alias("version_no"),
            *_TRACKED_COLUMNS,
            col("run_date").alias("valid_from"),
            lead("run_date").over(facility_window).alias("valid_to"),
        )
    )
