"""Helpers for listing and filtering runs in tables that hold multiple runs.

Runs are identified by date, so the list of runs is small regardless of table size. Collecting it first turns
"the latest run" into a literal filter, which enables partition and row group pruning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chargemart.datasets import RUN_KEY, Run, get_dataset
from chargemart.errors import NoRunError
from chargemart.functions.expressions import any_of


def list_run_dates(df: DataFrame, date_col: str = "_run_date") -> list[str]:
    """Return the distinct dates in ``date_col`` as ``YYYY-MM-DD`` strings, oldest first."""
    return sorted(
        str(run_date) for (run_date,) in df.select(date_col).distinct().collect()
    )


def count_rows_per_run(
    raw_df: DataFrame, date_col: str = "_run_date", weight_col: str | None = None
) -> dict[str, int]:
    """Return the row count of each run in a raw table, or the sum of ``weight_col`` if given."""
    grouped = raw_df.groupBy(date_col)
    return dict((grouped.sum(weight_col) if weight_col else grouped.count()).collect())


def resolve_run_date(
    df: DataFrame, run_date: str | None = None, date_col: str = "_run_date"
) -> str:
    """Return ``run_date``, defaulting to the latest in ``df``. Raise ``NoRunError`` if there is no such run."""
    run_dates = list_run_dates(
        df.filter(col(date_col) == run_date) if run_date else df, date_col
    )
    if not run_dates:
        raise NoRunError(
            f"there is no run of {run_date}" if run_date else "there are no runs"
        )
    return run_dates[-1]


def select_run(
    df: DataFrame, run_date: str | None = None, date_col: str = "_run_date"
) -> DataFrame:
    """Filter ``df`` to the given run, defaulting to the latest."""
    return df.filter(col(date_col) == resolve_run_date(df, run_date, date_col))


def filter_by_dataset(df: DataFrame, dataset_name: str) -> DataFrame:
    """Filter a table that holds both datasets to the given dataset."""
    return df.filter(col("dataset") == get_dataset(dataset_name).name)


def list_runs(df: DataFrame) -> list[Run]:
    """Return the distinct runs in a table that holds both datasets, sorted by dataset and run date."""
    return sorted(Run(*row) for row in df.select(*RUN_KEY).distinct().collect())


def get_latest_runs(df: DataFrame) -> list[Run]:
    """Return the latest run of each dataset in ``df``."""
    return list({run.dataset: run for run in list_runs(df)}.values())


def filter_by_runs(df: DataFrame, runs: Iterable[Run]) -> DataFrame:
    """Filter ``df`` to the rows that belong to any of ``runs``."""
    dataset = col("dataset")
    run_date = col("run_date")
    return df.filter(
        any_of((dataset == run.dataset) & (run_date == run.run_date) for run in runs)
    )
