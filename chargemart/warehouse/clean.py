"""Clean snapshots: staged charges that pass data quality checks, deduplicated by hospital, DRG and run."""

from __future__ import annotations

from functools import partial
from itertools import compress
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, isnotnull, when

from chargemart.datasets import RAW_CHARGE_KEY
from chargemart.functions.expressions import all_of, reused
from chargemart.functions.labels import rating_tier
from chargemart.operators.per_key import first_per_key, split_first_per_key
from chargemart.operators.runs import list_run_dates
from chargemart.session import run_concurrently
from chargemart.warehouse.staging import CHARGES

PAIR_KEY = ("provider_ccn", "drg_code")
PRICE_KEY = (*PAIR_KEY, "run_date")
CHARGE = "avg_submitted_charge"
MEASURES = ("total_discharges", CHARGE, "avg_total_payment", "avg_medicare_payment")

PASSED = "passed"


@reused
def charge_verdict() -> Column:
    """Return a column with the first check that a raw charge row fails, or ``passed``.

    To pass, a row must be parseable and have non-null keys, non-negative discharges, and a positive charge and
    Medicare payment.
    """
    has_keys = isnotnull("rndrng_prvdr_ccn") & isnotnull("drg_cd")
    has_measures = all_of(
        map(isnotnull, ("tot_dschrgs", "avg_submtd_cvrd_chrg", "avg_mdcr_pymt_amt"))
    )
    in_range = (
        (CHARGES.value("tot_dschrgs") >= 0)
        & (CHARGES.value("avg_submtd_cvrd_chrg") > 0)
        & (CHARGES.value("avg_mdcr_pymt_amt") > 0)
    )
    return (
        when(has_keys & CHARGES.is_usual(), PASSED)
        .when(~all_of(CHARGES.number_tests().values()), "unreadable")
        .when(~has_keys, "null_key")
        .when(~has_measures, "null_measure")
        .when(~in_range, "out_of_range")
        .otherwise(PASSED)
    )


def get_valid_charges(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the staged rows that pass :func:`charge_verdict`, with the raw ``extra_columns`` appended."""
    return CHARGES.convert(raw.filter(charge_verdict() == PASSED), *extra_columns)


def _with_verdict(raw: DataFrame, column_name: str) -> DataFrame:
    # Without explode, Catalyst would inline the expression at each use and the generated method would be too big to JIT.
    return raw.withColumn(column_name, explode(array(charge_verdict())))


def get_invalid_charges(raw: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, unchanged, with their ``verdict``."""
    return _with_verdict(raw, "verdict").filter(col("verdict") != PASSED)


def clean_charges(raw: DataFrame) -> DataFrame:
    """Deduplicate valid rows by hospital, DRG and run, keeping the row that sorts first in column order."""
    return first_per_key(get_valid_charges(raw), PRICE_KEY)


def _has_clean_row(raw: DataFrame, run_date: str) -> bool:
    """Check whether the run has a valid row, stopping the scan at the first one."""
    return not raw.filter(
        (col("_run_date") == run_date) & (charge_verdict() == PASSED)
    ).isEmpty()


def clean_run_dates(raw: DataFrame) -> list[str]:
    """Return the dates of the runs that have at least one clean row, oldest first."""
    runs = list_run_dates(raw)
    return list(
        compress(
            runs,
            run_concurrently(
                raw.sparkSession, *(partial(_has_clean_row, raw, run) for run in runs)
            ),
        )
    )


def get_latest_clean_charges(raw: DataFrame) -> DataFrame:
    """Return the clean rows of the latest run that has any. Older runs are neither cast nor shuffled."""
    for run_date in reversed(list_run_dates(raw)):
        if _has_clean_row(raw, run_date):
            return first_per_key(
                get_valid_charges(raw.filter(col("_run_date") == run_date)), PAIR_KEY
            )
    return clean_charges(raw.limit(0))


class ChargeSplit(NamedTuple):
    """Charges split into clean and rejected rows. Each raw row appears in exactly one of the two."""

    clean: DataFrame
    set_aside: DataFrame


def split_charges(raw: DataFrame) -> ChargeSplit:
    """Split charges into the rows of :func:`clean_charges` and the rejected raw rows, unchanged, with a ``reason``.

    The reason is the failed check, or ``surplus`` for a duplicate of a retained key. Among rows that are identical
    after casting, the first one loaded is retained. Both outputs are derived from a single ranking of the rows.
    """
    staged_values = [
        CHARGES.value(column)
        for column in CHARGES.names
        if column not in RAW_CHARGE_KEY
    ]
    order_by = [*staged_values, "_loaded_at", "_source_file", *CHARGES.numbers]
    clean_df, rejected_df = split_first_per_key(
        _with_verdict(raw, "reason"), RAW_CHARGE_KEY, col("reason") == PASSED, order_by
    )
    return ChargeSplit(
        clean=CHARGES.convert(clean_df),
        set_aside=rejected_df.replace(PASSED, "surplus", "reason"),
    )


def current_prices(latest_charges: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Build the denormalized price list: one clean run joined to each hospital's name, type, ownership and rating.

    A hospital has one row per DRG in a clean run and one staged row, so the join key is not skewed.
    """
    hospital_info = hospitals.select(
        "provider_ccn", "hospital_name", "hospital_type", "ownership", "overall_rating"
    )
    return latest_charges.join(hospital_info, "provider_ccn", "left").select(
        *PAIR_KEY,
        "drg_description",
        coalesce("hospital_name", "provider_name").alias("hospital_name"),
        col("provider_city").alias("city"),
        col("provider_state").alias("state"),
        "ruca_code",
        "hospital_type",
        "ownership",
        "overall_rating",
        rating_tier(col("overall_rating")).alias("rating_tier"),
        *MEASURES,
        "run_date",
    )
