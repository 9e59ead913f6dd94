"""Case-mix-adjusted price indexes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    product,
    struct,
)

from chargemart.analytics.outliers import with_normalized_city
from chargemart.functions.money import dollar_total, times_discharges, safe_divide
from chargemart.operators.joins import join_lookup
from chargemart.session import checkpoint
from chargemart.warehouse.clean import CHARGE, PAIR_KEY
from chargemart.warehouse.history import run_order_window, previous_run_value


def _with_national_prices(prices: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the rows with discharges, with ``billed`` and ``paid`` amounts at actual and national mean prices."""
    cases = checkpoint(
        prices.filter("total_discharges > 0").select(
            *PAIR_KEY,
            *extra_cols,
            "total_discharges",
            times_discharges(CHARGE).alias("billed"),
            times_discharges("avg_medicare_payment").alias("paid"),
        )
    )
    discharges = F.sum("total_discharges")
    national_prices = cases.groupBy("drg_code").agg(
        safe_divide(F.sum("billed"), discharges).alias("national_charge"),
        safe_divide(F.sum("paid"), discharges).alias("national_payment"),
    )
    return join_lookup(cases, national_prices, ["drg_code"]).select(
        *cases.columns,
        times_discharges("national_charge").alias("billed_nationally"),
        times_discharges("national_payment").alias("paid_nationally"),
    )


def _hospital_totals(cases: DataFrame, *keys: str) -> DataFrame:
    sum_cols = ("total_discharges", "billed", "billed_nationally")
    return cases.groupBy("provider_ccn", *keys).agg(
        *(F.sum(column).alias(column) for column in sum_cols)
    )


def hospital_price_index(prices: DataFrame) -> DataFrame:
    """Index each hospital's charges and payments in a cleaned run against national prices for the same case mix."""
    return (
        _with_national_prices(prices)
        .groupBy("provider_ccn")
        .agg(
            count("*").alias("drgs"),
            F.sum("total_discharges").alias("total_discharges"),
            dollar_total("billed").alias("billed"),
            safe_divide(F.sum("billed"), F.sum("billed_nationally")).alias(
                "charge_index"
            ),
            safe_divide(F.sum("paid"), F.sum("paid_nationally")).alias(
                "medicare_index"
            ),
        )
    )


def state_and_tier_price_index(prices: DataFrame) -> DataFrame:
    """Index each state's and rating tier's mean charge per discharge against national prices for the same case mix."""
    cases = _with_national_prices(
        prices.withColumnRenamed("rating_tier", "tier"), "state", "tier"
    )
    hospitals = _hospital_totals(cases, "state", "tier")
    discharges = F.sum("total_discharges")
    billed = F.sum("billed")
    expected = F.sum("billed_nationally")
    return (
        hospitals.unpivot(
            hospitals.drop("state", "tier").columns,
            ["state", "tier"],
            "group_kind",
            "group_value",
        )
        .groupBy("group_kind", "group_value")
        .agg(
            count_distinct("provider_ccn").alias("hospitals"),
            discharges.alias("total_discharges"),
            safe_divide(billed, discharges).alias("weighted_charge"),
            safe_divide(expected, discharges).alias("expected_charge"),
            safe_divide(billed, expected).alias("charge_index"),
        )
    )


def city_concentration(prices: DataFrame) -> DataFrame:
    """Compute the market concentration and case-mix-adjusted charge index of each city in a cleaned run.

    ``concentration`` is the Herfindahl index: the sum of the hospitals' squared discharge shares (1 for a monopoly).
    """
    cases = with_normalized_city(
        _with_national_prices(prices, "provider_state", "provider_city")
    )
    discharges = F.sum("total_discharges")
    return (
        _hospital_totals(cases, "state", "city")
        .groupBy("state", "city")
        .agg(
            count("*").alias("hospitals"),
            discharges.alias("total_discharges"),
            (F.sum(col("total_discharges") ** 2) / discharges**2).alias(
                "concentration"
            ),
            safe_divide(F.sum("billed"), F.sum("billed_nationally")).alias(
                "charge_index"
            ),
        )
    )


def state_charge_trend(clean_charges: DataFrame, run_dates: Sequence[str]) -> DataFrame:
    """Compute a chained Laspeyres index (base 100) of each state's charges across ``run_dates``.

    Each link compares only the (hospital, DRG) pairs present in both runs, weighted by the earlier run's discharges.
    """
    prev = col("old")
    new_total, old_total = (
        F.sum(charge * prev["total_discharges"])
        for charge in (col(CHARGE), prev[CHARGE])
    )
    cumulative_growth = product(coalesce("link_ratio", lit(1.0))).over(
        run_order_window("state")
    )
    return (
        clean_charges.withColumn(
            "old",
            previous_run_value(struct(CHARGE, "total_discharges"), PAIR_KEY, run_dates),
        )
        .filter("provider_state IS NOT NULL")
        .groupBy(col("provider_state").alias("state"), "run_date")
        .agg(
            count(prev).alias("matched_pairs"),
            safe_divide(new_total, old_total).alias("link_ratio"),
        )
        .withColumn("chained_index", 100 * cumulative_growth)
    )
