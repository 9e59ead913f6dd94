"""Alerts for large changes in a charge from one snapshot to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, pmod, xxhash64

from chargemart.datasets import INPATIENT
from chargemart.functions.money import rounded_ratio
from chargemart.operators.joins import join_lookup
from chargemart.operators.per_key import first_per_key
from chargemart.session import checkpoint
from chargemart.sources.lake import Lake
from chargemart.streaming.maintained import IncrementalView
from chargemart.warehouse.clean import CHARGE, PAIR_KEY, PRICE_KEY, get_valid_charges
from chargemart.warehouse.history import run_order_window
from chargemart.warehouse.staging import CHARGES

_KEY_SLOTS = 2**21


def deduplicate_prices(valid_df: DataFrame) -> DataFrame:
    """Return one charge per hospital, DRG and run, taken from the row of ``valid_df`` that sorts first.

    Names and descriptions are part of the sort order but matter only when duplicates have conflicting charges, so other
    keys are shuffled without them. Conflicting keys are hashed into a fixed number of slots to bound the broadcast
    size. A hash collision only causes another key to be ranked too, which does not change the result.
    """
    min_charge = F.min(CHARGE)
    slot = pmod(xxhash64(*PRICE_KEY), lit(_KEY_SLOTS))
    prices = checkpoint(
        valid_df.groupBy(*PRICE_KEY).agg(
            min_charge.alias(CHARGE), (min_charge < F.max(CHARGE)).alias("disputed")
        )
    )
    conflict_slots = checkpoint(
        prices.filter("disputed").select(slot.alias("slot")).distinct()
    )
    sort_columns = valid_df.columns[: valid_df.columns.index(CHARGE) + 1]
    candidates = join_lookup(
        valid_df.select(*sort_columns, "run_date", slot.alias("slot")),
        conflict_slots,
        ["slot"],
        "left_semi",
    )
    resolved_df = first_per_key(candidates.drop("slot"), PRICE_KEY)
    conflict_free_df = join_lookup(
        prices.withColumn("slot", slot), conflict_slots, ["slot"], "left_anti"
    )
    return conflict_free_df.select(*PRICE_KEY, CHARGE).union(
        resolved_df.select(*PRICE_KEY, CHARGE)
    )


def detect_price_jumps(prices: DataFrame, min_percent: int = 25) -> DataFrame:
    """Return prices that differ by at least ``min_percent`` from the hospital-DRG pair's previous one, however old."""
    pair_window = run_order_window(*PAIR_KEY)
    lagged_df = prices.select(
        *PRICE_KEY,
        lag("run_date").over(pair_window).alias("previous_run_date"),
        lag(CHARGE).over(pair_window).alias("old_charge"),
        col(CHARGE).alias("new_charge"),
    )
    old_charge = col("old_charge")
    change_x100 = (col("new_charge") - old_charge) * 100
    jumps = lagged_df.filter(F.abs(change_x100) >= min_percent * old_charge)
    return jumps.withColumn(
        "change_pct", rounded_ratio(change_x100, old_charge, precision=18)
    )


class PriceAlerts(IncrementalView):
    """Maintains price alerts based on the clean price for each hospital, DRG and run.

    A late-arriving run, or a duplicate that outranks the existing rows for its key, changes a hospital-DRG pair's
    history. Only those pairs are recomputed, and ``feed`` receives only new, updated or withdrawn alerts.
    """

    name = "price_alerts"
    table = INPATIENT.table
    group, keys = PAIR_KEY, PRICE_KEY
    log_schema = CHARGES.schema
    bucket_when_merged = True
    result_schema = (
        "provider_ccn string, drg_code string, run_date date, previous_run_date date, "
        "old_charge decimal(12,2), new_charge decimal(12,2), change_pct decimal(18,2)"
    )

    def __init__(self, lake: Lake, min_percent: int = 25) -> None:
        super().__init__(lake)
        self.min_percent = min_percent

    def _to_log(self, raw: DataFrame) -> DataFrame:
        return get_valid_charges(raw, "file_id")

    def _work_out(self, log_df: DataFrame, side_version: int) -> DataFrame:
        return detect_price_jumps(deduplicate_prices(log_df), self.min_percent)
