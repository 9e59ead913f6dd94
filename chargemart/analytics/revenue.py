"""Volume and revenue aggregates for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    grouping,
    lit,
    when,
)

from chargemart.functions.labels import area, drg_prefix
from chargemart.functions.money import (
    dollar_total,
    times_discharges,
    safe_divide,
    rounded_ratio,
)
from chargemart.operators.per_key import top_per_key
from chargemart.session import checkpoint
from chargemart.warehouse.clean import CHARGE, PAIR_KEY


def _compute_subtotals(prices: DataFrame, by_drg: bool) -> DataFrame:
    """Compute the cube's grouping sets that include the DRG if ``by_drg`` is true, otherwise those that omit it."""
    pre_aggregated = prices.groupBy(
        "drg_code" if by_drg else "provider_ccn", "state", "rating_tier"
    ).agg(
        count("*").alias("prices"),
        F.sum("total_discharges").alias("discharges"),
        F.sum(CHARGE).alias("charged"),
        F.min(CHARGE).alias("least_charge"),
        F.max(CHARGE).alias("greatest_charge"),
        F.sum("avg_medicare_payment").alias("paid"),
    )
    base_keys = ["drg_code"] if by_drg else []
    grouping_sets = [
        [*base_keys, *keys]
        for keys in ([], ["state"], ["rating_tier"], ["state", "rating_tier"])
    ]
    price_rows = F.sum("prices")
    return pre_aggregated.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        lit(by_drg).alias("by_drg"),
        (grouping("state") == 0).alias("by_state"),
        (grouping("rating_tier") == 0).alias("by_tier"),
        (price_rows if by_drg else count_distinct("provider_ccn")).alias(
            "hospital_count"
        ),
        F.sum("discharges").alias("total_discharges"),
        rounded_ratio(F.sum("charged"), price_rows).alias("avg_charge"),
        F.min("least_charge").alias("min_charge"),
        F.max("greatest_charge").alias("max_charge"),
        rounded_ratio(F.sum("paid"), price_rows).alias("avg_medicare_payment"),
    )


def dashboard_totals(prices: DataFrame) -> DataFrame:
    """Aggregate prices for every combination of DRG, state and tier, including subtotals.

    A plain cube would shuffle eight copies of each row to count distinct hospitals. Since a hospital has one price
    per DRG, a row count is enough within a DRG, and across DRGs the rows can be aggregated per hospital first. Each
    half of the cube is then expanded from pre-aggregated rows instead of individual prices.
    """
    prices = checkpoint(
        prices.select(
            *PAIR_KEY,
            "state",
            "rating_tier",
            "total_discharges",
            CHARGE,
            "avg_medicare_payment",
        )
    )
    cube = _compute_subtotals(prices, by_drg=True).unionByName(
        _compute_subtotals(prices, by_drg=False), allowMissingColumns=True
    )
    flag_cols = ["by_drg", "by_state", "by_tier"]
    return cube.select(*flag_cols, *cube.drop(*flag_cols).columns)


def service_line_revenue(prices: DataFrame) -> DataFrame:
    """Estimate revenue and unpaid charges per service line (DRG description prefix) in a cleaned run."""
    service_lines = checkpoint(
        prices.groupBy(drg_prefix(col("drg_description")).alias("drg_prefix")).agg(
            count_distinct("drg_code").alias("drgs"),
            count_distinct("provider_ccn").alias("hospitals"),
            F.sum("total_discharges").alias("total_discharges"),
            dollar_total(times_discharges("avg_total_payment")).alias(
                "est_total_revenue"
            ),
            dollar_total(
                times_discharges(col(CHARGE) - col("avg_medicare_payment"))
            ).alias("unpaid_charges"),
        )
    )
    total_revenue = service_lines.agg(F.sum("est_total_revenue")).scalar()
    return service_lines.withColumn(
        "revenue_share", safe_divide(col("est_total_revenue"), total_revenue)
    )


def top_revenue_drgs(prices: DataFrame, n: int = 5) -> DataFrame:
    """Return each hospital's top ``n`` DRGs by estimated revenue in a cleaned run, with their share of its total."""
    drg_revenue = checkpoint(
        prices.filter("avg_total_payment > 0").select(
            *PAIR_KEY,
            "drg_description",
            times_discharges("avg_total_payment").alias("est_total_revenue"),
        )
    )
    revenue = col("est_total_revenue")
    top_drgs = top_per_key(
        drg_revenue, ["provider_ccn"], [revenue.desc(), "drg_code"], n, "revenue_rank"
    )
    totals = drg_revenue.groupBy("provider_ccn").agg(
        F.sum(revenue).alias("all_revenue")
    )
    share = safe_divide(revenue, col("all_revenue"))
    return top_drgs.join(totals, "provider_ccn").select(
        "provider_ccn",
        "revenue_rank",
        "drg_code",
        "drg_description",
        revenue,
        share.alias("revenue_share"),
    )


def markup_by_ownership_and_area(prices: DataFrame) -> DataFrame:
    """Compute the ratio of billed charges to Medicare payments by ownership type and urban or rural area."""
    return (
        prices.groupBy("ownership", area(col("ruca_code")).alias("area"))
        .agg(
            count_distinct("provider_ccn").alias("hospitals"),
            F.sum("total_discharges").alias("total_discharges"),
            dollar_total(times_discharges(CHARGE)).alias("billed"),
            dollar_total(times_discharges("avg_medicare_payment")).alias(
                "medicare_paid"
            ),
        )
        .withColumn("markup", safe_divide(col("billed"), col("medicare_paid")))
    )


def billing_bridge(changes: DataFrame) -> DataFrame:
    """Decompose each DRG's run-over-run change in billed dollars, using the change feed between snapshots.

    The change splits exactly into a price effect (at old volumes), a volume effect (at new prices), and the amounts
    billed by hospitals that added or removed the DRG.
    """
    old_charge = col("old_charge")
    new_charge = col("new_charge")
    old_discharges = col("old_discharges")
    new_discharges = col("new_discharges")
    effects = {
        "price_effect": (new_charge - old_charge) * old_discharges,
        "volume_effect": new_charge * (new_discharges - old_discharges),
        "added_effect": when(old_charge.isNull(), new_charge * new_discharges),
        "removed_effect": when(new_charge.isNull(), -old_charge * old_discharges),
    }
    total_change = sum(coalesce(effect, lit(0)) for effect in effects.values())
    return changes.groupBy("run_date", "drg_code").agg(
        *(dollar_total(effect).alias(name) for name, effect in effects.items()),
        dollar_total(total_change).alias("billed_change"),
    )
