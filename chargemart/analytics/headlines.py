"""The four headline analyses, computed from the star schema.

Means are not weighted by discharges. Rankings sort nulls first and break ties by key, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc_nulls_first,
    equal_null,
    greatest,
    lit,
)

from chargemart.analytics.outliers import (
    PEER_KEY,
    exceeds_peer_mean,
    ratio_to_peer_mean,
)
from chargemart.functions.money import rounded_mean, rounded_ratio
from chargemart.operators.joins import join_lookup
from chargemart.operators.per_key import top_per_key
from chargemart.session import checkpoint
from chargemart.warehouse.clean import CHARGE, PAIR_KEY
from chargemart.warehouse.marts import (
    star_count,
    star_mean,
    star_sum,
    aggregate_by_hospital,
)

_RATIO = "ratio_to_state_avg"
_RATIO_DIGITS = 24


def top_drgs_by_charge_spread(report: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` DRGs with the largest spread between their maximum and minimum charge.

    The national mean is an average of the report's rows, so every state and tier has equal weight.
    """
    return (
        report.groupBy("drg_code", "drg_description")
        .agg(
            F.sum("total_discharges").alias("national_volume"),
            rounded_mean("avg_charge", scale=0).alias("national_avg_charge"),
            (F.max("max_charge") - F.min("min_charge"))
            .cast("decimal(12,0)")
            .alias("max_spread_usd"),
        )
        .orderBy(desc_nulls_first("max_spread_usd"), "drg_code", "drg_description")
        .limit(n)
    )


def cost_by_rating(fact: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Return the mean charge and Medicare payment per rating tier, ordered by mean charge descending."""
    return (
        aggregate_by_hospital(fact, hospitals, [], ["rating_tier"])
        .groupBy("rating_tier")
        .agg(
            count("*").alias("hospitals"),
            star_mean(CHARGE, scale=0).alias("avg_charge"),
            star_mean("avg_medicare_payment", scale=0).alias("avg_medicare_payment"),
            star_mean("medicare_pct_of_charge", precision=18, scale=1).alias(
                "avg_medicare_pct"
            ),
        )
        .orderBy(desc_nulls_first("avg_charge"), "rating_tier")
    )


def costliest_states(report: DataFrame, hospitals: DataFrame, n: int = 15) -> DataFrame:
    """Return the ``n`` states with the highest mean charge, averaged over their report rows.

    Hospital counts come from the dimension table, since the report counts a hospital once for every DRG it bills.
    """
    means = report.groupBy("state").agg(
        rounded_mean("avg_charge", scale=0).alias("avg_charge"),
        rounded_mean("avg_medicare_pct", precision=18, scale=1).alias(
            "avg_medicare_pct"
        ),
    )
    counts = hospitals.groupBy(col("state").alias("home")).agg(
        count_distinct("provider_ccn").alias("hospitals")
    )
    return (
        means.join(counts, equal_null("state", "home"))
        .select("state", "hospitals", "avg_charge", "avg_medicare_pct")
        .orderBy(desc_nulls_first("avg_charge"), "state")
        .limit(n)
    )


def _groups_with_outliers(
    fact: DataFrame, hospitals: DataFrame, factor: int
) -> DataFrame:
    """Return the (DRG, state) groups whose maximum charge is an outlier, with their totals and ``top_ratio``."""
    max_charge = col("dearest")
    return (
        aggregate_by_hospital(
            fact.filter("drg_code IS NOT NULL"), hospitals, ["drg_code"], ["state"]
        )
        .groupBy(*PEER_KEY)
        .agg(
            star_sum(CHARGE).alias("peer_total"),
            star_count(CHARGE).alias("peer_rows"),
            F.max("greatest_charge").alias("dearest"),
        )
        .filter(exceeds_peer_mean(max_charge, factor))
        .withColumn("top_ratio", ratio_to_peer_mean(max_charge, _RATIO_DIGITS))
    )


def _top_outlier_candidates(
    fact: DataFrame, groups: DataFrame, factor: int, n: int
) -> DataFrame:
    """Return the charges that would rank in the top ``n`` outliers if their hospital were in the given ``state``.

    Every group has a row at its ``top_ratio``, so the ``n``-th highest of those is a lower bound for the result,
    and groups that cannot meet it are pruned. A zero mean gives a null ratio, which sorts first. With a negative
    mean, the ratio increases as the charge decreases, up to ``factor``.
    """
    top_groups = groups.orderBy(desc_nulls_first("top_ratio")).take(n)

    def meets_lower_bound(ratio: Column) -> Column:
        if not top_groups or len(top_groups) < n:
            return lit(True)
        return (col("peer_total") == 0) | (ratio >= lit(top_groups[-1].top_ratio))

    candidate_groups = groups.filter(
        meets_lower_bound(greatest("top_ratio", lit(factor)))
    )
    charge = col(CHARGE)
    candidates = (
        join_lookup(fact.select(*PAIR_KEY, CHARGE), candidate_groups, ["drg_code"])
        .withColumn(_RATIO, ratio_to_peer_mean(charge, _RATIO_DIGITS))
        .filter(exceeds_peer_mean(charge, factor) & meets_lower_bound(col(_RATIO)))
    )
    return top_per_key(
        candidates,
        ["provider_ccn", "state"],
        [desc_nulls_first(_RATIO), "drg_code", CHARGE],
        n,
    )


def charge_outliers(
    fact: DataFrame, hospitals: DataFrame, drgs: DataFrame, factor: int = 3, n: int = 20
) -> DataFrame:
    """Return the top ``n`` charges above ``factor`` times their DRG and state mean, which includes the charge itself.

    As in any star join, duplicate dimension keys fan out: a charge is counted and listed once per matching row.
    For the means, those rows act only as a weight, and they are joined only to the top candidates. Rows that differ
    in a single attribute sort by that attribute, so only the first ``n`` per key can appear in the result.
    """
    hospital_cols = ["hospital_name", "city", "state", "overall_rating"]
    sort_cols = [desc_nulls_first(_RATIO), *PAIR_KEY, *hospital_cols]
    hospitals_with_state = hospitals.filter("state IS NOT NULL").select(
        "provider_ccn", *hospital_cols
    )
    groups = checkpoint(_groups_with_outliers(fact, hospitals_with_state, factor))
    hospital_details = top_per_key(
        hospitals_with_state, ["provider_ccn", "state"], hospital_cols, n, "name_no"
    )
    candidates = _top_outlier_candidates(fact, groups, factor, n).join(
        hospital_details, ["provider_ccn", "state"]
    )
    state_avg = rounded_ratio(col("peer_total"), col("peer_rows"), scale=0)
    return (
        drgs.join(
            broadcast(candidates.orderBy(*sort_cols, CHARGE).limit(n)), "drg_code"
        )
        .orderBy(*sort_cols, "drg_description", CHARGE)
        .limit(n)
        .select(
            *hospital_cols,
            "drg_code",
            "drg_description",
            CHARGE,
            state_avg.alias("state_avg"),
            _RATIO,
        )
    )
