"""The star schema: hospital and DRG dimensions, the charge fact table and the variation report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping, try_divide

from chargemart.functions.labels import drg_prefix, rating_tier, surrogate_key
from chargemart.functions.money import times_discharges, rounded_ratio
from chargemart.operators.joins import join_lookup
from chargemart.session import checkpoint_concurrently
from chargemart.warehouse.clean import CHARGE, MEASURES, PAIR_KEY, PRICE_KEY

DIM_HOSPITAL = "dim_hospital"
DIM_DRG = "dim_drg"
FACT = "fact_procedure_charges"
REPORT = "charge_variation_report"
MARTS = (DIM_HOSPITAL, DIM_DRG, FACT, REPORT)

_LOCATION_COLUMNS = ("city", "state", "zip", "ruca_code", "ruca_description")
_QUALITY_COLUMNS = (
    "hospital_type",
    "ownership",
    "emergency_services",
    "overall_rating",
    "county",
    "phone",
)
_PROVIDER_COLUMNS = ("provider_ccn", "provider_name", *_LOCATION_COLUMNS)
_HOSPITAL_INFO_COLUMNS = ("provider_ccn", "hospital_name", *_QUALITY_COLUMNS)
_DRG_COLUMNS = ("drg_code", "drg_description")
_AVERAGED_MEASURES = (CHARGE, "avg_medicare_payment", "medicare_pct_of_charge")


def _rename_location_columns(charges: DataFrame) -> DataFrame:
    return charges.withColumnsRenamed(
        {"provider_city": "city", "provider_state": "state", "provider_zip": "zip"}
    )


def _join_quality_columns(providers: DataFrame, hospital_info: DataFrame) -> DataFrame:
    return join_lookup(providers, hospital_info, ["provider_ccn"], "left").select(
        "provider_ccn",
        coalesce("hospital_name", "provider_name").alias("hospital_name"),
        *_LOCATION_COLUMNS,
        *_QUALITY_COLUMNS,
        rating_tier(col("overall_rating")).alias("rating_tier"),
    )


def _with_drg_prefix(drgs: DataFrame) -> DataFrame:
    return drgs.select(
        *_DRG_COLUMNS, drg_prefix(col("drg_description")).alias("drg_prefix")
    )


def dim_hospital(charges: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Build the hospital dimension: the providers that have charges, with their quality data and rating tier.

    There is one row per distinct set of provider attributes in the charges, so a relocated or renamed provider has
    several. The location always comes from the charges; the name does only if it is missing from the quality data.
    """
    return _join_quality_columns(
        *checkpoint_concurrently(
            _rename_location_columns(charges).select(*_PROVIDER_COLUMNS).distinct(),
            hospitals.select(*_HOSPITAL_INFO_COLUMNS),
        )
    )


def dim_drg(charges: DataFrame) -> DataFrame:
    """Build the DRG dimension: each distinct code and description, with the description's service line prefix."""
    return _with_drg_prefix(charges.select(*_DRG_COLUMNS).distinct())


def dimensions(charges: DataFrame, hospitals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build :func:`dim_hospital` and :func:`dim_drg` from a single aggregation of the charges."""
    grouped = _rename_location_columns(charges).groupingSets(
        [_PROVIDER_COLUMNS, _DRG_COLUMNS], *_PROVIDER_COLUMNS, *_DRG_COLUMNS
    )
    dimension_rows, hospital_info = checkpoint_concurrently(
        grouped.agg((grouping("drg_code") == 0).alias("is_drg")),
        hospitals.select(*_HOSPITAL_INFO_COLUMNS),
    )
    return _join_quality_columns(
        dimension_rows.filter("NOT is_drg"), hospital_info
    ), _with_drg_prefix(dimension_rows.filter("is_drg"))


def _charge_id() -> Column:
    return surrogate_key(*map(col, PAIR_KEY)).alias("charge_id")


def fact_charges(charges: DataFrame, *extra_columns: str) -> DataFrame:
    """Return charges with a surrogate key, estimated revenue, payment gap and percentage paid, then ``extra_columns``.

    ``charge_id`` is derived from the hospital and DRG but not the run, so it is unique only within one snapshot.
    """
    charge = col(CHARGE)
    medicare_payment = col("avg_medicare_payment")
    return charges.select(
        _charge_id(),
        *PRICE_KEY,
        *MEASURES,
        times_discharges("avg_total_payment").alias("est_total_revenue"),
        (charge - medicare_payment).alias("charge_to_payment_gap"),
        # The quotient has 15 decimal places, enough to round the ratio of two 12-digit amounts exactly to two places.
        try_divide(medicare_payment * 100, charge)
        .cast("decimal(18,2)")
        .alias("medicare_pct_of_charge"),
        *extra_columns,
    )


def aggregate_fact(fact: DataFrame, fact_columns: Sequence[str]) -> DataFrame:
    """Aggregate the fact table by provider and ``fact_columns``, with each group's row count in ``fact_rows``."""
    measures = [
        measure
        for measure in ("total_discharges", *_AVERAGED_MEASURES)
        if measure in fact.columns
    ]
    return fact.groupBy("provider_ccn", *fact_columns).agg(
        count("*").alias("fact_rows"),
        F.min(CHARGE).alias("least_charge"),
        F.max(CHARGE).alias("greatest_charge"),
        *(F.sum(measure).alias(f"sum_{measure}") for measure in measures),
        *(
            count(measure).alias(f"count_{measure}")
            for measure in measures
            if measure in _AVERAGED_MEASURES
        ),
    )


def count_charge_ids(totals: DataFrame) -> DataFrame:
    """Return each pair's ``charge_id`` and ``occurrences`` from :func:`aggregate_fact` by DRG. Ids may collide."""
    return totals.select(_charge_id(), col("fact_rows").alias("occurrences"))


def aggregate_by_hospital(
    fact: DataFrame,
    hospitals: DataFrame,
    fact_columns: Sequence[str],
    hospital_columns: Sequence[str],
) -> DataFrame:
    """Return a pre-aggregated star join of the fact table and the hospital dimension.

    A fact row counts once per dimension row of its provider. For one skewed provider, that join fan-out can exceed
    the size of the whole table, so both sides are aggregated first and the dimension row count is carried as the
    weight ``copies``. Use the ``star_`` aggregates on the result, for the measures present in ``fact``.
    A caller that already has the output of :func:`aggregate_fact` may pass it as ``fact``.
    """
    totals = fact if "fact_rows" in fact.columns else aggregate_fact(fact, fact_columns)
    weights = hospitals.groupBy("provider_ccn", *hospital_columns).agg(
        count("*").alias("copies")
    )
    return totals.join(weights, "provider_ccn")


def star_sum(measure: str) -> Column:
    """Sum a fact measure over all joined rows represented by :func:`aggregate_by_hospital`."""
    return F.sum(col(f"sum_{measure}") * col("copies"))


def star_count(measure: str) -> Column:
    """Count a fact measure's non-null values over all joined rows represented by :func:`aggregate_by_hospital`."""
    return F.sum(col(f"count_{measure}") * col("copies"))


def star_mean(measure: str, precision: int = 12, scale: int = 2) -> Column:
    """Average a fact measure over all joined rows represented by :func:`aggregate_by_hospital`, rounding once."""
    return rounded_ratio(star_sum(measure), star_count(measure), precision, scale)


def charge_variation(
    fact: DataFrame, hospitals: DataFrame, drgs: DataFrame
) -> DataFrame:
    """Compute charge statistics for each DRG by state and rating tier. Means are not weighted by discharges.

    Descriptions are joined after aggregation, so a DRG that has several fans out report rows rather than fact rows.
    ``fact`` is either the fact table or the output of :func:`aggregate_fact` by DRG.
    """
    min_charge = F.min("least_charge")
    max_charge = F.max("greatest_charge")
    charge_stats = (
        aggregate_by_hospital(fact, hospitals, ["drg_code"], ["state", "rating_tier"])
        .groupBy("drg_code", "state", "rating_tier")
        .agg(
            count("*").alias("hospital_count"),
            star_sum("total_discharges").alias("total_discharges"),
            star_mean(CHARGE).alias("avg_charge"),
            min_charge.alias("min_charge"),
            max_charge.alias("max_charge"),
            (max_charge - min_charge).alias("charge_range"),
            star_mean("avg_medicare_payment").alias("avg_medicare_payment"),
            star_mean("medicare_pct_of_charge", precision=18).alias("avg_medicare_pct"),
        )
    )
    return drgs.select("drg_code", "drg_description").join(charge_stats, "drg_code")
