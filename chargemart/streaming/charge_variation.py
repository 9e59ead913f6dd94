"""Per-run charge metrics for the dashboard, updated incrementally as raw rows arrive and ratings change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from chargemart.datasets import HOSPITAL_INFO, INPATIENT
from chargemart.functions.expressions import row_digest
from chargemart.functions.labels import NOT_RATED, rating_tier
from chargemart.functions.money import rounded_mean
from chargemart.operators.joins import join_lookup
from chargemart.sources.lake import Lake
from chargemart.streaming.maintained import IncrementalView, compute_listing_version
from chargemart.warehouse.clean import CHARGE, PAIR_KEY
from chargemart.warehouse.staging import CHARGES, stage_hospitals


class ChargeVariation(IncrementalView):
    """Aggregates deduplicated charges to one row per run, DRG, state and rating tier.

    Hospitals are restaged only when their source files change. If a hospital's tier changes, its groups are
    recomputed for all runs, even if no new charges arrived.
    """

    name = "charge_variation_by_run"
    table = INPATIENT.table
    group = ("run_date", "drg_code", "state")
    keys = (*group, "rating_tier")
    log_schema = (
        "digest binary, provider_ccn string, drg_code string, state string, total_discharges int, "
        "avg_submitted_charge decimal(12,2), run_date date"
    )
    result_schema = (
        "run_date date, drg_code string, state string, rating_tier string, hospital_count bigint, "
        "total_discharges bigint, avg_charge decimal(12,2), min_charge decimal(12,2), max_charge decimal(12,2)"
    )

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        self._tier_versions = Lake(lake.spark, lake.folder("rating_tiers"))

    def _to_log(self, raw: DataFrame) -> DataFrame:
        """Return parseable rows with non-null keys, keeping the report columns and hashing the rest into a digest."""
        staged_df = (
            CHARGES.typed(raw, "file_id")
            .dropna(subset=PAIR_KEY)
            .withColumnRenamed("provider_state", "state")
        )
        log_columns = [
            *PAIR_KEY,
            "state",
            "total_discharges",
            CHARGE,
            "run_date",
            "file_id",
        ]
        return staged_df.select(
            row_digest(*staged_df.drop(*log_columns).columns).alias("digest"),
            *log_columns,
        )

    def _tiers(self, version: int) -> DataFrame:
        return self._tier_versions.read(
            str(version), "provider_ccn string, rating_tier string"
        )

    def _side_version(self, source: Lake) -> int:
        version = compute_listing_version(source.files(HOSPITAL_INFO.table))
        if not self._tier_versions.exists(str(version)):
            rated_hospitals = stage_hospitals(source.raw_hospitals()).filter(
                "overall_rating IS NOT NULL"
            )
            tier = rating_tier(col("overall_rating")).alias("rating_tier")
            self._tier_versions.replace(
                str(version), rated_hospitals.select("provider_ccn", tier)
            )
        return version

    def _affected(
        self, log_df: DataFrame, old_version: int, new_version: int
    ) -> DataFrame:
        all_tiers = self._tiers(old_version).union(self._tiers(new_version))
        changed_providers = (
            all_tiers.groupBy(*all_tiers.columns)
            .count()
            .filter("count = 1")
            .select("provider_ccn")
        )
        return join_lookup(log_df, changed_providers, ["provider_ccn"], "left_semi")

    def _work_out(self, log_df: DataFrame, side_version: int) -> DataFrame:
        enriched_df = join_lookup(
            log_df, self._tiers(side_version), ["provider_ccn"], "left"
        )
        return (
            enriched_df.fillna({"rating_tier": NOT_RATED})
            .distinct()
            .groupBy(*self.keys)
            .agg(
                count_distinct("provider_ccn").alias("hospital_count"),
                F.sum("total_discharges").alias("total_discharges"),
                rounded_mean(CHARGE).alias("avg_charge"),
                F.min(CHARGE).alias("min_charge"),
                F.max(CHARGE).alias("max_charge"),
            )
        )
