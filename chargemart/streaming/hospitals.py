"""The latest attributes of each facility, updated incrementally as raw rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chargemart.datasets import HOSPITAL_INFO, SCHEMAS
from chargemart.functions.labels import rating_tier
from chargemart.sources.batches import BatchTable
from chargemart.sources.lake import Lake, file_id
from chargemart.streaming.maintained import IncrementalView
from chargemart.streaming.runner import catch_up
from chargemart.warehouse.staging import HOSPITALS, get_latest_hospital_rows


class LatestHospitals(IncrementalView):
    """Maintains one row per facility, deduplicated as in staging, with its rating tier. Quarantines malformed rows."""

    name = "latest_hospitals"
    table = HOSPITAL_INFO.table
    group = keys = ("provider_ccn",)
    log_schema = f"{HOSPITALS.schema}, _source_file string"
    result_schema = f"{HOSPITALS.schema}, rating_tier string"

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        quarantine_schema = (
            f"{SCHEMAS[self.table]}, file_id bigint, unreadable_columns array<string>"
        )
        self._quarantine = BatchTable(
            lake, f"{self.name}_quarantine", quarantine_schema
        )

    def _to_log(self, raw: DataFrame) -> DataFrame:
        return HOSPITALS.typed(raw, "_source_file", "file_id")

    def _work_out(self, log_df: DataFrame, side_version: int) -> DataFrame:
        return get_latest_hospital_rows(log_df).withColumn(
            "rating_tier", rating_tier(col("overall_rating"))
        )

    def catch_up(self, source: Lake, files_per_batch: int | None = None) -> None:
        malformed_df = HOSPITALS.unreadable(
            source.stream(self.table, files_per_batch).select("*", file_id())
        )
        catch_up(malformed_df, self.lake, self._quarantine.name, self._quarantine.write)
        self._quarantine.compact()
        super().catch_up(source, files_per_batch)

    def quarantined(self) -> DataFrame:
        """Return the rows whose rating cannot be parsed, with their raw values and lineage."""
        return self._live(self._quarantine.read(), self._bases.batch_count() - 1)
