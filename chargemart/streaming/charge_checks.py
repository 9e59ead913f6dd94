"""Streaming validation of raw charge rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from chargemart.datasets import INPATIENT, SCHEMAS
from chargemart.operators.joins import join_lookup
from chargemart.operators.per_key import count_per_key
from chargemart.session import run_concurrently
from chargemart.sources.batches import BatchTable
from chargemart.sources.lake import Lake, file_id
from chargemart.streaming.runner import catch_up
from chargemart.warehouse.clean import PASSED, get_invalid_charges, get_valid_charges
from chargemart.warehouse.staging import CHARGES

_LIVE_FILES_TABLE = "checked_charge_files"
_FILE_ID_SCHEMA = "file_id bigint"


class ChargeValidator:
    """Writes valid rows with typed columns, quarantines invalid rows with their verdict, and counts both per run.

    Reloading a run replaces its files, but a file stream sees only additions. Each stored row therefore records its
    source file and is included only while that file is still in the raw table. Rows are not deduplicated.
    """

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self._passed = BatchTable(
            lake, "passed_charges", f"{CHARGES.schema}, {_FILE_ID_SCHEMA}"
        )
        quarantine_schema = (
            f"{SCHEMAS[INPATIENT.table]}, {_FILE_ID_SCHEMA}, verdict string"
        )
        self._quarantine = BatchTable(
            lake, "passed_charges_quarantine", quarantine_schema
        )
        counts_schema = (
            f"{_FILE_ID_SCHEMA}, run_date string, verdict string, row_count bigint"
        )
        self._counts = BatchTable(lake, "charge_verdict_counts", counts_schema)

    def catch_up(self, source: Lake, files_per_batch: int | None = None) -> None:
        """Process new raw charges from ``source`` and retract rows whose source files have been deleted."""
        raw_stream = source.stream(INPATIENT.table, files_per_batch).select(
            "*", file_id()
        )
        catch_up(raw_stream, self.lake, "charge_checks", self._sort_out)
        self.lake.replace(
            _LIVE_FILES_TABLE, source.files(INPATIENT.table).select("file_id")
        )
        for table in (self._passed, self._quarantine, self._counts):
            table.compact()

    def _sort_out(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df, quarantined_df = run_concurrently(
            self.lake.spark,
            lambda: self._passed.write(
                get_valid_charges(batch_df, "file_id"), batch_id
            ),
            lambda: self._quarantine.write(get_invalid_charges(batch_df), batch_id),
        )
        verdicts_df = quarantined_df.select(
            "file_id", col("_run_date").alias("run_date"), "verdict"
        ).union(valid_df.select("file_id", col("run_date").cast("string"), lit(PASSED)))
        self._counts.write(
            count_per_key(verdicts_df, verdicts_df.columns, "row_count"), batch_id
        )

    def _live(self, table: BatchTable) -> DataFrame:
        live_files_df = self.lake.read_or_empty(_LIVE_FILES_TABLE, _FILE_ID_SCHEMA)
        return join_lookup(table.read(), live_files_df, ["file_id"], "left_semi").drop(
            "file_id", "batch_id"
        )

    def passed(self) -> DataFrame:
        """Return the rows that passed validation, with typed columns."""
        return self._live(self._passed)

    def quarantined(self) -> DataFrame:
        """Return the rows that failed validation, with their raw values, lineage columns and ``verdict``."""
        return self._live(self._quarantine)

    def counts(self) -> DataFrame:
        """Return row counts by run date and verdict."""
        return (
            self._live(self._counts)
            .groupBy("run_date", "verdict")
            .agg(F.sum("row_count").alias("row_count"))
        )
