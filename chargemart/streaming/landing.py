"""Track runs as they land in the raw zone, and load them when their manifests arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, bool_and, col, count, count_if, xxhash64

from chargemart.datasets import LANDED_FILES, RUN_KEY, SCAN_KEY, Run
from chargemart.ingest.audit import FILE_FACTS_SCHEMA, file_facts, folder_statuses
from chargemart.ingest.load import (
    LOAD_LOG,
    LOAD_LOG_SCHEMA,
    check_runs,
    store_runs,
    unload_runs,
)
from chargemart.operators.per_key import latest_per_key
from chargemart.operators.runs import filter_by_runs, list_runs
from chargemart.quality.loads import compute_run_sizes, read_lineage
from chargemart.sources.batches import BatchTable
from chargemart.sources.lake import Lake, create_small_df
from chargemart.streaming.runner import catch_up

PROGRESS_TABLE = "landing_progress"
_PROGRESS_SCHEMA = (
    "dataset string, run_date string, folders bigint, ok_folders bigint, page_count bigint, record_count bigint, "
    "ready boolean, last_modified_at timestamp"
)
_RUN_SCHEMA = "dataset string, run_date string"
_STORED_RUNS = "run_loader_stored"
_JUDGED_RUNS = "run_loader_judged"
_AUDITED_RUN_SCHEMA = f"{_RUN_SCHEMA}, version bigint"


class LandingProgress:
    """Parses each file in ``zone`` once, on arrival, and audits each micro-batch's runs from the stored file metadata.

    A stream does not report pages deleted by a re-run, so only metadata for files still listed in the zone is used.
    """

    def __init__(self, zone: Lake, lake: Lake) -> None:
        self.zone = zone
        self.lake = lake
        self._facts = BatchTable(
            lake, "landed_file_facts", FILE_FACTS_SCHEMA, partition_by=RUN_KEY
        )

    def catch_up(self, files: DataFrame) -> None:
        """Process the files that have landed since the last checkpoint."""
        catch_up(file_facts(files), self.lake, PROGRESS_TABLE, self._update)
        self._facts.compact()

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        runs = list_runs(self._facts.write(batch_df, batch_id))
        file_key = [*SCAN_KEY, "file_name"]
        latest_files = latest_per_key(
            filter_by_runs(self._facts.read(), runs), file_key, "modified_at"
        )
        existing_files = latest_files.join(
            filter_by_runs(self.zone.read(LANDED_FILES), runs), file_key, "left_semi"
        )
        is_ok = col("status") == "ok"
        progress = (
            folder_statuses(existing_files, F.max("modified_at").alias("modified_at"))
            .groupBy(*RUN_KEY)
            .agg(
                count("*").alias("folders"),
                count_if(is_ok).alias("ok_folders"),
                F.sum("page_count").alias("page_count"),
                F.sum("record_count").alias("record_count"),
                bool_and(is_ok).alias("ready"),
                F.max("modified_at").alias("last_modified_at"),
            )
        )
        self.lake.replace_partitions(PROGRESS_TABLE, progress, RUN_KEY)

    def progress(self) -> DataFrame:
        """Return each run's folder, page and record counts, and whether it is ``ready`` to load."""
        return self.lake.read_or_empty(PROGRESS_TABLE, _PROGRESS_SCHEMA)


class RunLoader:
    """Loads each run that has a manifest from the raw zone of ``zone`` into the raw tables of ``lake``.

    The stream reads manifests rather than pages: a manifest is written after its pages, and a re-run adds a new
    manifest but only overwrites pages. A run is always loaded in full, so replaying a micro-batch is idempotent.

    A run is revalidated only when its landed files change. If it then fails validation, the rows that this job
    loaded for it are deleted. Runs loaded by other means are never unloaded.
    """

    def __init__(self, zone: Lake, lake: Lake, all_fields: bool = False) -> None:
        self.zone = zone
        self.lake = lake
        self.all_fields = all_fields
        self._announced = BatchTable(
            lake, "run_loader_announced", _RUN_SCHEMA, keys=RUN_KEY
        )

    def catch_up(self, manifests: DataFrame) -> None:
        """Load the runs referenced by a stream of manifests. Rejected runs are logged and skipped."""
        catch_up(manifests.select(*RUN_KEY), self.lake, "run_loader", self._announce)
        self._settle()
        self._announced.compact()

    def _announce(self, batch_df: DataFrame, batch_id: int) -> None:
        self._announced.write(batch_df.distinct(), batch_id)
        self._settle()

    def _versions(self, runs: list[Run]) -> dict[Run, int]:
        """Return a fingerprint of each run's landed files, computed from metadata without reading their contents."""
        versions = dict.fromkeys(runs, 0)
        if self.zone.exists(LANDED_FILES):
            metadata_columns = (
                "_metadata.file_path",
                "_metadata.file_size",
                "_metadata.file_modification_time",
            )
            files = self.zone.read(LANDED_FILES).select(
                *RUN_KEY, xxhash64("source_id", "file_name", *metadata_columns)
            )
            run_hashes = (
                filter_by_runs(files.toDF(*RUN_KEY, "file"), runs)
                .groupBy(*RUN_KEY)
                .agg(bit_xor("file"))
            )
            versions |= {Run(*run): version for *run, version in run_hashes.collect()}
        return versions

    def _settle(self) -> None:
        spark = self.lake.spark
        versions = self._versions(list_runs(self._announced.read()))
        audited_runs = {
            tuple(row)
            for row in self.lake.read_or_empty(
                _JUDGED_RUNS, _AUDITED_RUN_SCHEMA
            ).collect()
        }
        changed_runs = [
            run
            for run, version in versions.items()
            if (*run, version) not in audited_runs
        ]
        if not changed_runs:
            return
        files = self.zone.read_or_empty(LANDED_FILES)
        check_results = check_runs(files, changed_runs, self.all_fields)
        accepted_runs = {
            run
            for run, result in zip(changed_runs, check_results, strict=True)
            if result.accepted
        }
        owned_runs = set(list_runs(self.lake.read_or_empty(_STORED_RUNS, _RUN_SCHEMA)))
        # Record ownership before writing the rows, so that a crash cannot leave rows that this job does not track.
        self.lake.append(
            _STORED_RUNS,
            create_small_df(spark, sorted(accepted_runs - owned_runs), _RUN_SCHEMA),
        )
        unload_runs(self.lake, owned_runs.intersection(changed_runs) - accepted_runs)
        store_runs(files, self.lake, check_results, self.all_fields)
        audited_runs = [(*run, version) for run, version in versions.items()]
        self.lake.replace(
            _JUDGED_RUNS, create_small_df(spark, audited_runs, _AUDITED_RUN_SCHEMA)
        )

    def outcomes(self) -> DataFrame:
        """Return the latest load outcome of each run, with its current row and provider counts."""
        latest_loads = latest_per_key(
            self.lake.read_or_empty(LOAD_LOG, LOAD_LOG_SCHEMA), RUN_KEY, "loaded_at"
        )
        run_sizes = compute_run_sizes(read_lineage(self.lake))
        return (
            latest_loads.select(*RUN_KEY, "outcome")
            .join(run_sizes, list(RUN_KEY), "left")
            .fillna(0)
        )
