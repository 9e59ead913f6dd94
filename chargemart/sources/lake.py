"""A data lake of Parquet tables, each stored as ``NAME.parquet``, on any file system Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chargemart.datasets import HOSPITAL_INFO, INPATIENT, PAGE_TEXT_COLUMNS, SCHEMAS
from chargemart.errors import TableLayoutError
from chargemart.session import get_shared_dir, use_concurrent_writers
from chargemart.sources import paths

# Cap the micro-batch size on a large backlog to limit reprocessing after a restart.
_BYTES_PER_BATCH = 512 * 1024**3

# Parquet's defaults assume small values. With multi-megabyte API pages they would produce row groups that take
# a gigabyte of task memory to decompress.
_PAGE_TEXT_OPTIONS = {
    "parquet.block.size": 16 * 1024**2,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
    **{f"parquet.enable.dictionary#{column}": False for column in PAGE_TEXT_COLUMNS},
}


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def parquet_writer(
    df: DataFrame, partition_by: Sequence[str], overwrite_mode: str = "static"
) -> DataFrameWriter:
    """Return a writer tuned for ``df``. ``overwrite_mode`` overrides the session's partition overwrite mode."""
    options = _PAGE_TEXT_OPTIONS if set(df.columns) & set(PAGE_TEXT_COLUMNS) else {}
    return df.write.partitionBy(*partition_by).options(
        partitionOverwriteMode=overwrite_mode, **options
    )


def file_id() -> Column:
    """Return a hash of each row's source file path, for use on a table scan."""
    return xxhash64("_metadata.file_path").alias("file_id")


def _build_partition_path(columns: Sequence[str], values: Sequence[str]) -> str:
    """Build a Hive-style partition path, escaping values to prevent path traversal outside the table."""
    return "/".join(
        f"{column}={quote(value, safe=' ')}"
        for column, value in zip(columns, values, strict=True)
    )


@dataclass(frozen=True)
class Lake:
    """Named tables under ``root``. Each table supports only one writer at a time."""

    spark: SparkSession
    root: str

    @classmethod
    def for_output(cls, spark: SparkSession, folder: str | None = None) -> Lake:
        """Return a lake rooted at ``folder``, defaulting to a new folder in the cluster's shared directory."""
        return cls(
            spark, folder or f"{get_shared_dir(spark)}/chargemart-{uuid.uuid4().hex}"
        )

    def folder(self, name: str) -> str:
        """Return a path under the lake root for non-table data."""
        return f"{str(self.root).rstrip('/')}/{name}"

    def path(self, table: str) -> str:
        """Return the table's path, which may be a single Parquet file or a folder."""
        return self.folder(f"{table}.parquet")

    def exists(self, table: str) -> bool:
        return paths.exists(self.spark, self.path(table))

    def read(self, table: str, schema: str | StructType | None = None) -> DataFrame:
        """Read a table. Known tables default to their declared schema, which keeps run dates as strings."""
        schema = schema or SCHEMAS.get(table)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(table))

    def read_or_empty(self, table: str, schema: str | None = None) -> DataFrame:
        """Read a table with columns in schema order, or return an empty DataFrame if it does not exist."""
        table_schema = StructType.fromDDL(schema or SCHEMAS[table])
        if not self.exists(table):
            return create_small_df(self.spark, [], table_schema)
        return self.read(table, table_schema).select(*table_schema.names)

    def raw_charges(self) -> DataFrame:
        return self.read(INPATIENT.table)

    def raw_hospitals(self) -> DataFrame:
        return self.read(HOSPITAL_INFO.table)

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a known table as a file stream."""
        rate_limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": _BYTES_PER_BATCH}
        )
        location = self.path(table)
        if paths.is_file(self.spark, location):
            # The file stream source accepts only a folder or a glob pattern.
            location = self.folder("{" + table + "}.parquet")
        return (
            self.spark.readStream.schema(SCHEMAS[table])
            .options(ignoreMissingFiles=True, **rate_limit)
            .parquet(location)
        )

    def files(self, table: str) -> DataFrame:
        """List ``file_id``, ``length`` and ``modificationTime`` for a table's current files without opening them."""
        files_df = self.spark.read.format("binaryFile").load(self.path(table))
        return files_df.select(file_id(), "length", "modificationTime")

    def create(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to a table that must not already exist, and return it read back from storage."""
        parquet_writer(df, ()).parquet(self.path(table))
        return self.read(table, df.schema)

    @contextmanager
    def replacing(self, *tables: str) -> Iterator[Lake]:
        """Yield a staging lake in which to create ``tables``, and swap them in only if the block succeeds.

        Previous versions are moved to the ``_replaced`` folder for the storage retention policy to expire.
        """
        with paths.temporary_folder(self.spark, str(self.root).rstrip("/")) as folder:
            staging_lake = Lake(self.spark, folder)
            yield staging_lake
            archive_lake = Lake(
                self.spark, self.folder(f"_replaced/{uuid.uuid4().hex}")
            )
            for table in tables:
                if self.exists(table):
                    paths.move(self.spark, self.path(table), archive_lake.path(table))
                paths.move(self.spark, staging_lake.path(table), self.path(table))

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return it read back. A failed write leaves the table unchanged."""
        with self.replacing(table) as staging_lake:
            parquet_writer(df, ()).parquet(staging_lake.path(table))
        return self.read(table, df.schema)

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append ``df`` to the table, creating the table if it does not exist."""
        with use_concurrent_writers(df.sparkSession, partition_by):
            parquet_writer(df, partition_by).parquet(self.path(table), mode="append")

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        even_if_empty: Iterable[Sequence[str]] = (),
    ) -> None:
        """Overwrite only the partitions present in ``df``, creating the table if it does not exist.

        Spark stages the new files and swaps them in on job commit, so an interrupted job leaves no partially
        written partition. Dynamic partition overwrite skips partitions that receive no rows; any of those listed
        in ``even_if_empty`` are truncated afterwards.
        """
        location = self.path(table)
        if paths.find_data_file(self.spark, location):
            raise TableLayoutError(
                f"{location} is not partitioned by {', '.join(partition_by)}; write to a new folder"
            )
        partition_folders = (
            f"{location}/{_build_partition_path(partition_by, values)}"
            for values in even_if_empty
        )
        old_files = {
            folder: paths.find_data_file(self.spark, folder)
            for folder in partition_folders
        }
        with use_concurrent_writers(df.sparkSession, partition_by):
            parquet_writer(df, partition_by, "dynamic").parquet(
                location, mode="overwrite"
            )
        for folder, old_file in old_files.items():
            if old_file and paths.exists(self.spark, old_file):
                df.drop(*partition_by).limit(0).write.parquet(folder, mode="overwrite")
