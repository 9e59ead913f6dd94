"""JDBC access to raw tables and marts in a relational database."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Mapping
from contextlib import (
    AbstractContextManager,
    closing,
    contextmanager,
    nullcontext,
    suppress,
)
from dataclasses import dataclass, field, replace
from pathlib import Path
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from chargemart.datasets import Dataset
from chargemart.errors import (
    TableLayoutError,
    RowCountMismatchError,
    MissingSettingError,
)
from chargemart.operators.runs import count_rows_per_run
from chargemart.session import is_local
from chargemart.sources.paths import to_uri

log = logging.getLogger(__name__)

JDBC_SETTINGS = "spark.chargemart.jdbc"
BATCH_ROWS = 10_000
DEFAULT_CONNECTIONS = 8
_MAX_WRITE_ATTEMPTS = 3
_LABEL_TYPE = "VARCHAR(10)"
_RUN_DATE_PREDICATE = '"_run_date" = ?'
# Column names come from the publisher, so only safe identifiers within PostgreSQL's length limit are allowed in SQL.
_SAFE_COLUMN_PATTERN = re.compile("[a-z0-9][a-z0-9_ -]{0,62}")

# Derby's defaults are tuned for small transactions and would block on disk I/O every 32 KB during a bulk load.
_DERBY_SETTINGS = {
    "derby.storage.logBufferSize": 2 * 1024**2,
    "derby.storage.logSwitchInterval": 16 * 1024**2,
    "derby.storage.checkpointInterval": 128 * 1024**2,
}


@dataclass(frozen=True)
class Database:
    """A database ``schema`` (the user's default if unset), accessed over ``connections`` parallel connections.

    Each table has an extra indexed ``_slice`` column that splits it into even partitions for parallel reads.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS
    schema: str | None = None

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _qualified(self, table: str) -> str:
        return f"{self.schema}.{table}" if self.schema else table

    def connect(self) -> AbstractContextManager[JavaObject]:
        """Open a JDBC connection for statements that Spark's reader and writer cannot execute."""
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return closing(
            self.spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        )

    def _execute(self, *statements: str) -> None:
        """Execute ``statements`` in a single transaction."""
        with self.connect() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    jdbc_statement.execute(sql)
                connection.commit()
            finally:
                connection.rollback()

    def has_table(self, table: str) -> bool:
        """Return whether the table exists and is readable."""
        try:
            self._execute(f"SELECT 1 FROM {self._qualified(table)} WHERE 1 = 0")
        except Py4JJavaError:
            return False
        return True

    def in_schema(self, schema: str) -> Database:
        """Return a copy of this instance that uses ``schema``, creating the schema if it does not exist."""
        if not re.fullmatch("[A-Za-z][A-Za-z0-9_]*", schema):
            raise ValueError(f"{schema!r} is not a plain schema name")
        with self.connect() as connection, closing(
            connection.getMetaData().getSchemas()
        ) as result_set:
            existing_schemas = {
                result_set.getString(1).lower() for _ in iter(result_set.next, False)
            }
        if schema.lower() not in existing_schemas:
            self._execute(f"CREATE SCHEMA {schema}")
        return replace(self, schema=schema)

    def _index(self, table: str, column: str) -> str:
        return (
            f'CREATE INDEX {table}_by{column} ON {self._qualified(table)} ("{column}")'
        )

    def _insert(self, table: str, df: DataFrame, mode: str) -> None:
        """Batch-insert ``df``, split evenly across connections with one transaction each."""
        partitioned_df = df.repartition(self.connections).withColumn(
            "_slice", spark_partition_id().cast("string")
        )
        writer = partitioned_df.write.options(
            batchsize=BATCH_ROWS, createTableColumnTypes=f"_slice {_LABEL_TYPE}"
        )
        writer.jdbc(self.url, self._qualified(table), mode, dict(self.properties))

    @contextmanager
    def _prepared(self, sql: str, *params: str) -> Iterator[JavaObject]:
        with self.connect() as connection, closing(
            connection.prepareStatement(sql)
        ) as statement:
            for index, value in enumerate(params, start=1):
                statement.setString(index, value)
            yield statement

    def _count(self, table: str, condition: str = "1 = 1", *params: str) -> int:
        with self._prepared(
            f"SELECT COUNT(*) FROM {self._qualified(table)} WHERE {condition}", *params
        ) as statement:
            result_set = statement.executeQuery()
            result_set.next()
            return result_set.getLong(1)

    def read_table(self, table: str) -> DataFrame:
        """Read a table with one task per slice. The first task also reads null and out-of-range ``_slice`` values."""
        slice_ids = [f"'{index}'" for index in range(1, self.connections)]
        catch_all = (
            f'"_slice" IS NULL OR "_slice" NOT IN ({", ".join(slice_ids)})'
            if slice_ids
            else "1 = 1"
        )
        predicates = [catch_all, *(f'"_slice" = {slice_id}' for slice_id in slice_ids)]
        # Disable predicate pushdown on Derby, which cannot compare CLOB values.
        properties = {
            **self.properties,
            "pushDownPredicate": str(not self._is_derby),
            "fetchsize": str(BATCH_ROWS),
        }
        df = self.spark.read.jdbc(
            self.url,
            self._qualified(table),
            predicates=predicates,
            properties=properties,
        )
        return df.drop("_slice")

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Atomically replace a set of typed ``tables``.

        Each is written to a staging table and its row count is verified, as in :meth:`replace_runs`. All staging
        tables are then swapped in within a single transaction.
        """
        swap_statements = []
        for table, df in tables.items():
            staging_table = f"{table}_draft"
            expected_count = df.count()
            for _ in range(_MAX_WRITE_ATTEMPTS):
                self._insert(staging_table, df, "overwrite")
                if (actual_count := self._count(staging_table)) == expected_count:
                    break
            else:
                raise RowCountMismatchError(
                    f"{expected_count} rows were written to {staging_table}, but it holds {actual_count}"
                )
            rename_sql = (
                "RENAME TABLE {} TO {}"
                if self._is_derby
                else "ALTER TABLE {} RENAME TO {}"
            )
            swap_statements += (
                [f"DROP TABLE {self._qualified(table)}"]
                if self.has_table(table)
                else []
            )
            swap_statements += [
                rename_sql.format(self._qualified(staging_table), table),
                self._index(table, "_slice"),
            ]
        self._execute(*swap_statements)

    def create_table(self, dataset: Dataset) -> None:
        """Create the dataset's all-text table, indexed by run date and slice, or add missing columns if it exists."""
        if invalid_columns := [
            name for name in dataset.columns if not _SAFE_COLUMN_PATTERN.fullmatch(name)
        ]:
            raise TableLayoutError(
                f"the fields {invalid_columns} of {dataset.name} cannot be columns of a database table"
            )
        table = self._qualified(dataset.table)
        indexed_columns = dict.fromkeys(["_run_date", "_slice"], _LABEL_TYPE)
        column_types = (
            dict.fromkeys(dataset.raw_columns, "CLOB" if self._is_derby else "TEXT")
            | indexed_columns
        )
        column_defs = {
            name: f'"{name}" {column_type}'
            for name, column_type in column_types.items()
        }
        if self.has_table(dataset.table):
            existing_columns = self.read(dataset).columns
            missing_defs = (
                column_defs[name]
                for name in dataset.raw_columns
                if name not in existing_columns
            )
            self._execute(
                *(
                    f"ALTER TABLE {table} ADD COLUMN {column_def}"
                    for column_def in missing_defs
                )
            )
        else:
            index_statements = (
                self._index(dataset.table, column) for column in indexed_columns
            )
            self._execute(
                f"CREATE TABLE {table} ({', '.join(column_defs.values())})",
                *index_statements,
            )

    def _delete_run(self, dataset: Dataset, run_date: str) -> None:
        with self._prepared(
            f"DELETE FROM {self._qualified(dataset.table)} WHERE {_RUN_DATE_PREDICATE}",
            run_date,
        ) as statement:
            statement.executeUpdate()

    def run_count(self, dataset: Dataset, run_date: str) -> int:
        """Return the row count for one run, computed in the database."""
        return self._count(dataset.table, _RUN_DATE_PREDICATE, run_date)

    def append(self, dataset: Dataset, raw_df: DataFrame) -> None:
        """Append rows to the dataset's raw table."""
        self._insert(dataset.table, raw_df.select(*dataset.raw_columns), "append")

    def read(self, dataset: Dataset) -> DataFrame:
        """Read the dataset's raw table."""
        return self.read_table(dataset.table)

    def replace_runs(
        self,
        dataset: Dataset,
        raw_df: DataFrame,
        row_counts: Mapping[str, int] | None = None,
    ) -> Mapping[str, int]:
        """Overwrite the runs in ``raw_df`` in a single job and return the row count per run.

        ``row_counts`` maps each run to replace to its expected row count, and defaults to the counts in ``raw_df``.
        Other runs are left unchanged. Losing an executor just after it commits inserts duplicate rows, so counts are
        verified after the write and mismatched runs are retried. A persistent mismatch raises an error.
        """
        self.create_table(dataset)
        expected_counts = (
            count_rows_per_run(raw_df) if row_counts is None else row_counts
        )
        pending_runs = sorted(expected_counts)
        for _ in range(_MAX_WRITE_ATTEMPTS):
            log.info("writing runs %s to %s", ", ".join(pending_runs), dataset.table)
            for run_date in pending_runs:
                self._delete_run(dataset, run_date)
            self.append(dataset, raw_df.filter(col("_run_date").isin(pending_runs)))
            actual_counts = {
                run_date: self.run_count(dataset, run_date) for run_date in pending_runs
            }
            pending_runs = [
                run_date
                for run_date in pending_runs
                if actual_counts[run_date] != expected_counts[run_date]
            ]
            if not pending_runs:
                return expected_counts
        raise RowCountMismatchError.of(
            dataset.table,
            pending_runs[0],
            expected_counts[pending_runs[0]],
            actual_counts[pending_runs[0]],
        )


@contextmanager
def _embedded_database(spark: SparkSession, folder: str) -> Iterator[Database]:
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, value in {
        **_DERBY_SETTINGS,
        "derby.stream.error.file": f"{folder}/derby.log",
    }.items():
        spark._jvm.java.lang.System.getProperties().putIfAbsent(name, str(value))
    database = Database(
        spark, f"jdbc:derby:{folder}/raw", {"create": "true"}, connections=2
    )
    try:
        with database.connect():
            yield database
    finally:
        # Derby reports a successful shutdown as an exception.
        with suppress(Py4JJavaError):
            Database(spark, database.url, {"shutdown": "true"}).connect()


def open_database(
    spark: SparkSession, embedded_folder: str
) -> AbstractContextManager[Database]:
    """Open the database at ``spark.chargemart.jdbc.url``, with optional ``user``, ``password`` and ``connections``.

    If no URL is set, a local session falls back to an embedded Derby database in ``embedded_folder``. Derby runs
    in-process and opens no port, so it is visible only to this process and cannot be used on a cluster.
    """
    if url := spark.conf.get(f"{JDBC_SETTINGS}.url", None):
        credentials = {
            name: spark.conf.get(f"{JDBC_SETTINGS}.{name}", None)
            for name in ("user", "password")
        }
        connections = int(
            spark.conf.get(f"{JDBC_SETTINGS}.connections", str(DEFAULT_CONNECTIONS))
        )
        return nullcontext(
            Database(
                spark,
                url,
                {name: value for name, value in credentials.items() if value},
                connections,
            )
        )
    location = urlsplit(to_uri(spark, embedded_folder))
    if not is_local(spark) or location.scheme != "file":
        raise MissingSettingError(
            f"set {JDBC_SETTINGS}.url to a database that all executors can reach"
        )
    return _embedded_database(spark, unquote(location.path))
