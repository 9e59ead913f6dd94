"""Intermediate tables in the shared directory, for results too large or too wide for row-based checkpointing."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chargemart.session import overriding, get_shared_dir, use_concurrent_writers
from chargemart.sources.paths import temporary_folder

# Upstream shuffle files are not needed once a table is written, and would otherwise remain until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(rows: DataFrame, *partition_by: str, folder: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a new Parquet table, which survives executor loss and supports column pruning."""
    spark = rows.sparkSession
    path = f"{folder or get_shared_dir(spark)}/table-{uuid.uuid4().hex}"
    with overriding(spark, _SHUFFLE_CLEANUP_SETTINGS), use_concurrent_writers(
        spark, partition_by
    ):
        rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a variant of :func:`stored` whose tables are deleted on exit."""
    with temporary_folder(spark, get_shared_dir(spark)) as folder:
        yield partial(stored, folder=folder)
