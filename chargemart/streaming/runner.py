"""Run a streaming query until it has processed all available data."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame

from chargemart.session import overriding
from chargemart.sources.lake import Lake

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}
# A query copies the session config when it starts, so only one query may start at a time.
_start_lock = Lock()


def catch_up(
    stream_df: DataFrame,
    lake: Lake,
    job_name: str,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Pass all data that has arrived since the last call to ``process_batch`` in micro-batches, then return.

    The checkpoint is stored in ``lake`` under ``job_name``. State is kept in RocksDB unless the session configures
    another state store. An interrupted micro-batch is replayed with the same id and rows, so ``process_batch`` must be
    idempotent: it must overwrite its output for that id rather than append to it.
    """
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", lake.folder(f"checkpoints/{job_name}"))
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    spark = stream_df.sparkSession
    with _start_lock, overriding(
        spark,
        {
            name: spark.conf.get(name, value)
            for name, value in _ROCKSDB_SETTINGS.items()
        },
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
