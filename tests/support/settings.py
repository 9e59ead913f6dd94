"""Spark config overrides that force specific execution paths on small test tables."""

from __future__ import annotations

from chargemart.operators.joins import BROADCAST_BYTES, HOT_KEY_ROWS

# Exercise the large-data code paths on small tables: disable broadcast joins and lower the hot-key threshold.
LARGE_DATA_SETTINGS = {
    BROADCAST_BYTES: "-1",
    HOT_KEY_ROWS: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
# Spark's default, under which each task sorts all its rows before a partitioned write.
SINGLE_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "0"}
