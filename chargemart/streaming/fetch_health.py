"""Windowed ingestion metrics for rate limits, server errors and retries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, octet_length, window

from chargemart.functions.expressions import sum_or_zero
from chargemart.sources.batches import BatchTable
from chargemart.sources.lake import Lake
from chargemart.sources.web import is_retryable, succeeded
from chargemart.streaming.runner import catch_up

_SCHEMA = (
    "dataset string, window_start timestamp, responses bigint, succeeded bigint, retryable bigint, refused bigint, "
    "retries bigint, body_bytes bigint"
)


class FetchHealth:
    """Counts deduplicated responses in five-minute tumbling windows. Response bodies are never shuffled or stored.

    There is no watermark: late responses are always counted, so their ids stay in state indefinitely.
    """

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self._windows = BatchTable(
            lake, "fetch_health", _SCHEMA, keys=["dataset", "window_start"]
        )

    def catch_up(self, responses: DataFrame) -> None:
        """Process the responses that have arrived since the last checkpoint."""
        response_metadata = responses.select(
            "response_id",
            "dataset",
            "received_at",
            "attempt",
            "http_status",
            octet_length("body").alias("body_size"),
        )
        window_metrics = (
            response_metadata.dropDuplicates(["response_id"])
            .groupBy("dataset", window("received_at", "5 minutes"))
            .agg(
                count("*").alias("responses"),
                count_if(succeeded()).alias("succeeded"),
                count_if(is_retryable()).alias("retryable"),
                count_if(~succeeded() & ~is_retryable()).alias("refused"),
                count_if(col("attempt") > 1).alias("retries"),
                sum_or_zero("body_size").alias("body_bytes"),
            )
            .withColumn("window_start", col("window.start"))
            .drop("window")
        )
        catch_up(
            window_metrics, self.lake, self._windows.name, self._windows.write, "update"
        )
        self._windows.compact()

    def windows(self) -> DataFrame:
        """Return the stored metrics, with one row per dataset and non-empty window."""
        return self._windows.current()
