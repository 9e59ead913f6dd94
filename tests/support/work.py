"""Collect Spark execution metrics for a block of code from a dedicated event log."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from pathlib import Path

from pyspark.sql import SparkSession

from chargemart.session import overriding


def _walk_plan_nodes(node: dict) -> Iterator[dict]:
    yield node
    for child in node["children"]:
        yield from _walk_plan_nodes(child)


class ExecutionMetrics:
    """Runs ``action`` and exposes metrics from its event log, written to ``folder``, which must not exist yet."""

    def __init__(
        self, spark: SparkSession, folder: Path, action: Callable[[], object]
    ) -> None:
        jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
        folder.mkdir()
        conf = (
            sc.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        log_uri = jvm.java.net.URI(folder.as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work", jvm.scala.Option.empty(), log_uri, conf
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            with overriding(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
                action()
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        self._events = [
            json.loads(line) for line in (folder / "work").read_text().splitlines()
        ]
        self._tasks = [
            event for event in self._events if event["Event"] == "SparkListenerTaskEnd"
        ]

    def shuffled_rows(self) -> int:
        task_metrics = (
            task["Task Metrics"] for task in self._tasks if "Task Metrics" in task
        )
        return sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
        )

    def shuffled_bytes(self) -> int:
        task_metrics = (
            task["Task Metrics"] for task in self._tasks if "Task Metrics" in task
        )
        return sum(
            metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for metrics in task_metrics
        )

    def _row_counters(self, table: str) -> set[int]:
        plans = (
            event["sparkPlanInfo"] for event in self._events if "sparkPlanInfo" in event
        )
        nodes = (node for plan in plans for node in _walk_plan_nodes(plan))
        scans = (
            node
            for node in nodes
            if f"/{table}.parquet" in node["metadata"].get("Location", "")
        )
        return {
            m["accumulatorId"]
            for scan in scans
            for m in scan["metrics"]
            if m["name"] == "number of output rows"
        }

    def rows_scanned(self, table: str) -> int:
        accumulator_ids = self._row_counters(table)
        updates = (
            update
            for task in self._tasks
            for update in task["Task Info"]["Accumulables"]
        )
        return sum(
            int(update["Update"])
            for update in updates
            if update["ID"] in accumulator_ids
        )

    def memory_of_writes(self, source_table: str) -> int:
        """Return the peak execution memory, in bytes, among tasks that both scan ``source_table`` and write output."""
        accumulator_ids = self._row_counters(source_table)
        scan_tasks = (
            task
            for task in self._tasks
            if accumulator_ids
            & {update["ID"] for update in task["Task Info"]["Accumulables"]}
        )
        task_metrics = (task["Task Metrics"] for task in scan_tasks)
        return max(
            metrics["Peak Execution Memory"]
            for metrics in task_metrics
            if metrics["Output Metrics"]["Records Written"]
        )
