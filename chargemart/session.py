"""Spark session setup, configuration and execution helpers."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from datetime import UTC, datetime
from functools import partial
from threading import Lock
from typing import Any
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from chargemart.errors import MissingSettingError

CHECKPOINT_DIR = "spark.checkpoint.dir"

# These settings tune Spark for the workload and do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # API pages and raw text compress about 10x, so even small files benefit from being split across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Each task handles only a few runs, so concurrent writers avoid a sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # A build has dozens of stages, so reduce the overhead of plan descriptions, call-site capture and codegen.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_ACTIONS = 8
_OPEN_FILES_PER_TASK = 16
_checkpoints: WeakSet[DataFrame] = WeakSet()
# Maps (session, setting name) to the original value followed by the values of all active overrides.
_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_overrides_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings.

    If ``master`` is omitted, configuration passed to ``spark-submit`` takes precedence over those defaults.
    """
    if master:
        defaults = {**RECOMMENDED_SETTINGS, "spark.master": master}
    else:
        defaults = {
            name: SparkContext.getSystemProperty(name) or value
            for name, value in RECOMMENDED_SETTINGS.items()
        }
    return (
        SparkSession.builder.appName("chargemart")
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    with _overrides_lock:
        value_stack = _overrides.get((spark, name)) or [spark.conf.get(name, None)]
        if value_stack[-1] != value:
            spark.conf.set(name, value)
        _overrides[spark, name] = [*value_stack, value]
    try:
        yield
    finally:
        with _overrides_lock:
            value_stack = _overrides.pop((spark, name))
            current_value = value_stack[-1]
            del value_stack[-1 - value_stack[::-1].index(value)]
            if len(value_stack) > 1:
                _overrides[spark, name] = value_stack
            if value_stack[-1] is None:
                spark.conf.unset(name)
            elif value_stack[-1] != current_value:
                spark.conf.set(name, value_stack[-1])


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` to jobs started inside the context, and restore the previous values on exit.

    Contexts may overlap across threads. A setting is restored only when the last context that overrides it exits.
    """
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(_override_setting(spark, name, value))
        yield


def use_concurrent_writers(
    spark: SparkSession, partition_by: Sequence[str]
) -> AbstractContextManager[None]:
    """Return a context in which each task keeps one file open per output partition instead of sorting its rows.

    A task that reaches 16 output partitions falls back to sorting, but only for its remaining rows.
    """
    settings = {"spark.sql.maxConcurrentOutputFileWriters": str(_OPEN_FILES_PER_TASK)}
    return overriding(spark, settings if partition_by else {})


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    If none is configured, a local session uses a temporary directory that is deleted when the process exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise MissingSettingError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="chargemart-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the data survives executor loss. Skip if already checkpointed."""
    if rows not in _checkpoints:
        get_shared_dir(rows.sparkSession)
        rows = rows.checkpoint()
        _checkpoints.add(rows)
    return rows


def checkpoint_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(checkpoint, df) for df in dfs)
    )


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` to the default parallelism.

    Use this for small but compute-intensive inputs that Spark would otherwise process in too few partitions.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def utc_now() -> str:
    """Return the current UTC time as a fixed-width ISO-8601 string that sorts chronologically."""
    return datetime.now(UTC).isoformat(timespec="microseconds")


def utc_today() -> str:
    """Return the current UTC date as ``YYYY-MM-DD``, used as the run date for new runs."""
    return datetime.now(UTC).date().isoformat()
