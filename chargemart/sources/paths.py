"""Path utilities built on the Hadoop FileSystem API that Spark uses for reads and writes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a folder."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def find_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the path of one non-hidden data file at or directly under ``path``, or ``None`` if there is none."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if file_system.exists(hadoop_path):
        entries = file_system.listStatusIterator(hadoop_path)
        while entries.hasNext():
            entry = entries.next()
            if entry.isFile() and not entry.getPath().getName().startswith(("_", ".")):
                return entry.getPath().toString()
    return None


def list_committed_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the folders directly under ``path`` that contain a ``_SUCCESS`` marker."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    names = (entry.getPath().getName() for entry in entries)
    return [name for name in names if exists(spark, f"{path}/{name}/_SUCCESS")]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    (file_system, source_path), (_, target_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"{source} could not be moved to {target}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named folder under ``parent`` and delete it on exit."""
    folder = f"{parent}/_scratch-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def to_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves to the same location on every node."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()
