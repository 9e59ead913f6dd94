"""Write, list and read individual files by exact name on the executors.

Spark's writers generate their own file names, and its readers skip names that start with an underscore, such as
manifests. These helpers use ``pyarrow.fs`` instead, which supports local and mounted disks, HDFS, S3, GCS and
Azure using the credentials in the executor's environment.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from chargemart.session import repartition_across_cores
from chargemart.sources.paths import to_uri

_BATCH_BYTES = 16 * 1024 * 1024
_LISTING_SCHEMA = pa.schema(
    [
        ("key", pa.string()),
        ("is_file", pa.bool_()),
        ("modified_at", pa.timestamp("us", "UTC")),
    ]
)


@dataclass(frozen=True)
class Folder:
    """A serializable folder handle for use in tasks. Files are addressed by relative keys such as ``a/b.json``."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Folder:
        return cls(to_uri(spark, path))

    @cached_property
    def _opened(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", self.uri))

    def _locate(self, key: str) -> tuple[fs.FileSystem, str]:
        if {"", ".", ".."} & set(key.split("/")):
            raise ValueError(f"{key!r} does not name a file below {self.uri!r}")
        file_system, root = self._opened
        return file_system, f"{root.rstrip('/')}/{key}"

    def put(self, key: str, content: bytes | pa.Buffer) -> None:
        """Write a file atomically. Object store writes are already atomic and need no temporary file."""
        file_system, path = self._locate(key)
        is_hierarchical = file_system.type_name in ("local", "hdfs")
        parent = posixpath.dirname(path)
        write_path = f"{parent}/.{uuid.uuid4().hex}.tmp" if is_hierarchical else path
        if is_hierarchical:
            file_system.create_dir(parent)
        with file_system.open_output_stream(write_path, compression=None) as stream:
            stream.write(content)
        if is_hierarchical:
            file_system.move(write_path, path)

    def open(self, key: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        file_system, path = self._locate(key)
        return file_system.open_input_file(path)

    def get(self, key: str) -> bytes:
        with self.open(key) as file:
            return file.read()

    def entries(self, key: str) -> list[fs.FileInfo]:
        """List the direct children of the subfolder ``key``."""
        file_system, path = self._locate(key)
        return file_system.get_file_info(fs.FileSelector(path, allow_not_found=True))


def write_files(files_df: DataFrame, root: str) -> int:
    """Write each row's binary ``content`` to ``root/key``, overwriting existing files, and return the file count.

    Task retries are idempotent because they write the same bytes to the same paths.
    """
    folder = Folder.at(files_df.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, content in zip(
                batch["key"].to_pylist(), batch["content"], strict=True
            ):
                folder.put(key, content.as_buffer())
            yield batch.select(["key"])

    return (
        files_df.select("key", "content")
        .mapInArrow(write_partition, "key string")
        .count()
    )


def read_files(files_df: DataFrame, root: str) -> DataFrame:
    """Read the file at ``root/key`` for each row into a binary ``content`` column."""
    folder = Folder.at(files_df.sparkSession, root)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, key in enumerate(batch["key"].to_pylist(), start=1):
                contents.append(folder.get(key))
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BATCH_BYTES or end == batch.num_rows:
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return repartition_across_cores(files_df, "key").mapInArrow(
        read_partition, f"{files_df.schema.toDDL()}, content binary"
    )


def list_folders(folders_df: DataFrame, root: str) -> DataFrame:
    """Return ``key``, ``is_file`` and ``modified_at`` for the direct children of each ``root/key`` folder."""
    folder = Folder.at(folders_df.sparkSession, root)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key in batch["key"].to_pylist():
                entries = folder.entries(key)
                rows = [
                    {
                        "key": f"{key}/{e.base_name}",
                        "is_file": e.is_file,
                        "modified_at": e.mtime,
                    }
                    for e in entries
                ]
                yield pa.RecordBatch.from_pylist(rows, _LISTING_SCHEMA)

    keys_df = repartition_across_cores(folders_df.select("key"), "key")
    return keys_df.mapInArrow(
        list_entries, "key string, is_file boolean, modified_at timestamp"
    )
