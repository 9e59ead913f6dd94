"""Tables written incrementally in numbered batches."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from chargemart.operators.per_key import top_per_key
from chargemart.sources import paths
from chargemart.sources.lake import Lake, parquet_writer, create_small_df

_COMPACTION_FAN_IN = 8
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned by ``batch_id`` (contiguous from 0), where rewriting a batch overwrites it.

    This makes micro-batch replays idempotent. A table with ``keys`` stores only each batch's changes and is read with
    :meth:`current`, so update cost is proportional to the change. :meth:`compact` performs tiered compaction with a
    fan-in of eight, so reads open few segments and each row is rewritten only once per level.

    With ``partition_when_merged``, batches are written as is and ``partition_by`` applies only to compacted segments.
    """

    lake: Lake
    name: str
    schema: str
    partition_by: Sequence[str] = ()
    keys: Sequence[str] = ()
    partition_when_merged: bool = False

    def _root(self, is_compacted: bool) -> str:
        return self.lake.path(f"{self.name}_merged" if is_compacted else self.name)

    def _folder(self, span: range) -> str:
        is_compacted = len(span) > 1
        return self._root(is_compacted) + (
            f"/batch_ids={span.start}_{span.stop}"
            if is_compacted
            else f"/batch_id={span.start}"
        )

    def _spans(self) -> list[range]:
        """Return the sorted batch ID ranges of the smallest set of committed segments that covers all batches."""
        roots = map(self._root, (False, True))
        folder_names = [
            name
            for root in roots
            for name in paths.list_committed_folders(self.lake.spark, root)
        ]
        bounds = (
            [int(bound) for bound in name.partition("=")[2].split("_")]
            for name in folder_names
        )
        spans = (
            range(start, stop[0] if stop else start + 1) for start, *stop in bounds
        )
        active_spans = []
        for span in sorted(spans, key=lambda span: (span.start, -span.stop)):
            if not active_spans or span.start >= active_spans[-1].stop:
                active_spans.append(span)
        return active_spans

    def batch_count(self) -> int:
        """Return the number of committed batches."""
        return max((span.stop for span in self._spans()), default=0)

    def _write_part(self, df: DataFrame, span: range) -> None:
        partition_by = (
            () if self.partition_when_merged and len(span) == 1 else self.partition_by
        )
        parquet_writer(df, partition_by).options(**_SUCCESS_MARKER_OPTIONS).parquet(
            self._folder(span), mode="overwrite"
        )

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return it read back from storage."""
        self._write_part(df, range(batch_id, batch_id + 1))
        return self.batch(batch_id)

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single uncompacted batch."""
        return self.lake.spark.read.schema(self.schema).parquet(
            self._folder(range(batch_id, batch_id + 1))
        )

    def read(self, since: int = 0, before: int = 2**62) -> DataFrame:
        """Read the batches in ``[since, before)``, all by default, including the ``batch_id`` column."""
        spark = self.lake.spark
        schema = f"{self.schema}, batch_id bigint"
        spans = [
            span for span in self._spans() if span.stop > since and span.start < before
        ]
        # A scan cannot mix partition layouts, and batches that predate partition_when_merged may be partitioned.
        folders_by_layout = defaultdict(list)
        for span in spans:
            is_unpartitioned = self.partition_when_merged and bool(
                paths.find_data_file(spark, self._folder(span))
            )
            folders_by_layout[len(span) > 1, is_unpartitioned].append(
                self._folder(span)
            )
        dfs = [create_small_df(spark, [], schema)]
        for (is_compacted, _), folders in folders_by_layout.items():
            reader = spark.read.schema(f"{schema}, batch_ids string").option(
                "basePath", self._root(is_compacted)
            )
            dfs.append(reader.parquet(*folders).select(*dfs[0].columns))
        return reduce(DataFrame.union, dfs).filter(
            col("batch_id").between(since, before - 1)
        )

    def newest(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows read from this table, keeping the one with the highest ``batch_id`` per key."""
        return top_per_key(df, self.keys, [desc("batch_id")], 1, "_age").drop("_age")

    def current(self, before: int = 2**62) -> DataFrame:
        """Return the latest row for each key, optionally considering only batch IDs below ``before``."""
        return self.newest(self.read(before=before)).drop("batch_id")

    def compact(self) -> None:
        """Compact eligible segments, dropping superseded rows. Existing batches must not be rewritten afterwards.

        The input segments are no longer read and are left for the storage retention policy to expire.
        """
        spans, start = self._spans(), 0
        while spans and spans[-1].stop - start >= _COMPACTION_FAN_IN:
            span_size = _COMPACTION_FAN_IN
            while span_size * _COMPACTION_FAN_IN <= spans[-1].stop - start:
                span_size *= _COMPACTION_FAN_IN
            if (span := range(start, start + span_size)) not in spans:
                df = self.read(span.start, span.stop)
                compacted_df = (self.newest(df) if self.keys else df).hint(
                    "rebalance", *self.partition_by
                )
                self._write_part(compacted_df, span)
            start = span.stop
