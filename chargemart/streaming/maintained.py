"""Incremental view maintenance over a raw table, recomputing only the groups of rows that changed."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    equal_null,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from chargemart.operators.joins import join_lookup
from chargemart.session import checkpoint
from chargemart.sources.batches import BatchTable
from chargemart.sources.lake import Lake, file_id, create_small_df
from chargemart.streaming.runner import catch_up

_NUM_BUCKETS = 32


class SourceVersion(NamedTuple):
    """The inputs to a view revision: the log's batch count and the versions of the raw table and lookup tables."""

    batches: int
    table_version: int
    side_version: int


def compute_listing_version(files: DataFrame) -> int:
    """Return a hash of a :meth:`Lake.files` listing that changes when a file is added, removed or rewritten."""
    return files.agg(bit_xor(xxhash64(*files.columns))).first()[0] or 0


class IncrementalView(ABC):
    """A materialized view in which each row depends only on the raw rows with the same ``group`` column values.

    Incoming rows are appended to a log, bucketed by a hash of their group and tagged with their file id. A group is
    recomputed if it gains a row, loses one because a reload replaced the file, or is affected by a change to a lookup
    (side) table. Only the buckets of those groups are read, and only their rows are shuffled.

    With ``bucket_when_merged``, which suits wide rows, a batch is logged without a shuffle. It is scanned in full until
    compaction, which needs a shuffle anyway, partitions it into buckets.

    ``feed`` is the change feed: the rows that each revision inserts, updates or deletes (marked ``withdrawn``). A
    revision is committed by writing its :class:`SourceVersion` last, so an interrupted revision is simply recomputed.
    """

    name: str
    table: str
    group: Sequence[str]
    keys: Sequence[str]
    log_schema: str
    result_schema: str
    bucket_when_merged = False

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self.feed = BatchTable(
            lake, self.name, f"{self.result_schema}, withdrawn boolean", keys=self.keys
        )
        schema = f"{self.log_schema}, file_id bigint, bucket bigint"
        self._log = BatchTable(
            lake,
            f"{self.name}_input",
            schema,
            partition_by=["bucket"],
            partition_when_merged=self.bucket_when_merged,
        )
        self._files = BatchTable(lake, f"{self.name}_files", "file_id bigint")
        self._bases = BatchTable(
            lake,
            f"{self.name}_bases",
            ", ".join(f"{field} bigint" for field in SourceVersion._fields),
        )
        self._group_id = xxhash64(*self.group, *map(isnull, self.group))

    @abstractmethod
    def _to_log(self, raw: DataFrame) -> DataFrame:
        """Transform raw rows into the records to store in the log, including their ``file_id``."""

    @abstractmethod
    def _work_out(self, log_df: DataFrame, side_version: int) -> DataFrame:
        """Compute the view from ``log_df``, which holds all the log rows of each group it contains."""

    def _side_version(self, source: Lake) -> int:
        """Snapshot the lookup tables that the view depends on and return their version."""
        return 0

    def _affected(
        self, log_df: DataFrame, old_version: int, new_version: int
    ) -> DataFrame:
        """Return the log rows affected by the changes between two versions of the lookup tables."""
        return log_df.limit(0)

    def catch_up(self, source: Lake, files_per_batch: int | None = None) -> None:
        """Update the view to match the raw tables of ``source``."""
        refresh_view = partial(self._settle, source, self._side_version(source))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id >= self._log.batch_count():
                bucketed_df = batch_df.withColumn(
                    "bucket", pmod(self._group_id, lit(_NUM_BUCKETS))
                )
                self._log.write(
                    (
                        bucketed_df
                        if self.bucket_when_merged
                        else bucketed_df.hint("rebalance", "bucket")
                    ),
                    batch_id,
                )
            refresh_view()

        raw = source.stream(self.table, files_per_batch).select("*", file_id())
        catch_up(self._to_log(raw), self.lake, self.name, process_batch)
        refresh_view()
        for batch_table in (self._log, self.feed, self._bases):
            batch_table.compact()

    def result(self) -> DataFrame:
        """Return the view's rows as of the last committed revision."""
        return (
            self.feed.current(before=self._bases.batch_count())
            .filter("NOT withdrawn")
            .drop("withdrawn")
        )

    def _live(self, df: DataFrame, revision: int) -> DataFrame:
        """Return the rows of ``df`` whose source files were still in the raw table at ``revision``."""
        live_df = join_lookup(df, self._files.batch(revision), ["file_id"], "left_semi")
        return live_df.drop("file_id", "bucket", "batch_id")

    def _settle(self, source: Lake, side_version: int) -> None:
        revision = self._bases.batch_count()
        listing = source.files(self.table)
        new_version = SourceVersion(
            self._log.batch_count(), compute_listing_version(listing), side_version
        )
        old_version = (
            SourceVersion(*self._bases.read(revision - 1).drop("batch_id").first())
            if revision
            else None
        )
        if new_version == old_version and self.feed.batch_count() == revision:
            return
        self._files.write(listing.select("file_id"), revision)
        filter_groups = (
            self._to_changed_groups(old_version, new_version, revision)
            if old_version
            else lambda df: df
        )
        recomputed_df = self._work_out(
            self._live(filter_groups(self._log.read()), revision), side_version
        )
        if old_version:
            current_df = self.feed.newest(
                filter_groups(self.feed.read(before=revision))
            ).filter("NOT withdrawn")
            self.feed.write(self._differences(current_df, recomputed_df), revision)
        else:
            self.feed.write(recomputed_df.withColumn("withdrawn", lit(False)), revision)
        self._bases.write(
            create_small_df(self.lake.spark, [new_version], self._bases.schema),
            revision,
        )

    def _to_changed_groups(
        self, old: SourceVersion, new: SourceVersion, revision: int
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a filter for the log or feed that keeps groups that may have changed between two source versions."""
        change_dfs = [self._log.read(since=old.batches)]
        prior_log = self._log.read(before=old.batches)
        removed_files = self._files.batch(revision - 1).join(
            self._files.batch(revision), "file_id", "left_anti"
        )
        if not removed_files.isEmpty():
            change_dfs.append(
                join_lookup(prior_log, removed_files, ["file_id"], "left_semi")
            )
        if old.side_version != new.side_version:
            change_dfs.append(
                self._affected(prior_log, old.side_version, new.side_version)
            )
        group_ids = (df.select(self._group_id.alias("group_id")) for df in change_dfs)
        changed_groups = checkpoint(reduce(DataFrame.union, group_ids).distinct())
        buckets = changed_groups.agg(
            collect_set(pmod("group_id", lit(_NUM_BUCKETS)))
        ).first()[0]

        def filter_groups(df: DataFrame) -> DataFrame:
            pruned_df = (
                df.filter(col("bucket").isin(buckets)) if "bucket" in df.columns else df
            )
            keyed_df = pruned_df.withColumn("group_id", self._group_id)
            return join_lookup(
                keyed_df, changed_groups, ["group_id"], "left_semi"
            ).drop("group_id")

        return filter_groups

    def _differences(
        self, current_df: DataFrame, recomputed_df: DataFrame
    ) -> DataFrame:
        """Return the inserts, updates and deletes that turn ``current_df`` into ``recomputed_df``."""
        keys = self.keys
        values = struct(*recomputed_df.drop(*keys).columns)
        sides = current_df.select(
            *keys, values.alias("standing")
        ), recomputed_df.select(*keys, values.alias("due"))
        return (
            DataFrame.unionByName(*sides, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(F.max("standing").alias("standing"), F.max("due").alias("due"))
            .filter(~equal_null("standing", "due"))
            .withColumn("row", coalesce("due", "standing"))
            .select(*keys, "row.*", isnull("due").alias("withdrawn"))
        )
