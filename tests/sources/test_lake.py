"""Tests for Parquet tables, batch tables and releases."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from chargemart.errors import (
    TableLayoutError,
    NoPublishedVersionError,
    MissingSettingError,
)
from chargemart.session import CHECKPOINT_DIR, get_shared_dir
from chargemart.sources import paths
from chargemart.sources.batches import BatchTable
from chargemart.sources.lake import Lake, create_small_df
from chargemart.sources.releases import ReleaseStore
from chargemart.sources.scratch import scratch_tables

SCHEMA = "run string, value int"


def test_replace_partitions_clears_listed_partitions_and_preserves_others(spark, lake):
    lake.replace_partitions(
        "numbers",
        create_small_df(spark, [("a", 1), ("a", 2), ("b", 3), ("c", 4)], SCHEMA),
        ["run"],
    )
    target_partitions = [("a",), ("b",), ("absent",), ("a/../run=c",)]
    lake.replace_partitions(
        "numbers",
        create_small_df(spark, [("a", 5)], SCHEMA),
        ["run"],
        even_if_empty=target_partitions,
    )
    assert sorted(lake.read_or_empty("numbers", SCHEMA).collect()) == [
        ("a", 5),
        ("c", 4),
    ]


def test_replace_partitions_rejects_unpartitioned_table_without_modifying_it(
    spark, lake
):
    stored_df = lake.replace("numbers", create_small_df(spark, [("a", 1)], SCHEMA))
    with pytest.raises(TableLayoutError, match="not partitioned by run"):
        lake.replace_partitions(
            "numbers", create_small_df(spark, [("a", 2)], SCHEMA), ["run"]
        )
    assert stored_df.collect() == [("a", 1)]


def test_large_pages_are_stored_in_small_row_groups(spark, lake):
    pages_df = spark.range(24, numPartitions=1).selectExpr(
        "randstr(1000000, 1) AS file_text"
    )
    lake.replace("pages", pages_df)
    (parquet_file,) = Path(lake.path("pages")).glob("*.parquet")
    assert pq.read_metadata(parquet_file).num_row_groups > 1


def test_rewriting_batch_id_overwrites_batch(spark, lake):
    table = BatchTable(lake, "numbers", SCHEMA, keys=["run"])
    for batch_id, rows in [
        (0, [("a", 1), ("b", 1)]),
        (1, [("a", 2), ("c", 2)]),
        (1, [("a", 3)]),
    ]:
        table.write(create_small_df(spark, rows, SCHEMA), batch_id)
    assert sorted(table.current().collect()) == [("a", 3), ("b", 1)]
    assert sorted(table.read(before=1).collect()) == [("a", 1, 0), ("b", 1, 0)]


@pytest.mark.parametrize("partition_by", [[], ["run"]])
def test_compaction_merges_batches_and_drops_overwritten_rows(
    spark, lake, partition_by
):
    table = BatchTable(lake, "numbers", SCHEMA, partition_by, keys=["run"])
    for batch_id in range(10):
        table.write(
            create_small_df(spark, [("ab"[batch_id > 2], batch_id)], SCHEMA), batch_id
        )
    table.compact()
    assert sorted(table.read().collect()) == [
        ("a", 2, 2),
        ("b", 7, 7),
        ("b", 8, 8),
        ("b", 9, 9),
    ]
    assert sorted(table.current().collect()) == [("a", 2), ("b", 9)]
    assert len(table.read().inputFiles()) <= 4 and table.batch_count() == 10


def test_failed_write_leaves_table_unchanged(spark, lake):
    lake.replace("numbers", spark.range(5))
    with pytest.raises(Exception, match="stopped on purpose"):
        lake.replace(
            "numbers",
            spark.range(1).filter("raise_error('stopped on purpose') IS NULL"),
        )
    assert lake.replace("numbers", lake.read("numbers").filter("id > 0")).count() == 4


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as materialize:
        (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        assert paths.exists(spark, file)
    assert not paths.exists(spark, file)


def test_draft_becomes_current_only_after_publish(lake):
    releases = ReleaseStore(lake, "numbers")
    first, second = releases.draft(), releases.draft()
    with pytest.raises(NoPublishedVersionError):
        releases.require_current()
    for draft in (second, first):
        releases.publish(draft)
        assert releases.current() == draft


def test_output_defaults_to_unique_subdirectory_of_shared_dir(spark):
    first = Lake.for_output(spark)
    second = Lake.for_output(spark)
    assert first != second
    assert Path(first.root).parent == Path(spark.conf.get(CHECKPOINT_DIR))


def test_cluster_requires_shared_dir_setting():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(MissingSettingError, match=CHECKPOINT_DIR):
        get_shared_dir(cluster_session)
