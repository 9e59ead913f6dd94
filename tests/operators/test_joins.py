"""Tests that lookup joins match a plain join and distribute hot keys across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import array, col, repeat, spark_partition_id

from chargemart.operators.joins import BROADCAST_BYTES, join_lookup, salted_join
from chargemart.session import overriding
from chargemart.sources.lake import create_small_df
from tests.support.comparing import assert_same_rows, physical_plan
from tests.support.settings import LARGE_DATA_SETTINGS, NO_COALESCE_SETTINGS


@pytest.fixture
def rows(spark):
    """Return skewed rows (a third with key 0, a third with a null key) in one partition, like duplicates in a file."""
    return spark.range(1200, numPartitions=1).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 50 END AS key"
    )


@pytest.fixture
def lookup(spark):
    entries = [
        (0, "hot"),
        (0, "hot again"),
        (None, "null"),
        (99, "unused"),
        *((key, "cold") for key in range(1, 30)),
    ]
    return create_small_df(spark, entries, "key int, name string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, rows, lookup, how):
    with overriding(spark, LARGE_DATA_SETTINGS):
        assert_same_rows(
            salted_join(rows, lookup, ["key"], how), rows.join(lookup, "key", how)
        )


def test_salting_spreads_duplicate_hot_and_null_keys_across_partitions(
    spark, rows, lookup
):
    with overriding(
        spark,
        {
            **LARGE_DATA_SETTINGS,
            **NO_COALESCE_SETTINGS,
            "spark.sql.shuffle.partitions": "16",
        },
    ):
        key_partitions = (
            salted_join(rows, lookup, ["key"], "left")
            .select("key", spark_partition_id())
            .distinct()
            .collect()
        )
    keys = [key for key, _ in key_partitions]
    assert min(keys.count(0), keys.count(None)) >= 4
    assert keys.count(1) == 1


def test_partition_assignment_is_independent_of_input_order(spark, lookup):
    def assign_partitions(ids_df):
        keyed_df = ids_df.withColumn("key", col("id") % 2)
        return salted_join(keyed_df, lookup, ["key"], "left_semi").withColumn(
            "task", spark_partition_id()
        )

    with overriding(spark, {**LARGE_DATA_SETTINGS, **NO_COALESCE_SETTINGS}):
        assert_same_rows(
            assign_partitions(spark.range(0, 200, 1, 1)),
            assign_partitions(spark.range(199, -1, -1, 1)),
        )


def test_broadcast_depends_on_measured_lookup_size(spark, rows, lookup):
    large_lookup_df = lookup.withColumn("notes", array(repeat("name", 1000)))
    with overriding(spark, {BROADCAST_BYTES: "10000"}):
        assert "SortMergeJoin" not in physical_plan(join_lookup(rows, lookup, ["key"]))
        assert "SortMergeJoin" in physical_plan(
            join_lookup(rows, large_lookup_df, ["key"])
        )
