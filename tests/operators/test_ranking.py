"""Tests for ranks, order statistics and first-row selection, using sorted lists as the reference."""

from __future__ import annotations

from decimal import Decimal
from random import Random

from pyspark.sql.functions import col, floor, spark_partition_id

from chargemart.operators.per_key import first_per_key, latest_per_key
from chargemart.operators.ranking import (
    amount_at_position,
    rank_distinct_amounts,
    add_row_numbers,
)
from chargemart.session import overriding
from chargemart.sources.lake import create_small_df
from tests.support.settings import NO_COALESCE_SETTINGS


def test_ranks_are_continuous_across_range_buckets(spark):
    rng = Random(3)
    cents = [
        99_999,
        100_000,
        100_000,
        100_001,
        -1,
        0,
        10**12 - 1,
        *(rng.randrange(500_000) for _ in range(30)),
    ]
    amounts = [
        (rng.choice("aab"), Decimal(rng.choice(cents)) / 100) for _ in range(300)
    ] + [("c", Decimal(5))]
    groups = {
        key: sorted(amount for row_key, amount in amounts if row_key == key)
        for key in "abc"
    }
    ranked_df = rank_distinct_amounts(
        create_small_df(spark, amounts, "key string, amount decimal(12,2)"),
        ["key"],
        "amount",
    )

    assert sorted(
        ranked_df.select("key", "amount", "below", "ties", "group_rows").collect()
    ) == [
        (
            key,
            amount,
            groups[key].index(amount),
            groups[key].count(amount),
            len(groups[key]),
        )
        for key, amount in sorted(set(amounts))
    ]
    medians_df = ranked_df.groupBy("key").agg(
        amount_at_position("amount", floor(col("group_rows") / 2))
    )
    assert dict(medians_df.collect()) == {
        key: group[len(group) // 2] for key, group in groups.items()
    }


def test_row_numbers_are_contiguous_when_ties_span_partitions(spark):
    rng = Random(4)
    values = [
        (rng.choice("aaab"), rng.choice([None, *[7] * 8, rng.randrange(20)]))
        for _ in range(600)
    ]
    with overriding(spark, NO_COALESCE_SETTINGS):
        numbered_df = add_row_numbers(
            create_small_df(spark, values, "key string, value int").coalesce(1),
            ["key"],
            ["value"],
        )
        actual = numbered_df.select(
            "key", "row_no", "value", spark_partition_id().alias("task")
        ).collect()
    for key in "ab":
        expected = sorted(
            (value for row_key, value in values if row_key == key),
            key=lambda v: -1 if v is None else v,
        )
        assert sorted(
            (row.row_no, row.value) for row in actual if row.key == key
        ) == list(enumerate(expected))
    assert len({row.task for row in actual if (row.key, row.value) == ("a", 7)}) > 1


def test_ties_break_nulls_first_then_by_code_point(spark):
    rows = [
        (None, 1, "b"),
        (None, 1, None),
        ("k", 1, "a"),
        ("k", 2, "\U0001f3e5"),
        ("k", 2, "～"),
    ]
    df = create_small_df(spark, rows, "key string, time int, text string")
    assert set(first_per_key(df, ["key"]).collect()) == {(None, 1, None), ("k", 1, "a")}
    assert set(latest_per_key(df, ["key"], "time").collect()) == {
        (None, 1, None),
        ("k", 2, "～"),
    }
