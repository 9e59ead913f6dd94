"""Exact ranks, order statistics and row numbers for groups too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    monotonically_increasing_id,
    shiftright,
    when,
)

from chargemart.operators.joins import join_lookup
from chargemart.session import checkpoint

_BUCKET_WIDTH_DOLLARS = 1000
# monotonically_increasing_id() stores the row offset in the lower 33 bits and the partition ID in the upper bits.
_POSITION_BITS = 33


def sum_preceding(value_col: str, keys: Sequence[str], order_col: str) -> Column:
    """Return a window expression that sums ``value_col`` over the preceding rows of each key (0 for the first row)."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(running_window) - col(value_col)


def rank_distinct_amounts(
    df: DataFrame, keys: Sequence[str], amount_col: str, *extra_aggs: Column
) -> DataFrame:
    """Rank each distinct amount within its group. Keys and amounts must not be null.

    Returns one row per group and amount, with ``ties`` (rows with that amount), ``below`` (rows with a smaller
    amount), ``group_rows`` and any ``extra_aggs``. Equal amounts are pre-aggregated before the shuffle, and each
    group is split into 1,000-dollar buckets with separate running totals, so a window partition holds at most one
    bucket's 100,000 distinct cent values or one group's bucket totals.
    """
    bucket_key = [*keys, "_band"]
    amounts_df = checkpoint(
        df.groupBy(*keys, amount_col)
        .agg(count("*").alias("ties"), *extra_aggs)
        .withColumn(
            "_band", floor(col(amount_col).cast("double") / _BUCKET_WIDTH_DOLLARS)
        )
    )
    buckets_df = (
        amounts_df.groupBy(*bucket_key)
        .agg(F.sum("ties").alias("_band_rows"))
        .select(
            *bucket_key,
            sum_preceding("_band_rows", keys, "_band").alias("_below_band"),
            F.sum("_band_rows").over(Window.partitionBy(*keys)).alias("group_rows"),
        )
    )
    rows_below = col("_below_band") + sum_preceding("ties", bucket_key, amount_col)
    return (
        amounts_df.join(buckets_df, bucket_key)
        .withColumn("below", rows_below)
        .drop("_band", "_below_band")
    )


def amount_at_position(amount_col: str, position: Column) -> Column:
    """Return an aggregate expression for the amount at the 0-based ``position`` in its sorted group.

    Apply it to the output of :func:`rank_distinct_amounts`.
    """
    return F.max(when(col("below") <= position, col(amount_col)))


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_number_col: str = "row_no",
    return_counts: bool = False,
) -> DataFrame | tuple[DataFrame, DataFrame]:
    """Add a 0-based row number within each group, by ``order_by`` ascending, nulls first. Keys must not be null.

    Rows are range-partitioned and sorted once, then each partition's numbers are offset by the group's row count
    in the preceding partitions. The sorted rows are checkpointed because range boundaries are sampled and must not
    change between counting and numbering. Tied rows are distributed by input position, so ``df`` must be read from
    files or a checkpoint with no intervening shuffle. This ensures a retried task sees the same row order.

    If ``return_counts`` is set, also return the ``keys`` and ``row_count`` of each group in each partition.
    """
    sorted_df = checkpoint(
        df.withColumn("_origin", monotonically_increasing_id())
        .repartitionByRange(*keys, *order_by, "_origin")
        .sortWithinPartitions(*keys, *order_by)
        .select(*df.columns, monotonically_increasing_id().alias("_id"))
    ).withColumn("_range", shiftright("_id", _POSITION_BITS))
    offsets_df = checkpoint(
        sorted_df.groupBy(*keys, "_range")
        .agg(count("*").alias("_rows"), F.min("_id").alias("_first_id"))
        .select(
            *keys,
            "_range",
            "_rows",
            (sum_preceding("_rows", keys, "_range") - col("_first_id")).alias("_shift"),
        )
    )
    joined_df = join_lookup(sorted_df, offsets_df, [*keys, "_range"])
    numbered_df = joined_df.select(
        *df.columns, (col("_id") + col("_shift")).alias(row_number_col)
    )
    return (
        (numbered_df, offsets_df.select(*keys, col("_rows").alias("row_count")))
        if return_counts
        else numbered_df
    )
