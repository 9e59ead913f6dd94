"""Per-key ranking, deduplication and counting. Null is treated as a regular key value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, desc, lit, row_number, when

from chargemart.operators.joins import HotKeys
from chargemart.sources.scratch import stored

Order = Sequence[Column | str]


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows per key by ``order_by``, with a 1-based row number in ``rank_col``.

    Spark plans a filtered ``row_number`` as a partial group limit before the shuffle, so each input task emits at
    most ``n`` rows per key regardless of its input size.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order = ()
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``.

    Ties are broken by all non-key columns in ascending order, nulls first, so the result is deterministic
    regardless of input order or partitioning.
    """
    tie_breakers = [column for column in df.columns if column not in keys]
    return top_per_key(df, keys, [*order_by, *tie_breakers] or keys, 1, "_rank").drop(
        "_rank"
    )


def split_first_per_key(
    df: DataFrame, keys: Sequence[str], is_eligible: Column, order_by: Order
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the first eligible row per key and all remaining rows.

    ``order_by`` must only produce ties between identical rows. The input is shuffled once and materialized,
    partitioned by the side of the split. Hot keys are salted and ranked in two stages: first within each salt
    bucket, then across the top rows of those buckets.
    """

    def is_first_eligible(*partition_cols: str) -> Column:
        return is_eligible & (
            row_number().over(
                Window.partitionBy(*partition_cols).orderBy(
                    is_eligible.desc(), *order_by
                )
            )
            == 1
        )

    hot_keys = HotKeys(df, keys)
    salted_df = hot_keys.cut() if hot_keys.exist else df.withColumn("_piece", lit(0))
    split_label = (
        when(~is_first_eligible(*keys, "_piece"), "other")
        .when(col("_piece") > 0, "finalist")
        .otherwise("first")
    )
    ranked_df = stored(
        salted_df.select(*df.columns, split_label.alias("_side")), "_side"
    )
    if hot_keys.exist:
        candidates_df = ranked_df.filter("_side = 'finalist'")
        ranked_df = ranked_df.union(
            candidates_df.withColumn(
                "_side", when(is_first_eligible(*keys), "first").otherwise("other")
            )
        )
    return ranked_df.filter("_side = 'first'").drop("_side"), ranked_df.filter(
        "_side = 'other'"
    ).drop("_side")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], time_col: str, then: Order = ()
) -> DataFrame:
    """Return the latest row per key by ``time_col``. Ties are broken by ``then``, then as in :func:`first_per_key`."""
    return first_per_key(df, keys, [desc(time_col), *then])


def count_per_key(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Return each key with its row count in ``count_col``."""
    return df.groupBy(*keys).agg(count("*").alias(count_col))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that have more than one row, with their ``row_count``."""
    return count_per_key(df, keys, "row_count").filter("row_count > 1")
