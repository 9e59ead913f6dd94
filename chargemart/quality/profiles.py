"""Data profiling for the raw tables, before any type casting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    count_distinct,
    flatten,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    posexplode,
    size,
    sort_array,
    trim,
    when,
    xxhash64,
)

from chargemart.datasets import INPATIENT, LINEAGE_COLUMNS, RAW_CHARGE_KEY, Dataset
from chargemart.functions.expressions import all_of, row_digest, sum_or_zero
from chargemart.operators.per_key import count_per_key, find_duplicate_keys

# 2^14 registers give a standard error of about 0.8 percent.
_SKETCH_BITS = 14
_SKETCH_COLUMNS = {
    "hospitals": ("rndrng_prvdr_ccn",),
    "drgs": ("drg_cd",),
    "pairs": ("rndrng_prvdr_ccn", "drg_cd"),
}


def profile_raw(raw_df: DataFrame) -> DataFrame:
    """Summarize the raw charges in one row: row count, exact distinct hospital and DRG counts, and run date range."""
    # Cast to date to allow a hash aggregate; min/max on strings would force a sort aggregate.
    run_date = col("_run_date").cast("date")
    return raw_df.agg(
        count("*").alias("total_rows"),
        count_distinct("rndrng_prvdr_ccn").alias("hospitals"),
        count_distinct("drg_cd").alias("drgs"),
        F.min(run_date).cast("string").alias("min_run_date"),
        F.max(run_date).cast("string").alias("max_run_date"),
    )


def build_run_sketches(raw_df: DataFrame) -> DataFrame:
    """Compute each charge run's row count and HyperLogLog sketches of its hospitals, DRGs and hospital-DRG pairs."""

    def build_sketch(columns: Sequence[str]) -> Column:
        # Hash the values first because HLL sketches ignore empty strings.
        return hll_sketch_agg(
            when(all_of(map(isnotnull, columns)), xxhash64(*columns)), _SKETCH_BITS
        )

    return raw_df.groupBy(col("_run_date").alias("run_date")).agg(
        count("*").alias("total_rows"),
        *(
            build_sketch(columns).alias(name)
            for name, columns in _SKETCH_COLUMNS.items()
        ),
    )


def estimate_profile(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct counts per run from the output of :func:`build_run_sketches`.

    An extra row with a null run date holds the estimates across all runs.
    """
    overall_df = sketches_df.agg(
        sum_or_zero("total_rows").alias("total_rows"),
        *(hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS),
    )
    return sketches_df.unionByName(overall_df, allowMissingColumns=True).select(
        "run_date",
        "total_rows",
        *(hll_sketch_estimate(name).alias(name) for name in _SKETCH_COLUMNS),
    )


def _aggregate_column_stats(raw_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the row count, null count and ``extra_aggs`` per run and source column.

    ``extra_aggs`` are evaluated over each column's distinct values. Columns are aliased by position so that names
    with special characters are supported.
    """
    aliases = {
        name: f"column_{index}"
        for index, name in enumerate(raw_df.columns)
        if name not in LINEAGE_COLUMNS
    }
    aliased_df = raw_df.toDF(*(aliases.get(name, name) for name in raw_df.columns))
    exploded_values = posexplode(array(*aliases.values()).cast("array<string>")).alias(
        "place", "value"
    )
    unpivoted_df = aliased_df.select(
        col("_run_date").alias("run_date"), exploded_values
    )
    column_name = get(lit(list(aliases)).cast("array<string>"), "place").alias(
        "column_name"
    )
    return (
        count_per_key(unpivoted_df, unpivoted_df.columns, "occurrences")
        .groupBy("run_date", column_name)
        .agg(
            F.sum("occurrences").alias("row_count"),
            _sum_occurrences_if(isnull("value")).alias("null_count"),
            *extra_aggs,
        )
    )


def _sum_occurrences_if(condition: Column) -> Column:
    return sum_or_zero(when(condition, col("occurrences")))


def profile_columns(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Compute null, blank and distinct counts and the maximum length per run and source column."""
    return _aggregate_column_stats(
        raw_df,
        _sum_occurrences_if(trim("value") == "").alias("blank_count"),
        count("value").alias("distinct_count"),
        F.max(length("value")).alias("max_length"),
    ).select(lit(dataset.table).alias("table_name"), "*")


def profile_field_sizes(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Compute null and distinct counts and the total text size in bytes per run and non-lineage column."""
    text_bytes = sum_or_zero(octet_length("value") * col("occurrences")).alias(
        "text_bytes"
    )
    profile_df = _aggregate_column_stats(
        raw_df, count("value").alias("distinct_count"), text_bytes
    )
    return profile_df.select(lit(dataset.name).alias("dataset"), "*")


def sample_duplicate_keys(
    df: DataFrame, keys: Sequence[str] = RAW_CHARGE_KEY, n: int = 10
) -> DataFrame:
    """Return the first ``n`` duplicate keys in key order, as a post-load spot check."""
    return find_duplicate_keys(df, keys).orderBy(*keys).limit(n)


def find_conflicting_keys(raw_df: DataFrame) -> DataFrame:
    """Return the charge keys duplicated within a run, with their counts of distinct row versions and loads.

    Keys with a null component are ignored. The table is scanned once and rows are compared by hash. Exact duplicates
    are aggregated first, which also reduces skew from hot keys.
    """
    non_null_df = raw_df.dropna(subset=RAW_CHARGE_KEY)
    versions_df = non_null_df.groupBy(
        *RAW_CHARGE_KEY, row_digest(*INPATIENT.columns)
    ).agg(
        count("*").alias("copies"), sort_array(collect_set("_loaded_at")).alias("loads")
    )
    key_stats_df = versions_df.groupBy(*RAW_CHARGE_KEY).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("versions"),
        (count("*") > 1).alias("conflicting"),
        size(array_distinct(flatten(collect_set("loads"))))
        .cast("bigint")
        .alias("loads"),
    )
    return key_stats_df.filter("row_count > 1")
