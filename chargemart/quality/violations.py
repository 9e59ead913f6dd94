"""Queries for finding the rows and values that fail data tests."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from chargemart.functions.expressions import sum_or_zero
from chargemart.functions.labels import repaired_ccn
from chargemart.operators.per_key import count_per_key, find_duplicate_keys
from chargemart.quality.rules import Rule
from chargemart.warehouse.staging import StagingSpec


def _explode_violations(
    df: DataFrame, checks: Iterable[tuple[Column, str, Column]]
) -> DataFrame:
    """Return one row per input row and failed check, with the check's ``column_name`` and ``bad_value``.

    Each check is a tuple of (violation condition, column name, value to report).
    """
    check_structs = (
        struct(
            condition.alias("_found"),
            lit(column).alias("column_name"),
            value.alias("bad_value"),
        )
        for condition, column, value in checks
    )
    return df.select("*", inline(array(*check_structs))).filter("_found").drop("_found")


def find_failing_rows(
    df: DataFrame, rules: Sequence[Rule], value_type: str = "string"
) -> DataFrame:
    """Return one row per row-level rule violation, with its ``column_name`` and ``bad_value``, in a single scan."""

    def build_check(rule: Rule) -> tuple[Column, str, Column]:
        is_violation = rule.condition()
        return (
            is_violation,
            rule.column,
            when(is_violation, col(rule.column).try_cast(value_type)),
        )

    return _explode_violations(df, map(build_check, rules))


def find_failing_values(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule], value_col: str
) -> DataFrame:
    """Return values that violate value-level rules, as strings in ``value_col``, with their table, column and count."""

    def select_violations(rule: Rule) -> DataFrame:
        return rule.violations(tables[rule.table]).select(
            lit(rule.table).alias("table_name"),
            lit(rule.column).alias("column_name"),
            col(rule.column).cast("string").alias(value_col),
            "occurrences",
        )

    return reduce(DataFrame.union, map(select_violations, rules))


def find_unparseable_values(raw_df: DataFrame, staging_spec: StagingSpec) -> DataFrame:
    """Return the raw values that cannot be parsed, exactly as stored, with counts per column and run."""
    checks = (
        (~is_parseable, column, col(column))
        for column, is_parseable in staging_spec.number_tests().items()
    )
    unparseable_df = _explode_violations(
        raw_df.filter(~staging_spec.is_usual()), checks
    ).select(
        lit(staging_spec.dataset.table).alias("table_name"),
        "column_name",
        col("_run_date").alias("run_date"),
        col("bad_value").alias("raw_value"),
    )
    return count_per_key(unparseable_df, unparseable_df.columns, "occurrences")


def measure_dimension_fanout(
    fact_df: DataFrame, dimensions: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Return duplicate dimension keys, with the extra rows and discharges caused by join fan-out.

    ``dimensions`` maps each name to its table and key column. The fact table is scanned once for all dimensions.
    """
    join_keys = ["dimension", "key_value"]
    duplicate_key_dfs = (
        find_duplicate_keys(
            dim_df.select(lit(name), column).toDF(*join_keys), join_keys
        )
        for name, (dim_df, column) in dimensions.items()
    )
    foreign_keys = [col(column).alias(name) for name, (_, column) in dimensions.items()]
    fact_totals_df = (
        fact_df.unpivot("total_discharges", foreign_keys, *join_keys)
        .groupBy(*join_keys)
        .agg(
            count("*").alias("fact_rows"),
            sum_or_zero("total_discharges").alias("discharges"),
        )
    )
    extra_copies = col("row_count") - 1
    return fact_totals_df.join(
        reduce(DataFrame.union, duplicate_key_dfs), join_keys
    ).select(
        *join_keys,
        col("row_count").alias("dimension_rows"),
        "fact_rows",
        (col("fact_rows") * extra_copies).alias("extra_rows"),
        (col("discharges") * extra_copies).alias("extra_discharges"),
    )


def find_malformed_provider_keys(
    charges_df: DataFrame, hospitals_df: DataFrame
) -> DataFrame:
    """Return the CCNs in staged charges that match a hospital only after normalizing spaces and leading zeros.

    All other joins match keys exactly, so each of these CCNs appears as an extra hospital with no rating.
    """
    provider_totals_df = charges_df.groupBy("provider_ccn").agg(
        count("*").alias("charge_rows"),
        sum_or_zero("total_discharges").alias("total_discharges"),
    )
    hospital_lookup_df = hospitals_df.select(
        col("provider_ccn").alias("listed_ccn"), "hospital_name"
    )
    return (
        provider_totals_df.withColumn("listed_ccn", repaired_ccn(col("provider_ccn")))
        .filter("listed_ccn != provider_ccn")
        .join(hospitals_df, "provider_ccn", "left_anti")
        .join(hospital_lookup_df, "listed_ccn")
        .select(
            "provider_ccn",
            "listed_ccn",
            "hospital_name",
            "charge_rows",
            "total_discharges",
        )
    )
