"""Diff a landed rerun against its stored run, since matching row counts do not rule out corrections."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from chargemart.datasets import DATASETS, LANDED_FILES, RUN_KEY, Dataset
from chargemart.ingest.audit import audit_folders
from chargemart.ingest.records import is_page, parse_page_rows
from chargemart.operators.joins import join_lookup
from chargemart.operators.runs import filter_by_dataset, filter_by_runs, list_runs
from chargemart.quality.loads import read_lineage
from chargemart.session import checkpoint
from chargemart.sources.lake import Lake
from chargemart.sources.scratch import stored


def _normalize_for_diff(df: DataFrame, dataset: Dataset, is_new: bool) -> DataFrame:
    """Project either dataset to a common schema. The join key is a struct so that joins on it are null-safe."""
    drg_code = (
        col("drg_cd") if "drg_cd" in dataset.columns else lit(None).cast("string")
    )
    provider_ccn = col(dataset.provider_column).alias("provider_ccn")
    key = struct(
        lit(dataset.name).alias("dataset"),
        "run_date",
        provider_ccn,
        drg_code.alias("drg_code"),
    )
    return df.select(
        key.alias("key"),
        array(*dataset.columns).alias("values"),
        lit(is_new).alias("is_new"),
    )


def _changed_columns(versions: DataFrame) -> DataFrame:
    """For each key, list in schema order the columns with a value found on only one side of the diff."""
    exploded = versions.select(
        "key", "old_rows", "new_rows", posexplode("values").alias("place", "value")
    )
    on_both_sides = (F.max("old_rows") > 0) & (F.max("new_rows") > 0)
    unmatched = (
        exploded.groupBy("key", "place", "value")
        .agg(on_both_sides.alias("shared"))
        .filter("NOT shared")
    )
    column_names = coalesce(
        *(
            when(col("key.dataset") == d.name, lit(list(d.columns)))
            for d in DATASETS.values()
        )
    )
    changed_names = transform(
        sort_array(collect_set("place")), lambda index: column_names[index]
    )
    return unmatched.groupBy("key").agg(
        array_join(changed_names, ",").alias("changed_columns")
    )


def preview_reruns(lake: Lake) -> DataFrame:
    """Return each hospital (and DRG, if any) whose rows differ between a stored run and its parseable landed pages.

    Rows are compared as exact strings, and duplicate counts must match. ``changed_columns`` is set when both sides
    have rows, and ``loadable`` indicates whether the run would pass its audit.
    """
    landed_files = lake.read(LANDED_FILES)
    runs = list_runs(filter_by_runs(read_lineage(lake), list_runs(landed_files)))
    files = filter_by_runs(landed_files, runs)
    diff_inputs = []
    for dataset in DATASETS.values():
        raw = lake.read_or_empty(dataset.table).withColumns(
            {"dataset": lit(dataset.name), "run_date": "_run_date"}
        )
        records = parse_page_rows(
            filter_by_dataset(files, dataset.name).filter(is_page()),
            dataset,
            ["run_date"],
        )
        diff_inputs += [
            _normalize_for_diff(filter_by_runs(raw, runs), dataset, False),
            _normalize_for_diff(records, dataset, True),
        ]

    old_rows = col("old_rows")
    new_rows = col("new_rows")
    counts = count_if(~col("is_new")).alias("old_rows"), count_if("is_new").alias(
        "new_rows"
    )
    versions = stored(
        reduce(DataFrame.union, diff_inputs).groupBy("key", "values").agg(*counts)
    )
    totals = F.sum(old_rows).alias("old_rows"), F.sum(new_rows).alias("new_rows")
    changed_keys = (
        versions.groupBy("key")
        .agg(*totals, bool_or(old_rows != new_rows).alias("differs"))
        .filter("differs")
    )
    change_type = (
        when(old_rows == 0, "added").when(new_rows == 0, "removed").otherwise("changed")
    )
    changes = checkpoint(changed_keys.withColumn("change_type", change_type))

    is_changed = col("change_type") == "changed"
    column_diffs = _changed_columns(
        join_lookup(
            versions, changes.filter(is_changed).select("key"), ["key"], "left_semi"
        )
    )
    changed_columns = when(is_changed, coalesce("changed_columns", lit(""))).alias(
        "changed_columns"
    )
    diff_df = changes.join(column_diffs, "key", "left").select(
        "key.*", "change_type", old_rows, new_rows, changed_columns
    )
    audit_results = (
        audit_folders(files)
        .groupBy(*RUN_KEY)
        .agg(bool_and(col("status") == "ok").alias("loadable"))
    )
    return join_lookup(diff_df, audit_results, RUN_KEY)
