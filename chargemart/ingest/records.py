"""Parse JSON pages into rows of string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    explode,
    flatten,
    format_string,
    get,
    lit,
    lower,
    map_keys,
    map_values,
    posexplode,
    transform,
)

from chargemart.datasets import DATASETS, LINEAGE_COLUMNS, RUN_KEY, Dataset
from chargemart.functions.expressions import any_of, reused
from chargemart.functions.json_pages import parse_page_records, verbatim_records
from chargemart.operators.runs import filter_by_dataset

MANIFEST_NAME = "_manifest.json"
# Marker file written instead of the manifest when a scan is incomplete.
UNFINISHED_NAME = "_unfinished.json"


def page_file_name(page_no: Column) -> Column:
    """The file name of a page: ``page_0000.json`` for the first."""
    return format_string("page_%04d.json", page_no)


def is_page() -> Column:
    """Return whether a landed file's name matches ``page_*.json``."""
    file_name = col("file_name")
    return file_name.startswith("page_") & file_name.endswith(".json")


def is_known_field(name: Column) -> Column:
    """Return whether the field ``name`` is a source column of the row's ``dataset``, ignoring case."""
    column = lower(name)
    return any_of(
        (col("dataset") == dataset.name) & column.isin(*dataset.columns)
        for dataset in DATASETS.values()
    )


def distinct_field_names(records: Column) -> Column:
    """Return the distinct field names of a page's records, in their original case."""
    return array_distinct(flatten(transform(records, map_keys)))


def extract_source_fields(files: DataFrame) -> DataFrame:
    """Return each run's lower-cased field names as ``column_name``, excluding those overridden by lineage columns."""
    names = explode(distinct_field_names(parse_page_records(col("file_text")))).alias(
        "name"
    )
    fields = (
        files.filter(is_page())
        .select(*RUN_KEY, names)
        .select(*RUN_KEY, lower("name").alias("column_name"))
    )
    return fields.filter(~col("column_name").isin(*LINEAGE_COLUMNS)).distinct()


@reused
def _get_field(name: str) -> Column:
    return get("_values", array_position("_names", name).cast("int") - 1).alias(name)


def _explode_records(pages: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    records = pages.select(
        *keep_cols,
        posexplode(verbatim_records(col("file_text"))).alias("record_no", "_record"),
    )
    field_arrays = {
        "_names": transform(map_keys("_record"), lower),
        "_values": map_values("_record"),
    }
    return records.withColumns(field_arrays)


def parse_page_rows(
    pages: DataFrame, dataset: Dataset, keep_cols: Sequence[str]
) -> DataFrame:
    """Parse ``file_text`` into one row per record, with ``keep_cols``, ``record_no`` and the dataset's source columns.

    Fields are matched by lower-cased name. Values are kept as raw strings; missing fields and JSON nulls become null.
    """
    return _explode_records(pages, keep_cols).select(
        *keep_cols, "record_no", *map(_get_field, dataset.columns)
    )


def build_raw_rows(files: DataFrame, dataset: Dataset, loaded_at: str) -> DataFrame:
    """Parse the dataset's landed pages into rows for its raw table, including the lineage columns."""
    pages = filter_by_dataset(files, dataset.name).filter(is_page())
    return _explode_records(pages, ["file_name", "run_date"]).select(
        *map(_get_field, dataset.columns),
        col("file_name").alias("_source_file"),
        col("run_date").alias("_run_date"),
        lit(loaded_at).alias("_loaded_at"),
    )
