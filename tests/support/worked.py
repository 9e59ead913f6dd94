"""Helpers for running a query on a few rows and comparing the result with hand-computed values."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date
from decimal import Decimal

from chargemart.catalog import QUERIES
from chargemart.datasets import API_RESPONSES, HOSPITAL_INFO, INPATIENT, LANDED_FILES
from chargemart.sources.lake import Lake
from tests.support.rows import add_file

_TABLES = {
    "charges": INPATIENT.table,
    "hospitals": HOSPITAL_INFO.table,
    "files": LANDED_FILES,
    "responses": API_RESPONSES,
}


def _normalize_value(value):
    """Convert decimals and dates to strings for exact comparison, and round doubles to nine decimal places."""
    return (
        str(value)
        if isinstance(value, (Decimal, date))
        else round(value, 9) if isinstance(value, float) else value
    )


def run_query_on_tables(
    lake: Lake, name: str, *columns: str, **tables: Iterable[Mapping]
) -> Counter:
    """Run a query and return its rows as a multiset, selecting ``columns`` if given. Omitted tables are empty."""
    for alias, table in _TABLES.items():
        add_file(lake.root, table, tables.get(alias, []))
    return rows(*QUERIES[name](lake.spark, lake.root).select(*columns or "*").collect())


def rows(*records: tuple) -> Counter:
    return Counter(tuple(map(_normalize_value, row)) for row in records)
