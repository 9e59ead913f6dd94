"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from chargemart.analytics import queries as analytics
from chargemart.ingest import queries as ingest
from chargemart.learning import queries as learning
from chargemart.plans import queries as plans
from chargemart.quality import queries as quality
from chargemart.streaming import queries as streaming
from chargemart.warehouse import queries as warehouse

# The public functions of each package's ``queries`` module. Each takes a SparkSession and the input data directory.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (ingest, warehouse, plans, quality, analytics, streaming, learning)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def summary(name: str) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]


def writes_tables(name: str) -> bool:
    """Return whether the query writes tables, as indicated by an ``out_dir`` parameter."""
    return "out_dir" in inspect.signature(QUERIES[name]).parameters
