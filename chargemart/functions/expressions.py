"""Column expression helpers that complement ``pyspark.sql.functions``."""

from __future__ import annotations

import operator
from collections.abc import Callable, Hashable, Iterable
from functools import lru_cache, reduce, wraps

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    transform,
    unhex,
)
from pyspark.sql.utils import get_active_spark_context


def reused[Built](build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize an expression builder per SparkContext, since each Column operator requires calls to the JVM."""
    cached = lru_cache(lambda _context, *args: build(*args))

    @wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return cached(get_active_spark_context(), *args)

    return wrapper


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division with SQL ``div``, since ``/`` would cast to double."""
    return call_function("div", dividend, lit(divisor))


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def row_digest(*columns: str) -> Column:
    """Return a 32-byte SHA-256 hash of ``columns`` for comparing rows."""
    string_cols = [col(column).cast("string") for column in columns]
    # Prefix the lengths to keep value boundaries unambiguous and to distinguish null from the empty string.
    lengths = array(*map(octet_length, string_cols)).cast("string")
    return unhex(sha2(concat_ws("", lengths, *string_cols), 256))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once however often ``func`` references it.

    An intermediate column is not enough, since Spark inlines column expressions into filters.
    """
    return transform(array(value), func)[0]
