"""Skew-resistant joins between a large DataFrame and a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from chargemart.functions.expressions import sum_or_zero
from chargemart.session import checkpoint

BROADCAST_BYTES = "spark.chargemart.broadcastBytes"
HOT_KEY_ROWS = "spark.chargemart.hotKeyRows"
_DEFAULTS = {BROADCAST_BYTES: 64 * 1024**2, HOT_KEY_ROWS: 200_000}

_BYTES_PER_FIELD = 16
_NUM_BUCKETS = 65_536


def _get_int_setting(rows: DataFrame, name: str) -> int:
    return int(rows.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def _measure_size_bytes(rows: DataFrame) -> int:
    """Measure the in-memory size of ``rows``, since Spark's estimates from compressed files can be far off."""
    row_bytes = lit(_BYTES_PER_FIELD * len(rows.columns)).cast("bigint")
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += coalesce(octet_length(field.name), lit(0))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += coalesce(octet_length(to_json(field.name)), lit(0))
    return rows.agg(sum_or_zero(row_bytes)).first()[0]


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with few rows per key; ``how`` is inner, left, left_semi or left_anti.

    The lookup is eagerly checkpointed and measured. If it fits in ``spark.chargemart.broadcastBytes``, it is broadcast
    and ``rows`` is not shuffled. Otherwise this falls back to :func:`salted_join`, which scans the keys of ``rows`` an
    extra time, so checkpoint ``rows`` first if it is expensive to compute.
    """
    lookup = checkpoint(lookup)
    if _measure_size_bytes(lookup) <= _get_int_setting(rows, BROADCAST_BYTES):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


class HotKeys:
    """Detect and salt the keys of ``rows`` that are too frequent for a single task.

    Each salt value covers about ``spark.chargemart.hotKeyRows`` rows or more. Keys are counted in 65,536 hash buckets,
    which bounds the size of both the count's shuffle and the broadcast of its result.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        typed_keys = (col(key).try_cast(rows.schema[key].dataType) for key in keys)
        self._rows = rows
        self._bucket = pmod(xxhash64(*typed_keys), lit(_NUM_BUCKETS))
        bucket_counts = checkpoint(rows.groupBy(self._bucket.alias("_bucket")).count())
        total_rows, max_bucket_rows = bucket_counts.agg(
            sum_or_zero("count"), F.max("count")
        ).first()
        rows_per_salt = max(
            total_rows // _NUM_BUCKETS, _get_int_setting(rows, HOT_KEY_ROWS)
        )
        self.exist = bool(total_rows) and max_bucket_rows >= 2 * rows_per_salt
        self._hot = bucket_counts.select(
            "_bucket", floor(col("count") / rows_per_salt).alias("_pieces")
        ).filter("_pieces > 1")

    def _with_piece(self, df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_bucket", self._bucket).join(
            broadcast(self._hot), "_bucket", "left"
        )
        return joined.select(*df.columns, salt.alias("_piece"))

    def cut(self) -> DataFrame:
        """Return the rows with a ``_piece`` salt column: 0 for a regular key, and 1 or greater for a hot key.

        The salt is derived from the row's position, so identical rows are spread out too. Each partition is sorted
        first to keep positions deterministic across task retries.
        """
        sorted_rows = self._rows.sortWithinPartitions(*self._rows.columns)
        salt = coalesce(pmod(xxhash64("_position"), "_pieces") + 1, lit(0))
        numbered = sorted_rows.withColumn("_position", monotonically_increasing_id())
        return self._with_piece(numbered, salt).drop("_position")

    def copied(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row of ``lookup`` once per salt value (``_piece``) of its key."""
        return self._with_piece(
            lookup, explode(coalesce(sequence(lit(1), "_pieces"), array(lit(0))))
        )


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a sort-merge join that salts the :class:`HotKeys` of ``rows`` and replicates only their lookup rows."""
    hot_keys = HotKeys(rows, keys)
    if not hot_keys.exist:
        return rows.join(lookup.hint("merge"), list(keys), how)
    return (
        hot_keys.cut()
        .join(hot_keys.copied(lookup).hint("merge"), [*keys, "_piece"], how)
        .drop("_piece")
    )
