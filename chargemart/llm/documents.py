"""Helpers for reading a document table and joining operator results back to its rows.

Operators read only ``doc_id`` and ``text``, so other input columns cannot collide with their internal ones. Null text
is treated as empty. Ids should be unique and non-null, but this is not required: each row is treated as a separate
document, and the join key is its id plus a 64-bit hash of its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from chargemart.operators.joins import HotKeys

ROW_KEY = ["id_key", "text_key"]


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the full, sanitized ``text``."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )


def salt_skewed_texts(docs: DataFrame) -> DataFrame:
    """Return :func:`select_texts` with a salt column, ``share``, that splits ids with too many rows for one task.

    The salt is 0 for all other ids. Shuffling on it distributes even identical rows. Skew detection reads only the ids.
    """
    texts = select_texts(docs)
    hot_ids = HotKeys(texts, ["doc_id"])
    salted = hot_ids.cut() if hot_ids.exist else texts.withColumn("_piece", lit(0))
    return salted.select("doc_id", "text", col("_piece").cast("bigint").alias("share"))


def id_key() -> Column:
    """Return ``doc_id`` as a null-safe join key, replacing null with a sentinel value."""
    return coalesce(col("doc_id").cast("bigint"), lit(-(2**63))).alias("id_key")


def row_key_columns() -> list[Column]:
    """Return the column expressions for ``ROW_KEY``."""
    return [id_key(), xxhash64(sanitize_text()).alias("text_key")]


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``ROW_KEY`` and a ``row`` struct that nests all columns of ``docs`` to avoid name collisions."""
    return docs.select(*row_key_columns(), struct("*").alias("row"))


def deduplicate_by_key(keyed_rows: DataFrame) -> DataFrame:
    """Keep one row per key from :func:`to_keyed_rows` output. Tasks deduplicate locally before the shuffle."""
    window_spec = Window.partitionBy(*ROW_KEY).orderBy(
        to_json(col("row").dropFields("text"))
    )
    return (
        keyed_rows.withColumn("place", row_number().over(window_spec))
        .filter("place = 1")
        .drop("place")
    )
