"""Near-duplicate detection with SimHash (Charikar, 2002), linking fingerprints within a small Hamming distance.

The search reads texts once and never shuffles them. Identical fingerprints are deduplicated before the trie join.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct

from chargemart.llm.arrays import Batches, Words, concat_ranges, slice_batches
from chargemart.llm.documents import (
    ROW_KEY,
    to_keyed_rows,
    row_key_columns,
    select_texts,
    deduplicate_by_key,
)
from chargemart.llm.groups import min_per_component
from chargemart.llm.hamming_join import find_hamming_edges
from chargemart.operators.joins import salted_join
from chargemart.session import checkpoint

_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in over half of the XXH64 hashes of its lowercased word shingles."""
    words = Words(pc.ascii_lower(texts))
    shingle_sizes = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    starts = concat_ranges(words.first, shingle_counts)
    shingles = words.phrases(starts, starts + np.repeat(shingle_sizes, shingle_counts))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
    )

    bin_offsets = np.repeat(256 * np.arange(len(texts)), shingle_counts)
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        for byte in hashes[:, None].view("u1").T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Batches:
    for batch in slice_batches(batches):
        yield batch.drop_columns("text").append_column(
            "node", pa.array(compute_fingerprints(batch["text"], shingle_words))
        )


def _with_component_min(
    docs: DataFrame, rank: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, key, fingerprint (``node``) and the minimum ``rank`` in its component (``least``)."""
    keyed = select_texts(docs).select("doc_id", *row_key_columns(), "text")
    schema = "doc_id bigint, id_key bigint, text_key bigint, node bigint"
    fingerprints = checkpoint(
        keyed.mapInArrow(
            partial(_fingerprint_batches, shingle_words=shingle_words), schema
        )
    )
    nodes = checkpoint(
        fingerprints.groupBy("node").agg(
            F.min(rank).alias("least"), count("*").alias("copies")
        )
    )
    linked_nodes = min_per_component(nodes, find_hamming_edges(nodes, max_distance))
    duplicate_nodes = linked_nodes.union(
        nodes.filter("copies > 1").select("node", "least")
    )
    min_ranks = checkpoint(
        duplicate_nodes.groupBy("node").agg(F.min("least").alias("least"))
    )
    return salted_join(fingerprints, min_ranks, ["node"], "left").withColumn(
        "least", coalesce("least", rank)
    )


def simhash_components(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, signed 64-bit ``fingerprint`` and ``component_id``, the minimum id in its component.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a shingle forms one shingle.
    Null, empty and blank texts have fingerprint 0, which is matched like any other. Tied bits are 0. Texts are never
    truncated. Every input row produces a result. ``component_id`` is null only if all ids in the component are null,
    and a duplicate id does not merge the components of different texts. Other columns are ignored, and empty input
    produces empty output.
    """
    labelled = _with_component_min(docs, col("doc_id"), shingle_words, max_distance)
    return labelled.select(
        "doc_id", col("node").alias("fingerprint"), col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row of ``docs``, with all its columns, from each of the :func:`simhash_components`.

    The row with the lowest id is kept, with nulls ordered last. Ties between rows with the same id are broken by content.
    """
    rank = struct(isnull("doc_id").alias("unnamed"), *ROW_KEY)
    kept_keys = (
        _with_component_min(docs, rank, shingle_words, max_distance)
        .filter(col("least") == rank)
        .select(*ROW_KEY)
    )
    return (
        deduplicate_by_key(to_keyed_rows(docs))
        .join(kept_keys.distinct(), ROW_KEY, "left_semi")
        .select("row.*")
    )
