"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than the context window are split, into full windows and a remainder (Ding et al., "Fewer
Truncations Improve Language Modeling", 2024). The chunks are hash-partitioned into groups of bounded size. Within a
group, each chunk, longest first, is assigned to the open sequence with the smallest remaining capacity that fits it.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    lit,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)

from chargemart.llm.arrays import Batches, split_bytes, concat_ranges, slice_batches
from chargemart.llm.documents import salt_skewed_texts
from chargemart.llm.tokenizer import SLICE_BYTES, Encoder, load_once_per_worker

_TOKEN_ID_DTYPE = np.dtype("<u4")


class OpenSequences:
    """Partially filled sequences, indexed by remaining capacity in a segment tree for best-fit lookup."""

    def __init__(self, window: int):
        self._window, self._opened = window, 0
        self._leaves = 1 << window.bit_length()
        self._occupied = bytearray(2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._occupied[node] = bool(self._with_room[capacity])
        while node := node // 2:
            self._occupied[node] = (
                self._occupied[2 * node] | self._occupied[2 * node + 1]
            )

    def _least_room(self, length: int) -> int | None:
        """Return the smallest remaining capacity that fits ``length``, or None if there is none.

        Ascends to the first occupied subtree at or to the right of ``length``, then descends to its leftmost occupied
        leaf.
        """
        node = self._leaves + length
        while not self._occupied[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._occupied[2 * node] else 2 * node + 1
        return node - self._leaves

    def place(self, length: int) -> tuple[int, int]:
        """Add a chunk, opening a new sequence if it fits in none, and return its sequence index and offset."""
        if capacity := self._least_room(length):
            sequence = self._with_room[capacity].pop()
            self._refresh(capacity)
        else:
            sequence, capacity = self._opened, self._window
            self._opened += 1
        if capacity > length:
            self._with_room[capacity - length].append(sequence)
            self._refresh(capacity - length)
        return sequence, self._window - capacity


def _split_into_chunks(
    docs: DataFrame, window: int, end_id: int, tokenizer_path: str | None
) -> DataFrame:
    get_encoder = load_once_per_worker(docs.sparkSession, tokenizer_path, Encoder)

    def tokenize_and_chunk(batches: Batches) -> Batches:
        for batch in slice_batches(batches, SLICE_BYTES):
            ids, offsets = get_encoder().encode(batch["text"], end_id)
            doc_tokens = np.diff(offsets)
            chunk_counts = -(-doc_tokens // window)
            row_indices = np.repeat(np.arange(batch.num_rows), chunk_counts)
            starts = window * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            bounds = np.append(offsets[row_indices] + starts, len(ids))
            id_bytes = split_bytes(
                ids.astype(_TOKEN_ID_DTYPE, copy=False),
                bounds * _TOKEN_ID_DTYPE.itemsize,
            ).cast(pa.binary())
            columns = {
                "start": starts,
                "length": np.diff(bounds),
                "doc_tokens": doc_tokens[row_indices],
                "ids": id_bytes,
            }
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in ("doc_id", "share")}
                | columns
            )

    schema = "doc_id bigint, share bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    chunks = salt_skewed_texts(docs).mapInArrow(tokenize_and_chunk, schema)
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
        "share",
    )


def _pack_best_fit(chunks: DataFrame, window: int, n_groups: int) -> DataFrame:
    def assign_sequences(batches: Batches) -> Batches:
        current_group = sequences = None
        for batch in batches:
            assignments = []
            for group, length in zip(
                batch["group"].to_pylist(), batch["length"].to_pylist(), strict=True
            ):
                if group != current_group:
                    current_group = group
                    sequences = OpenSequences(window)
                sequence, offset = sequences.place(length)
                assignments.append((sequence * n_groups + group, offset))
            sequence_ids, offsets = np.array(assignments, np.int64).reshape(-1, 2).T
            assigned = batch.drop_columns("group").append_column(
                "sequence_id", pa.array(sequence_ids)
            )
            yield assigned.append_column("offset", pa.array(offsets))

    chunk_key = ["doc_id", "start", "ids_crc32", "doc_tokens"]
    bucketed = chunks.withColumn(
        "group", pmod(xxhash64(*chunk_key, "share"), lit(n_groups))
    ).drop("share")
    sorted_chunks = bucketed.repartition("group").sortWithinPartitions(
        "group", desc("length"), *chunk_key
    )
    return sorted_chunks.mapInArrow(
        assign_sequences,
        f"{bucketed.drop('group').schema.toDDL()}, sequence_id bigint, offset bigint",
    )


def pack_documents(
    docs: DataFrame,
    window: int = 2048,
    end_id: int = 1,
    tokenizer_path: str | None = None,
    group_docs: int = 4096,
    with_ids: bool = True,
) -> DataFrame:
    """Pack all tokens of ``docs`` into sequences of at most ``window`` tokens, and return one row per chunk.

    Each chunk has ``doc_id``, its ``start`` in the document, ``length``, ``ids_crc32``, the document's ``doc_tokens``,
    ``ids`` as little-endian 32-bit integers, ``sequence_id`` and ``offset``. Sequence ids are unique but not
    consecutive. With ``with_ids=False`` the layout is the same, but no tokens are shuffled. Chunks are packed in groups
    of about ``group_docs`` documents; each group leaves roughly one sequence partially filled.

    Every document ends with ``end_id``, so null or empty text produces one chunk of length 1. Rows with null or
    duplicate ids are packed normally. Ties in length are broken by document id, so the layout is independent of
    partitioning, unless an id has too many rows for one task and is salted. Other columns are ignored, and empty input
    produces an empty result.
    """
    chunks = _split_into_chunks(docs, window, end_id, tokenizer_path)
    n_groups = max(1, math.ceil(docs.count() / group_docs))
    return _pack_best_fit(chunks if with_ids else chunks.drop("ids"), window, n_groups)


def assemble_sequences(
    chunks: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into rows of ``sequence_id``, ``doc_ids``, ``offsets``, ``n_tokens`` and ``ids``.

    ``ids`` is padded to ``window`` tokens, unless the sequence length is already a power of two.
    """
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    n_bytes = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window).cast("int")
        * _TOKEN_ID_DTYPE.itemsize
    )
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        "n_tokens",
        rpad(ids, n_bytes, lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes())).alias(
            "ids"
        ),
    )
