"""Test that packing keeps every token exactly once, fills sequences tightly and is independent of partitioning."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest

from chargemart.llm import queries
from chargemart.llm.packing import OpenSequences, assemble_sequences, pack_documents
from tests.llm.corpora import documents_df, documents_table, write_lake
from tests.support.comparing import assert_same_rows


@pytest.mark.parametrize("window", [1, 7, 64, 100])
def test_open_sequences_selects_best_fit(window):
    rng = random.Random(window)
    sequences = OpenSequences(window)
    used_tokens = Counter()
    for length in (rng.randint(1, window) for _ in range(500)):
        best_fit_offset = max(
            (used for used in used_tokens.values() if used + length <= window),
            default=0,
        )
        sequence, offset = sequences.place(length)
        assert offset == used_tokens[sequence] == best_fit_offset
        used_tokens[sequence] += length


def test_every_token_is_packed_once_without_gaps(spark, tmp_path, rows, encode):
    layout_df = queries.packing_layout(
        spark, write_lake(tmp_path, documents=documents_table(rows))
    )
    chunks = layout_df.orderBy("sequence_id", "offset").collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*encode(text), 1], "<u4")
        for start in range(0, len(ids), 2048):
            chunk_ids = ids[start : start + 2048]
            expected[
                doc_id, start, len(chunk_ids), zlib.crc32(chunk_ids), len(ids)
            ] += 1
    assert Counter(tuple(chunk)[:5] for chunk in chunks) == expected

    sequences = [
        list(group) for _, group in groupby(chunks, lambda chunk: chunk.sequence_id)
    ]
    for sequence in sequences:
        *offsets, total = accumulate((chunk.length for chunk in sequence), initial=0)
        assert [chunk.offset for chunk in sequence] == offsets and total <= 2048
    assert len(sequences) <= 1.01 * sum(chunk.length for chunk in chunks) / 2048 + 1


def test_groups_have_disjoint_sequences_and_are_independent_of_partitioning(
    spark, sample_rows
):
    docs_df = documents_df(spark, sample_rows[:300])
    packed_df = pack_documents(docs_df, window=256, group_docs=40)
    assert_same_rows(
        packed_df, pack_documents(docs_df.repartition(7), window=256, group_docs=40)
    )
    assert (
        packed_df.groupBy("sequence_id")
        .sum("length")
        .filter("`sum(length)` > 256")
        .isEmpty()
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark, encode):
    (token_id,) = encode(" a")
    rows = [(1, " a" * 19), (2, " a" * 9), (3, " a" * 7), (4, " a" * 12), (5, None)]
    sequences = assemble_sequences(
        pack_documents(documents_df(spark, rows), window=16), window=16, pad_id=9
    ).collect()
    assert sorted(
        (row.doc_ids, row.offsets, np.frombuffer(row.ids, "<u4").tolist())
        for row in sequences
    ) == [
        ([1], [0], [token_id] * 16),
        (
            [2, 1, 5],
            [0, 10, 14],
            [*[token_id] * 9, 1, token_id, token_id, token_id, 1, 1, 9],
        ),
        ([3], [0], [*[token_id] * 7, 1]),
        ([4], [0], [*[token_id] * 12, 1, 9, 9, 9]),
    ]
