"""Test that token ids round-trip losslessly through grammar compression and shard files."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pytest

from chargemart.llm import queries
from chargemart.llm.grammar import Grammar
from chargemart.llm.token_shards import Shard, read_token_shards, write_token_shards
from tests.llm.brute_force import assert_rows
from tests.llm.corpora import documents_df, documents_table, generate_text, write_lake

RNG = np.random.default_rng(0)
SEQUENCES = {
    "one id": [7],
    "a run": [3] * 1001,
    "a period": [1, 2, 3] * 700,
    "few ids": RNG.integers(0, 3, 5000),
    "skewed ids": RNG.zipf(1.3, 50_000) % 50_000,
    "more ids than 16 bits hold": np.tile(RNG.permutation(70_000), 6),
}


def as_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", SEQUENCES)
def test_any_range_can_be_expanded(name):
    ids = np.array(SEQUENCES[name], np.uint32)
    grammar = Shard.from_bytes(Shard.of([(1, ids)]).to_bytes()).grammar
    assert len(grammar) == len(ids)
    ranges = np.sort(np.random.default_rng(1).integers(0, len(ids) + 1, (20, 2)))
    for start, end in [(0, len(ids)), (0, 0), (len(ids), len(ids)), *ranges]:
        assert np.array_equal(grammar.expand(start, end), ids[start:end])


def test_most_frequent_pair_takes_priority_when_pairs_overlap():
    grammar = Grammar.of(np.array([0, 1, 2] * 5 + [1, 2, 3, 1, 2, 4], np.uint32))
    assert grammar.rules.tolist() == [[1, 2], [0, 5]]
    assert grammar.lengths[5:].tolist() == [2, 3]
    assert grammar.sequence.tolist() == [6] * 5 + [5, 3, 5, 4]


@pytest.mark.parametrize("name", ["a run", "a period"])
def test_repetition_compresses_to_a_few_symbols(name):
    grammar = Grammar.of(np.array(SEQUENCES[name], np.uint32))
    assert len(grammar.sequence) + grammar.rules.size < 50


def test_corrupted_shard_is_rejected():
    serialized = Shard.of([(1, np.arange(50, dtype=np.uint32))]).to_bytes()
    # Deliberately corrupted test inputs: truncated, one byte overwritten, and empty.
    for corrupted in (
        serialized[:-9],
        serialized[:60] + b"\xff" + serialized[61:],
        b"",
    ):
        with pytest.raises(ValueError, match="damaged"):
            Shard.from_bytes(corrupted)


def test_report_reads_shard_files_in_doc_id_order(spark, tmp_path, rows, encode):
    lake = write_lake(tmp_path, documents=documents_table(rows))
    report_df = queries.sharded_tokens(spark, lake, str(tmp_path / "out"))
    encoded = [(doc_id, [*encode(text), 2]) for doc_id, text in rows]
    assert_rows(
        report_df.drop("start"),
        [(doc_id, len(ids), zlib.crc32(as_bytes(ids))) for doc_id, ids in encoded],
    )

    sorted_rows = report_df.orderBy("doc_id", "start").collect()
    assert [row.start + row.n_tokens for row in sorted_rows] == list(
        accumulate(row.n_tokens for row in sorted_rows)
    )
    assert bool(list((tmp_path / "out").glob("*.rpg"))) == bool(rows)


def test_range_read_skips_shards_outside_doc_id_range(spark, tmp_path, encode):
    rows = [
        (None, "unnamed"),
        *((doc_id, generate_text(doc_id, 40)) for doc_id in range(100, 0, -2)),
    ]
    shards = write_token_shards(
        documents_df(spark, rows), str(tmp_path), shard_tokens=500, file_bytes=5000
    ).collect()
    assert len(shards) > len({shard.file for shard in shards}) > 1
    for shard in shards:
        if shard.first_doc_id > 30:
            with (tmp_path / shard.file).open("r+b") as file:
                file.seek(shard.offset)
                file.write(bytes(shard.n_bytes))
    expected = [
        (doc_id, as_bytes([*encode(generate_text(doc_id, 40)), 2]))
        for doc_id in range(4, 31, 2)
    ]
    assert_rows(
        read_token_shards(spark, str(tmp_path), between=(3, 30)).select(
            "doc_id", "ids"
        ),
        expected,
    )
