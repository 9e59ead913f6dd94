"""Tests that the memoising encoder and prefix token counts match the tokenizer library."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from chargemart.llm import queries, tokenizer
from chargemart.llm.token_counts import (
    PrefixCounter,
    count_prefix_tokens,
    longest_prefix_within,
    tokens_in_prefix,
    truncate_to_budget,
)
from chargemart.llm.tokenizer import Encoder
from tests.llm.brute_force import assert_rows
from tests.llm.corpora import documents_df, documents_table, write_lake

# Fragments that combine into edge cases for the pre-tokenizer's split regex.
FRAGMENTS = [
    *[
        "a",
        "r",
        "e",
        "the",
        "ing",
        "é",
        "日本",
        "😀",
        "1",
        "22",
        "'",
        "'re",
        "'ll",
        ".",
        "!",
        "<|",
        "<|endoftext|>",
    ],
    *[" ", "  ", "\n", "\t", "\r\n", "\x85", "\xa0", " ", "　", "\x1c", "\x00"],
]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(count)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(count)]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("memo_bytes", [2_000, 2**26])
def test_encoder_matches_library_token_ids(
    tokenizer_dir, monkeypatch, file, memo_bytes
):
    monkeypatch.setattr(tokenizer, "_MEMO_BYTES", memo_bytes)
    encoder = Encoder((tokenizer_dir / file).read_text())
    for texts in (
        generate_edge_case_texts(10),
        [""],
        generate_edge_case_texts(1500),
        generate_edge_case_texts(1400),
    ):
        ids, offsets = encoder.encode(pa.array(texts), end_id=2)
        for text, start, end in zip(texts, offsets, offsets[1:], strict=False):
            assert ids[start:end].tolist() == [
                *encoder.library.encode(text, add_special_tokens=False).ids,
                2,
            ]


def test_prefix_counts_match_encoding_each_prefix(tokenizer_dir, encode):
    texts = [
        *generate_edge_case_texts(1500),
        "=" * 300,
        " " * 100 + "x",
        "supercalifragilistic" * 10,
    ]
    prefix_counts = PrefixCounter(
        (tokenizer_dir / "byte_bpe_50k.json").read_text()
    ).tables(pa.array(texts))
    for text, counts in zip(texts, prefix_counts.to_pylist(), strict=True):
        assert counts == [len(encode(text[:end])) for end in range(len(text) + 1)]


def test_prefix_counter_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        PrefixCounter((tokenizer_dir / "word_bpe_49k.json").read_text())


def test_token_budget_report_counts_full_texts(spark, tmp_path, rows, encode):
    report_df = queries.token_budgets(
        spark, write_lake(tmp_path, documents=documents_table(rows))
    )
    counts = [
        (doc_id, len((text or "").encode()), len(encode(text))) for doc_id, text in rows
    ]
    assert_rows(
        report_df.drop("chars_within_limit"), [(*row, row[2] > 512) for row in counts]
    )


def test_budgets_handle_non_monotonic_prefix_counts(spark, encode):
    text = "An extraordinarily long day"
    counts = [len(encode(text[:end])) for end in range(len(text) + 1)]
    assert counts != sorted(counts)
    counts_df = count_prefix_tokens(documents_df(spark, [(1, text)]))

    budgets = range(-1, 7)
    expected = [
        max((end for end, count in enumerate(counts) if count <= budget), default=None)
        for budget in budgets
    ]
    assert (
        list(counts_df.select(*map(longest_prefix_within, budgets)).first()) == expected
    )
    assert list(counts_df.select(*map(tokens_in_prefix, (0, 9, 1000))).first()) == [
        0,
        counts[9],
        counts[-1],
    ]


def test_truncation_keeps_longest_prefix_within_budget(spark, encode):
    rows = list(enumerate(generate_edge_case_texts(100)))
    valid_prefixes = (
        [text[:end] for end in range(len(text) + 1) if len(encode(text[:end])) <= 4]
        for _, text in rows
    )
    expected = [
        (doc_id, prefixes[-1], len(encode(prefixes[-1])))
        for doc_id, prefixes in enumerate(valid_prefixes)
    ]
    assert_rows(truncate_to_budget(documents_df(spark, rows), 4), expected)
