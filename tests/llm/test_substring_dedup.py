"""Test that De Bruijn graph compaction removes exactly the same words as brute-force n-gram counting."""

from __future__ import annotations

import random

import pytest

from chargemart.llm import queries
from chargemart.llm.substring_dedup import remove_repeated_spans
from chargemart.session import overriding
from tests.llm.brute_force import (
    assert_rows,
    split_on_whitespace,
    digest,
    remove_repeated_windows,
)
from tests.llm.corpora import documents_df, documents_table, generate_text, write_lake
from tests.support.settings import LARGE_DATA_SETTINGS


def assert_matches_brute_force(spark, texts: list[str], window: int) -> None:
    rows = list(enumerate(texts))
    result = remove_repeated_spans(documents_df(spark, rows), window).collect()
    assert sorted(
        (row.doc_id, row.n_words, split_on_whitespace(row.text)) for row in result
    ) == remove_repeated_windows(rows, window)


def test_report_matches_brute_force(spark, tmp_path, rows):
    report_df = queries.repeated_spans(
        spark, write_lake(tmp_path, documents=documents_table(rows))
    )
    expected = [
        (doc_id, n, n - len(retained), digest(" ".join(retained)))
        for doc_id, n, retained in remove_repeated_windows(rows, 35)
    ]
    assert_rows(report_df, expected)


@pytest.mark.parametrize(("window", "alphabet"), [(2, 60), (5, 5), (14, 2)])
def test_graphs_with_many_branches_and_cycles(spark, window, alphabet):
    rng = random.Random(window)
    texts = [
        " ".join(str(rng.randrange(alphabet)) for _ in range(rng.randrange(80)))
        for _ in range(100)
    ]
    assert_matches_brute_force(spark, [*texts, "x y z " * 30], window)


def test_passage_shared_by_most_documents_without_broadcast_joins(spark):
    rng = random.Random(1)
    passage = generate_text(0, 120).split()
    excerpts = [
        " ".join(passage[rng.randrange(60) : rng.randrange(60, 121)])
        for _ in range(150)
    ]
    texts = [
        f"{generate_text(i, i % 3 * 20)} {excerpt} {generate_text(-i, i % 2 * 20)}"
        for i, excerpt in enumerate(excerpts, 1)
    ]
    with overriding(spark, LARGE_DATA_SETTINGS):
        assert_matches_brute_force(spark, texts, 35)


def test_reports_removed_spans_and_preserves_other_whitespace(spark):
    rows = [
        (1, "Top\n\na b c  d\te\nf g h"),
        (2, "a\nb c"),
        (3, " f g h a b"),
        (4, "b c"),
    ]
    deduplicated_df = remove_repeated_spans(documents_df(spark, rows), 3)
    result = {
        row.doc_id: (row.text, row.removed_spans) for row in deduplicated_df.collect()
    }
    assert result == {
        1: ("Top\n\nd\te\n", [(1, 4), (6, 9)]),
        2: ("", [(0, 3)]),
        3: (" a b", [(0, 3)]),
        4: ("b c", []),
    }
