"""Compare SimHash fingerprints and the trie join with a brute-force all-pairs reference."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from chargemart.llm import queries
from chargemart.llm.hamming_join import find_hamming_edges
from chargemart.llm.simhash import drop_near_duplicates
from chargemart.session import overriding
from chargemart.sources.lake import create_small_df
from tests.llm.brute_force import assert_rows, find_components, simhash_groups
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    documents_df,
    documents_table,
    generate_text,
    write_lake,
)
from tests.support.comparing import as_tuples
from tests.support.settings import LARGE_DATA_SETTINGS


def clustered_fingerprints(budget: int) -> list[int]:
    """Generate chains of fingerprints in which each step has a Hamming distance of ``budget`` or ``budget + 1``."""
    rng = random.Random(budget)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(500):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), budget + rng.randrange(2)))
        )
    return [value - 2**64 * (value >> 63) for value in set(fingerprints)]


def test_report_matches_brute_force(spark, tmp_path, rows):
    report_df = queries.simhash_duplicates(
        spark, write_lake(tmp_path, documents=documents_table(rows))
    )
    assert_rows(report_df, simhash_groups(rows))


@pytest.mark.parametrize(
    ("budget", "task_keys"),
    [(0, 1000), (1, 1000), (4, 1000), (9, 1000), (4, 12), (9, 14)],
)
def test_trie_join_components_match_brute_force(spark, budget, task_keys):
    fingerprints = clustered_fingerprints(budget)
    edges = as_tuples(
        find_hamming_edges(
            create_small_df(spark, zip(fingerprints), "node bigint"), budget, task_keys
        )
    )
    reference_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= budget
    ]
    assert find_components(fingerprints, edges) == find_components(
        fingerprints, reference_edges
    )


def test_large_duplicate_group_without_broadcast_joins(spark):
    base = generate_text(0, 400)
    rows = list(
        enumerate(
            [base] * 100
            + [f"{base} {generate_text(seed, 3)}" for seed in range(1, 100)]
            + [generate_text(200, 50)]
        )
    )
    with overriding(spark, LARGE_DATA_SETTINGS):
        deduplicated_df = drop_near_duplicates(documents_df(spark, rows)).select(
            "doc_id"
        )
        assert_rows(
            deduplicated_df,
            [
                (doc_id,)
                for doc_id, _, min_id in simhash_groups(rows)
                if doc_id == min_id
            ],
        )


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    a, b, c, d = (generate_text(seed, 50) for seed in range(4))
    rows = [
        (None, a),
        (9, a),
        (5, a),
        (5, a),
        (7, b),
        (7, c),
        (None, d),
        (None, d),
        (3, None),
        (4, " "),
    ]
    retained_rows = [(5, a), (7, b), (7, c), (None, d), (3, None)]
    expected = [
        (doc_id, text, text and len(text), *COLLIDING_COLUMNS)
        for doc_id, text in retained_rows
    ]
    assert_rows(drop_near_duplicates(documents_df(spark, rows)), expected)
