"""Tests for nearest-neighbour search against a brute-force cosine similarity matrix."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from chargemart.operators.joins import BROADCAST_BYTES, HOT_KEY_ROWS
from chargemart.operators.neighbours import nearest_neighbours
from chargemart.session import overriding
from chargemart.sources.lake import create_small_df
from tests.support.brute_force import score_neighbours
from tests.support.comparing import assert_same_rows
from tests.support.settings import LARGE_DATA_SETTINGS
from tests.support.work import ExecutionMetrics


@pytest.fixture(scope="module")
def entries():
    """Return sparse vectors: most share a dimension, 12 are identical once normalised, one is orthogonal to the rest."""
    rng = Random(6)
    return [
        *(
            (f"v{n}", f"d{d}", rng.randint(1, 60))
            for n in range(60)
            for d in rng.sample(range(15), n % 5 + 1)
        ),
        *((f"v{n}", "common", rng.randint(1, 60)) for n in range(55)),
        *((f"twin{n}", "d1", n + 1) for n in range(12)),
        ("loner", "rare", 3),
    ]


def evaluate_search(spark, entries, **options):
    neighbours_df = nearest_neighbours(
        create_small_df(spark, entries, "id string, dimension string, weight int"),
        **options,
    )
    return score_neighbours(
        entries, neighbours_df.select("id", "neighbour", "rank", "similarity").collect()
    )


def test_search_is_exact_within_single_block(spark, entries):
    assert min(evaluate_search(spark, entries)) == pytest.approx(1, abs=1e-5)


def test_refinement_rounds_compensate_for_small_blocks(spark, entries):
    def high_score_fraction(**options) -> float:
        return np.mean(
            np.array(evaluate_search(spark, entries, tile_rows=3, **options)) >= 0.9
        )

    assert high_score_fraction(rounds=0) < 0.5
    assert high_score_fraction() >= 0.9
    assert high_score_fraction(rounds=4) >= 0.95


def test_handles_high_dimensional_vectors(spark):
    entries = [
        (f"long{n}", f"d{d}", 1 + n * d % 7) for n in range(3) for d in range(n, 5000)
    ]
    assert min(evaluate_search(spark, entries)) == pytest.approx(1, abs=1e-5)


def test_splitting_hot_keys_preserves_results(spark, entries):
    vectors_df = create_small_df(
        spark, entries, "id string, dimension string, weight int"
    )
    expected = nearest_neighbours(vectors_df, rounds=1, tile_rows=8).toArrow()
    with overriding(spark, {**LARGE_DATA_SETTINGS, HOT_KEY_ROWS: "1"}):
        assert_same_rows(
            nearest_neighbours(vectors_df, rounds=1, tile_rows=8), expected
        )


def test_refinement_round_shuffles_fewer_rows_than_candidate_pairs(spark, tmp_path):
    rng, num_vectors, k = Random(3), 1000, 10
    entries = [
        (f"v{n}", f"d{d}", rng.randint(1, 60))
        for n in range(num_vectors)
        for d in rng.sample(range(100), 8)
    ]
    vectors_df = create_small_df(
        spark, entries, "id string, dimension string, weight int"
    )

    def count_shuffled_rows(rounds: int) -> int:
        metrics = ExecutionMetrics(
            spark,
            tmp_path / str(rounds),
            lambda: nearest_neighbours(vectors_df, k, rounds).toArrow(),
        )
        return metrics.shuffled_rows()

    with overriding(
        spark, {BROADCAST_BYTES: "10000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert count_shuffled_rows(1) - count_shuffled_rows(0) < num_vectors * k * k
