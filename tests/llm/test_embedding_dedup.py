"""Test that the projection forest finds the same edges as an all-pairs comparison and counts each once."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from chargemart.llm import queries
from chargemart.llm.embedding_dedup import SearchConfig, embedding_components
from chargemart.llm.projection_forest import unit_vectors
from chargemart.session import overriding
from tests.llm.brute_force import assert_rows, min_component_ids
from tests.llm.corpora import write_lake
from tests.support.settings import LARGE_DATA_SETTINGS


def embeddings_table(ids, vectors, element_type=pa.float32()) -> pa.Table:
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(element_type)),
    }
    return pa.table(
        columns
        | {
            name: pa.repeat(name, len(ids))
            for name in ("vector", "node", "hash_a", "n_links")
        }
    )


def make_vectors_at_cosine(
    base_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.standard_normal(base_vectors.shape)
    orthogonal = unit_vectors(
        orthogonal
        - base_vectors * (orthogonal * base_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * base_vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_groups(vectors: np.ndarray) -> list[tuple]:
    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = normalized @ normalized.T >= 0.95
    ids = list(range(len(vectors)))
    return list(
        zip(
            ids,
            (adjacency.sum(axis=1) - 1).tolist(),
            min_component_ids(ids, np.argwhere(adjacency).tolist()),
            strict=True,
        )
    )


@pytest.mark.parametrize("common_direction", [0, 1])
def test_high_recall_at_threshold_with_no_false_positives(spark, common_direction):
    rng = np.random.default_rng(1)
    base_vectors = unit_vectors(rng.standard_normal((3000, 64)) + common_direction)
    just_above = make_vectors_at_cosine(base_vectors[:2000], 0.9501, rng)
    just_below = make_vectors_at_cosine(base_vectors[2000:], 0.9499, rng)
    vectors = np.vstack([base_vectors, just_above, just_below]).astype("f4")
    embeddings_df = spark.createDataFrame(
        embeddings_table(range(len(vectors)), vectors)
    )
    actual_degrees = (
        embedding_components(embeddings_df)
        .toArrow()
        .sort_by("vec_id")["n_links"]
        .to_numpy()
    )
    expected_degrees = np.array(
        [degree for _, degree, _ in brute_force_groups(vectors)]
    )
    assert (actual_degrees <= expected_degrees).all()
    assert actual_degrees.sum() >= 0.995 * expected_degrees.sum()


def test_edges_are_counted_once_across_duplicates_cliques_and_blocks(spark):
    rng = np.random.default_rng(2)
    centres = unit_vectors(rng.standard_normal((4, 32)))
    centres[1] = make_vectors_at_cosine(centres[:1], 0.97, rng)
    cluster_specs = [(0, 0.995), (0, 0.98), (1, 0.99), (2, 0.975)]
    clusters = [
        make_vectors_at_cosine(centres[[i] * 120], cosine, rng)
        for i, cosine in cluster_specs
    ]
    vectors = np.vstack(
        [
            *clusters,
            centres[[0, 3] * 60],
            3 * centres[3:],
            rng.standard_normal((200, 32)),
        ]
    ).astype("f4")
    embeddings_df = spark.createDataFrame(
        embeddings_table(range(len(vectors)), vectors)
    )
    with overriding(spark, LARGE_DATA_SETTINGS):
        result_df = embedding_components(
            embeddings_df, SearchConfig(recall=1 - 1e-9, leaf_size=32, block_size=50)
        )
    assert_rows(result_df, brute_force_groups(vectors))


def test_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [math.inf, 1.0],
    ]
    cases = [
        (vec_id, vector, 0, vec_id) for vec_id, vector in enumerate(invalid_vectors)
    ] + [
        (20, [1e300, 1e300], 4, 20),
        (21, [1e-300, 1e-300], 4, 20),
        (22, [1.0, 1.1], 4, 20),
        (22, [1.0, 1.1], 4, 20),
        (None, [2.0, 2.0], 4, 20),
        (22, [-1.0, -1.0], 0, 22),
        (None, [1.0, -1.0], 0, None),
        (30, [1.0, 1.0, 0.0], 1, 30),
        (31, [1.0, 1.0, -0.0], 1, 30),
    ]
    table = embeddings_table(
        [case[0] for case in cases], [case[1] for case in cases], pa.float64()
    )
    assert_rows(
        embedding_components(spark.createDataFrame(table)),
        [(case[0], *case[2:]) for case in cases],
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_report_on_tiny_tables(spark, tmp_path, count):
    table = embeddings_table(range(count), [[1.0, 0.01 * i] for i in range(count)])
    report_df = queries.embedding_duplicates(
        spark, write_lake(tmp_path, embeddings=table)
    )
    assert_rows(
        report_df, [(vec_id, count - 1, 0, vec_id == 0) for vec_id in range(count)]
    )
