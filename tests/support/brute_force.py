"""Brute-force, in-memory reference implementations for checking fitted models and approximate results."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence

import numpy as np
import pytest


def one_hot_encode(labels: Sequence[Hashable]) -> tuple[list, np.ndarray]:
    """Return the distinct labels and a one-hot matrix with one row per entry of ``labels``."""
    label_to_index = {label: index for index, label in enumerate(dict.fromkeys(labels))}
    return (
        list(label_to_index),
        np.eye(len(label_to_index))[[label_to_index[label] for label in labels]],
    )


def score_neighbours(
    entries: Sequence[tuple], neighbours: Iterable[tuple], k: int = 5
) -> list[float]:
    """Validate the cosine similarities and ranks in ``neighbours`` and return a score for each vector.

    The score is the total similarity of the vector's reported neighbours divided by that of its exact top ``k``.
    """
    ids, row_indices = np.unique([entry[0] for entry in entries], return_inverse=True)
    dimensions, column_indices = np.unique(
        [entry[1] for entry in entries], return_inverse=True
    )
    vectors = np.zeros((len(ids), len(dimensions)))
    vectors[row_indices, column_indices] = [entry[2] for entry in entries]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    id_to_row = {vector_id: row for row, vector_id in enumerate(ids)}

    matches = defaultdict(list)
    for vector_id, neighbour, rank, similarity in neighbours:
        matches[vector_id].append((-similarity, neighbour, rank))
    scores = []
    for vector_id, row in id_to_row.items():
        cosines = vectors @ vectors[row]
        cosines[row] = 0
        ranked = sorted(matches[vector_id])
        exact_cosines = [cosines[id_to_row[neighbour]] for _, neighbour, _ in ranked]
        assert [rank for _, _, rank in ranked] == list(
            range(1, len({match[1] for match in ranked}) + 1)
        )
        assert len(ranked) <= k and all(cosine > 0 for cosine in exact_cosines)
        assert [-match[0] for match in ranked] == pytest.approx(
            exact_cosines, abs=5.1e-7
        )
        top_k_sum = np.sort(cosines)[-k:].sum()
        scores.append(sum(exact_cosines) / top_k_sum if top_k_sum else 1.0)
    return scores
