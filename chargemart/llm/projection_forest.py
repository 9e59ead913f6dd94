"""A forest of random-projection spill trees (Liu et al., 2004; Dasgupta and Sinha, 2013) for unit vectors.

Each node splits on its own random hyperplane, and vectors within a margin of the hyperplane go to both children.
Hyperplanes are derived from node ids, so a few parameters define the forest and any task can route any vector. The
probability that a tree separates two vectors depends only on their angle, which sets the tree count for a given recall.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_DIRECTION_BITS = 12
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LEAST_TREES, _MOST_LEVELS = 8, 40
# Directions have standard normal components, so about 8% of the vectors spill at each node.
_MARGIN = 0.1


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, avoiding intermediate overflow and underflow."""
    scaled = vectors.astype(float) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def collision_probability(cosine: float) -> float:
    """Return the probability that two vectors with this cosine similarity share a child after one split."""
    angle = math.acos(min(cosine, 1.0))
    # A hyperplane at one of these angles between the vectors separates them if its normal is long enough to clear the margin.
    split_angles = angle * (np.arange(500) + 0.5) / 500
    clearance = np.maximum(
        np.minimum(np.sin(split_angles), np.sin(angle - split_angles)), 1e-9
    )
    return 1 - angle / math.pi * float(np.exp(-((_MARGIN / clearance) ** 2) / 2).mean())


@dataclass(frozen=True)
class ProjectionForest:
    """A forest of ``trees`` trees with ``depth`` levels each, over vectors of dimension ``width``."""

    width: int
    depth: int
    trees: int
    seed: int

    @classmethod
    def sized_for(
        cls,
        sample: np.ndarray,
        count: int,
        leaf_size: int,
        cosine: float,
        recall: float,
        seed: int,
    ) -> ProjectionForest:
        """Size a forest to reach ``recall``, with each vector colliding with about ``leaf_size`` of ``count`` per tree."""
        cosines = (sample @ sample.T)[np.triu_indices(len(sample), 1)]
        background = cosines[cosines < cosine**4]
        median = float(np.median(background)) if len(background) else 0.0
        depth = min(
            _MOST_LEVELS,
            max(
                1,
                math.ceil(
                    math.log(leaf_size / count)
                    / math.log(collision_probability(median))
                ),
            ),
        )
        miss_rate = max(1 - collision_probability(cosine) ** depth, 1e-9)
        return cls(
            sample.shape[1],
            depth,
            max(_LEAST_TREES, math.ceil(math.log(1 - recall) / math.log(miss_rate))),
            seed,
        )

    @property
    def roots(self) -> range:
        """The root node ids. Node n has children 2n and 2n + 1, so ids are unique across the forest."""
        return range(self.trees, 2 * self.trees)

    @cached_property
    def _directions(self) -> np.ndarray:
        return np.random.default_rng(self.seed).standard_normal(
            (2**_DIRECTION_BITS, self.width)
        )

    def _descend(self, vectors: np.ndarray, root: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(vectors))
        nodes = np.full(len(vectors), root)
        for _ in range(self.depth):
            direction_idx = nodes.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(
                64 - _DIRECTION_BITS
            )
            projections = np.einsum(
                "ij,ij->i", vectors[rows], self._directions[direction_idx]
            )
            left = projections <= _MARGIN
            right = projections >= -_MARGIN
            rows = np.append(rows[left], rows[right])
            nodes = np.append(2 * nodes[left], 2 * nodes[right] + 1)
        return rows, nodes

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaf ids of the unit ``vectors``, sorted by vector and then id, and the leaf count per vector."""
        rows, leaves = np.hstack([self._descend(vectors, root) for root in self.roots])
        return leaves[np.lexsort((leaves, rows))], np.bincount(
            rows, minlength=len(vectors)
        )
