"""Exact Hamming-distance self-join of 64-bit fingerprints, implemented by traversing node pairs of a binary trie.

A node pair is pruned as soon as the lower bound on its Hamming distance exceeds ``budget``, the maximum distance. The
work is distributed in two ways:

- Fingerprints within ``budget`` bits match on at least r of ``budget + r`` blocks. One trie is built per combination of
  r blocks, using them as a prefix that must match exactly. The subtries below the prefix are then independent. With a
  budget of 4, five tries handle 400 million fingerprints, and fifteen handle a hundred billion.
- A node pair with too many fingerprints for one task is expanded in Spark, a few levels per shuffle, until it fits.
  Each task then traverses the remaining levels locally with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
)

from chargemart.llm.arrays import Batches, rebatch_by_group
from chargemart.operators.components import merge_roots
from chargemart.operators.joins import join_lookup
from chargemart.session import checkpoint

_BITS = 64
_MAX_PREFIX_BLOCKS = 2
_LEVELS_PER_SHUFFLE = 3
_PAIR_BATCH_SIZE = 2**18

# A pair of nodes in the same trie, each identified by the ``depth``-bit prefix of its keys.
_NODE_PAIR_KEY = ["trie", "depth", "left", "right"]


class _Tries:
    """Path-compressed tries over groups of sorted keys. Leaf i is key i; internal node n + i splits keys i, i + 1."""

    def __init__(self, keys: np.ndarray, offsets: np.ndarray):
        n = len(keys)
        suffix_mask = keys[:-1] ^ keys[1:]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_mask |= suffix_mask >> np.uint64(shift)
        split_heights = np.bitwise_count(suffix_mask)
        split_heights[offsets[1:-1] - 1] = 0

        self.height = np.concatenate([np.zeros(n, np.uint8), split_heights])
        self.children = np.zeros((2, 2 * n - 1), np.int64)
        self.ones = np.pad(keys, (0, n - 1))
        self.zeros = np.pad(~keys, (0, n - 1))
        subtree_root = np.arange(n)
        opposite_end = np.arange(n)
        for height in np.unique(split_heights[split_heights > 0]):
            splits = np.flatnonzero(split_heights == height)
            parent = n + splits
            left = subtree_root[splits]
            right = subtree_root[splits + 1]
            self.children[:, parent] = left, right
            self.ones[parent] = self.ones[left] & self.ones[right]
            self.zeros[parent] = self.zeros[left] & self.zeros[right]
            first = opposite_end[splits]
            last = opposite_end[splits + 1]
            subtree_root[first] = subtree_root[last] = parent
            opposite_end[first], opposite_end[last] = last, first

    def close_keys(self, pairs: np.ndarray, budget: int) -> Iterator[np.ndarray]:
        """Yield key pairs within ``budget`` bits under the 2 x n node ``pairs``, depth-first to bound memory."""
        stack = [pairs]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > _PAIR_BATCH_SIZE:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            a, b = pairs
            differing_bits = self.ones[a] & self.zeros[b] | self.zeros[a] & self.ones[b]
            a, b = pairs = pairs[:, np.bitwise_count(differing_bits) <= budget]
            pairs = np.where(self.height[a] >= self.height[b], pairs, pairs[::-1])
            is_leaf_pair = self.height[pairs[0]] == 0
            yield pairs[:, is_leaf_pair]
            taller, other = pairs[:, ~is_leaf_pair]
            if len(taller):
                stack.append(
                    np.stack([self.children[:, taller].ravel(), np.tile(other, 2)])
                )


def _traverse_tries_locally(batches: Batches, budget: int) -> Batches:
    for batch, offsets in rebatch_by_group(batches, _NODE_PAIR_KEY):
        n = batch.num_rows
        tries = _Tries(batch["key"].to_numpy().view(np.uint64), offsets)
        # For a self-pair, compare the children of every internal node. For two distinct nodes, compare only the
        # children of their lowest common ancestor.
        is_self_pair = batch["left"].to_numpy() == batch["right"].to_numpy()
        height_threshold = np.where(is_self_pair, 0, _BITS - batch["depth"].to_numpy())
        parents = n + np.flatnonzero(tries.height[n:] > height_threshold[:-1])
        roots = reduce(
            merge_roots,
            tries.close_keys(tries.children[:, parents], budget),
            np.arange(n),
        )
        non_roots = np.flatnonzero(roots != np.arange(n))
        yield pa.record_batch(
            {
                "node": batch["node"].take(non_roots),
                "other": batch["node"].take(roots[non_roots]),
            }
        )


def _prefix(depth: int) -> Column:
    return shiftleft(shiftright("key", _BITS - depth), _BITS - depth)


def _permute_blocks(prefix_blocks: tuple[int, ...], n_blocks: int) -> Column:
    """Move ``prefix_blocks`` to the front of the fingerprint. Remainder bits stay in the lowest positions."""
    width, remainder = divmod(_BITS, n_blocks)
    key = col("node").bitwiseAND(2**remainder - 1)
    for position, block in enumerate(
        sorted(range(n_blocks), key=lambda block: block not in prefix_blocks)
    ):
        bits = shiftrightunsigned(shiftleft("node", block * width), _BITS - width)
        key = key.bitwiseOR(shiftleft(bits, _BITS - (position + 1) * width))
    return key


def _initial_node_pairs(
    fingerprints: DataFrame, budget: int, max_keys_per_task: int
) -> tuple[DataFrame, int]:
    """Return one row per key and trie, assigned to the self-pair of its exact-match prefix, and the prefix depth."""
    n_fingerprints = fingerprints.count()
    for n_prefix_blocks in range(1, min(_MAX_PREFIX_BLOCKS, _BITS - budget) + 1):
        n_blocks = budget + n_prefix_blocks
        depth = _BITS // n_blocks * n_prefix_blocks
        if n_fingerprints / 2**depth <= max_keys_per_task / 2:
            break
    keys = array(
        *(
            _permute_blocks(blocks, n_blocks)
            for blocks in combinations(range(n_blocks), n_prefix_blocks)
        )
    )
    keyed = fingerprints.select("node", posexplode(keys).alias("trie", "key"))
    return (
        keyed.withColumns(
            {"depth": lit(depth), "left": _prefix(depth), "right": _prefix(depth)}
        ),
        depth,
    )


def _expand_child_pairs(
    rows: DataFrame, budget: int, depth: int, next_depth: int
) -> DataFrame:
    """Pair each key's node at ``next_depth`` with the descendants of the opposite node within ``budget`` bits."""
    opposite = when(_prefix(depth) == col("left"), col("right")).otherwise(col("left"))
    own = _prefix(next_depth)
    other = opposite.bitwiseOR(
        shiftleft(col("path").cast("bigint"), _BITS - next_depth)
    )
    paths = rows.withColumn(
        "path", explode(lit(list(range(2 ** (next_depth - depth)))))
    )
    within_budget = paths.filter(bit_count(own.bitwiseXOR(other)) <= budget)
    pair_columns = {
        "depth": lit(next_depth),
        "left": least(own, other),
        "right": greatest(own, other),
    }
    return within_budget.withColumns(pair_columns).drop("path")


def find_hamming_edges(
    fingerprints: DataFrame, budget: int, max_keys_per_task: int = 200_000
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as all pairs within ``budget`` bits.

    ``fingerprints`` must have distinct 64-bit values in ``node``. Each task returns a spanning forest of the matching
    pairs it finds, so a dense cluster produces roughly one edge per member. Each unit of work is limited to
    ``max_keys_per_task`` fingerprints.
    """
    if not 0 <= budget < _BITS or max_keys_per_task < 2:
        raise ValueError(
            f"the budget must be from 0 to {_BITS - 1} bits, and a task must hold two keys or more"
        )
    (rows, depth), ready_dfs = (
        _initial_node_pairs(fingerprints, budget, max_keys_per_task),
        [],
    )
    while True:
        has_both_sides = (col("left") == col("right")) | (
            F.min(_prefix(depth)) != F.max(_prefix(depth))
        )
        pair_sizes = rows.groupBy(*_NODE_PAIR_KEY).agg(
            count("*").alias("keys"), has_both_sides.alias("has_both")
        )
        oversized_pairs = checkpoint(pair_sizes.filter(col("keys") > max_keys_per_task))
        if oversized_pairs.isEmpty():
            break
        ready_dfs.append(
            join_lookup(rows, oversized_pairs, _NODE_PAIR_KEY, "left_anti")
        )
        next_depth = min(_BITS, depth + _LEVELS_PER_SHUFFLE)
        rows = join_lookup(
            rows, oversized_pairs.filter("has_both"), _NODE_PAIR_KEY, "left_semi"
        )
        rows = checkpoint(_expand_child_pairs(rows, budget, depth, next_depth))
        depth = next_depth
    partitioned = (
        reduce(DataFrame.unionByName, ready_dfs, rows)
        .repartition(*_NODE_PAIR_KEY)
        .sortWithinPartitions(*_NODE_PAIR_KEY, "key")
    )
    return partitioned.mapInArrow(
        partial(_traverse_tries_locally, budget=budget), "node bigint, other bigint"
    )
