"""Find near-duplicate embeddings: compare vectors in the same random-projection forest leaf and union verified pairs.

Pairs are never shuffled. Each pair is counted only in the first leaf that contains both vectors, so a task only needs
to return a count per vector and a spanning forest. Three steps limit skew from large clusters without losing any edges:

- Identical vectors are collapsed into one weighted *node*.
- Nodes within half the threshold angle of a cluster centroid are all connected to each other by the triangle
  inequality. They form a *clique*, whose internal edges are counted without pairwise comparison.
- A leaf that is still too large is split into blocks, and each pair of blocks is a *tile* processed independently.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    expr,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from chargemart.llm.arrays import Batches, lengths_to_offsets, rebatch_by_group
from chargemart.llm.groups import min_per_component
from chargemart.llm.projection_forest import ProjectionForest, unit_vectors
from chargemart.operators.components import merge_roots
from chargemart.operators.joins import join_lookup
from chargemart.session import checkpoint
from chargemart.sources.scratch import scratch_tables

_VECTOR_KEY = ["hash_a", "hash_b"]
_TILE_KEY = ["leaf", "low_block", "high_block"]
_MIN_CLUSTER_SIZE = 8
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and partitioning settings for the search.

    ``recall`` is the probability of finding a pair whose cosine similarity is exactly ``min_cosine``; it is higher for
    closer pairs. Tree depth and clique centroids are fitted on ``sample_size`` vectors, then all vectors are indexed.
    ``trees_at_once`` trees are searched per shuffle, which bounds disk usage regardless of the number of trees.
    """

    min_cosine: float = 0.95
    recall: float = 0.999
    leaf_size: int = 256
    block_size: int = 1024
    trees_at_once: int = 2
    sample_size: int = 2048
    seed: int = 0


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    return unit_vectors(pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1))


def _find_cluster_centroids(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return the normalized centroids of large near-duplicate clusters in the sample, largest cluster first."""
    adjacency = sample @ sample.T >= min_cosine
    centres = []
    while (
        members := adjacency[adjacency.sum(axis=1).argmax()].copy()
    ).sum() >= _MIN_CLUSTER_SIZE:
        centres.append(unit_vectors(sample[members].sum(axis=0, keepdims=True))[0])
        adjacency[:, members] = False
    return np.reshape(centres, (-1, sample.shape[1]))


def _assign_leaves(
    batches: Batches, forest: ProjectionForest, centres: np.ndarray, min_cosine: float
) -> Batches:
    """Append each node's ``clique`` (1-based, or 0 if it has none) and its ``leaves``."""
    min_clique_cosine = math.cos(math.acos(min_cosine) / 2) + _ROUNDING_TOLERANCE
    for batch in batches:
        normalized = _to_unit_vectors(batch["vector"])
        clique_ids = np.pad(
            normalized @ centres.T >= min_clique_cosine, ((0, 0), (1, 0))
        ).argmax(axis=1)
        leaves, leaf_counts = forest.leaves(normalized)
        with_clique = batch.append_column("clique", pa.array(clique_ids))
        yield with_clique.append_column(
            "leaves", pa.ListArray.from_arrays(lengths_to_offsets(leaf_counts), leaves)
        )


def _explode_leaf_members(indexed_nodes: DataFrame) -> DataFrame:
    """Explode to one row per node and ``leaf``, with the node's ``earlier`` leaves and its two ``circles``.

    ``circles`` holds two group ids: the node's clique and its first earlier leaf. Nodes that share either group are
    already accounted for and do not need to be compared in this leaf.
    """
    members = indexed_nodes.select("*", posexplode("leaves").alias("place", "leaf"))
    members = members.withColumn("earlier", F.slice("leaves", 1, col("place"))).drop(
        "leaves", "place"
    )
    return members.withColumn(
        "circles", array(when(col("clique") > 0, -col("clique")), get("earlier", 0))
    )


def _find_oversized_leaves(members: DataFrame, block_size: int) -> DataFrame:
    """Return leaves over ``block_size``, with their largest group (``core``) and core and non-core block counts."""
    group_size = when(isnotnull("circle"), col("count")).otherwise(0).alias("size")
    group_counts = (
        members.select("leaf", explode("circles").alias("circle"))
        .groupBy("leaf", "circle")
        .count()
    )
    largest_group = F.max(struct(group_size, "circle"))
    leaf_sizes = group_counts.groupBy("leaf").agg(
        (F.sum("count") / 2).alias("all"), largest_group.alias("core")
    )
    return leaf_sizes.filter(col("all") > block_size).select(
        "leaf",
        col("core.circle").alias("core"),
        ceil(col("core.size") / block_size).alias("core_blocks"),
        ceil((col("all") - col("core.size")) / block_size).alias("loose_blocks"),
    )


def _assign_tiles(members: DataFrame, oversized_leaves: DataFrame) -> DataFrame:
    """Assign each leaf member to a ``block`` and replicate it to every tile containing that block."""
    with_counts = join_lookup(members, oversized_leaves, ["leaf"], "left").fillna(
        {"core_blocks": 0, "loose_blocks": 1}
    )

    # Core blocks are numbered after the non-core ("loose") blocks and are compared only with those.
    is_core = array_contains("circles", col("core"))
    n_loose = col("loose_blocks")
    n_core = col("core_blocks")
    block = when(is_core, n_loose + pmod(xxhash64("node"), n_core)).otherwise(
        pmod(xxhash64("node"), n_loose)
    )
    n_partners = when(is_core, n_loose).otherwise(n_loose + n_core)
    paired = with_counts.withColumn("block", block).filter(n_partners > 0)
    paired = paired.withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
    block_pair = least("block", "partner").alias("low_block"), greatest(
        "block", "partner"
    ).alias("high_block")
    return paired.select(
        "node", "weight", "vector", "clique", "earlier", "block", "leaf", *block_pair
    )


def _find_tile_edges(
    tile: pa.RecordBatch, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of rows that have a neighbour in the tile, and their adjacency matrix.

    The matrix excludes pairs that are counted by a clique or by another tile.
    """
    normalized = _to_unit_vectors(tile["vector"])
    adjacency = normalized @ normalized.T >= min_cosine
    np.fill_diagonal(adjacency, False)
    rows = np.flatnonzero(adjacency.any(axis=1))
    adjacency = adjacency[np.ix_(rows, rows)]
    clique = tile["clique"].to_numpy()[rows]
    block = tile["block"].to_numpy()[rows]
    adjacency &= (clique[:, None] != clique) | (clique == 0)
    if tile["low_block"][0] != tile["high_block"][0]:
        adjacency &= block[:, None] != block

    earlier_leaves = tile["earlier"].take(rows)
    leaves, leaf_indices = np.unique(
        pc.list_flatten(earlier_leaves).to_numpy(), return_inverse=True
    )
    membership = np.zeros((len(rows), len(leaves)), np.float32)
    membership[pc.list_parent_indices(earlier_leaves).to_numpy(), leaf_indices] = 1
    return rows, adjacency & (membership @ membership.T == 0)


def _compare_tiles(batches: Batches, min_cosine: float) -> Batches:
    for tiles, offsets in rebatch_by_group(batches, _TILE_KEY):
        for start, end in pairwise(offsets):
            rows, adjacency = _find_tile_edges(tiles[start:end], min_cosine)
            if adjacency.any():
                nodes = tiles["node"].take(start + rows)
                weights = tiles["weight"].to_numpy()[start + rows]
                roots = merge_roots(
                    np.arange(len(rows)), np.stack(np.triu(adjacency).nonzero())
                )
                edges = pa.record_batch(
                    {
                        "node": nodes,
                        "other": nodes.take(roots),
                        "links": adjacency @ weights,
                    }
                )
                yield edges.filter(adjacency.any(axis=1))


def _build_similarity_edges(
    nodes: DataFrame,
    n_nodes: int,
    config: SearchConfig,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return edges (``node``, ``other``, ``links``) for nodes whose vectors have the same dimension.

    ``other`` is a node in the same component, and ``links`` is a partial count of the input rows similar to ``node``.
    """
    sample = (
        nodes.orderBy(*_VECTOR_KEY).limit(config.sample_size).select("vector").toArrow()
    )
    normalized = _to_unit_vectors(sample["vector"].combine_chunks())
    forest = ProjectionForest.sized_for(
        normalized,
        n_nodes,
        config.leaf_size,
        config.min_cosine,
        config.recall,
        config.seed,
    )
    centres = _find_cluster_centroids(normalized, config.min_cosine)
    assign_leaves = partial(
        _assign_leaves, forest=forest, centres=centres, min_cosine=config.min_cosine
    )
    nodes = nodes.select("node", "weight", "vector")
    indexed_nodes = materialize(
        nodes.mapInArrow(
            assign_leaves,
            f"{nodes.schema.toDDL()}, clique bigint, leaves array<bigint>",
        )
    )

    clique_members = indexed_nodes.filter("clique > 0").select(
        "node", "weight", "clique"
    )
    cliques = clique_members.groupBy("clique").agg(
        F.min("node").alias("other"), F.sum("weight").alias("all")
    )
    edge_dfs = [
        join_lookup(clique_members, cliques, ["clique"]).select(
            "node", "other", col("all") - col("weight")
        )
    ]

    members = _explode_leaf_members(indexed_nodes)
    compare_tiles = partial(_compare_tiles, min_cosine=config.min_cosine)
    oversized_leaves = checkpoint(_find_oversized_leaves(members, config.block_size))
    for roots in batched(forest.roots, config.trees_at_once):
        tiles = _assign_tiles(
            members.filter(shiftright("leaf", forest.depth).isin(*roots)),
            oversized_leaves,
        )
        partitioned = tiles.repartition(*_TILE_KEY).sortWithinPartitions(
            *_TILE_KEY, "node"
        )
        edge_dfs.append(
            materialize(
                partitioned.mapInArrow(
                    compare_tiles, "node bigint, other bigint, links bigint"
                )
            )
        )
    return reduce(DataFrame.union, edge_dfs)


def _with_vector_key(embeddings: DataFrame) -> DataFrame:
    """Return each row's id, vector and 128-bit hash key. Vector and key are null if the vector cannot be normalized."""
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = is_finite & exists("embedding", lambda x: x != 0)
    vectors = embeddings.select(
        col("vec_id").cast("bigint"), when(is_valid, col("embedding")).alias("vector")
    )
    hashes = {
        key: when(isnotnull("vector"), xxhash64(lit(key), "vector"))
        for key in _VECTOR_KEY
    }
    return vectors.withColumns(hashes)


def embedding_components(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` (degree) and ``component_id`` (minimum id in the connected component) per row.

    Cosine similarity is computed in double precision, and no edge is below the threshold. A vector that is null, empty
    or zero, or that has a null or non-finite element, has no edges. Only vectors of the same dimension can be
    connected, and identical ones always are. Every row gets a result. ``component_id`` is null only if all ids in the
    component are null, and duplicate ids do not merge components. Only ``vec_id`` and ``embedding`` are read, and empty
    input produces an empty result.
    """
    keyed_vectors = _with_vector_key(embeddings)
    grouped = keyed_vectors.filter("vector IS NOT NULL").groupBy(*_VECTOR_KEY, "vector")
    deduplicated = grouped.agg(
        F.count("*").alias("weight"), F.min("vec_id").alias("least")
    )
    with scratch_tables(embeddings.sparkSession) as materialize:
        # Sort so that node ids are deterministic across task retries.
        nodes = materialize(
            deduplicated.sortWithinPartitions(*_VECTOR_KEY).withColumn(
                "node", monotonically_increasing_id()
            )
        )

        self_edges = nodes.filter("weight > 1").select(
            "node", col("node").alias("other"), expr("weight - 1 AS links")
        )
        dim_counts = nodes.groupBy(size("vector")).count().collect()
        edge_dfs = (
            _build_similarity_edges(
                nodes.filter(size("vector") == dim), count, config, materialize
            )
            for dim, count in dim_counts
        )
        edges = materialize(reduce(DataFrame.union, edge_dfs, self_edges))

        degrees = edges.groupBy("node").agg(F.sum("links").alias("n_links"))
        min_ids = min_per_component(nodes, edges).withColumnRenamed("least", "leader")
        connected_nodes = (
            nodes.select(*_VECTOR_KEY, "node", "least")
            .join(degrees, "node")
            .join(min_ids, "node", "left")
        )
        labelled = join_lookup(
            keyed_vectors.drop("vector"), connected_nodes, _VECTOR_KEY, "left"
        ).fillna({"n_links": 0})
        component_id = coalesce("leader", "least", "vec_id").alias("component_id")
        return checkpoint(labelled.select("vec_id", "n_links", component_id))
