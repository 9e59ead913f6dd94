"""Compute connected components in a number of iterations logarithmic in the length of the longest path.

The iterations alternate the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). Before each one, every task contracts the edges in its partition, and leaf nodes are pruned until the
remaining graph is resolved, so each iteration processes far fewer edges than the previous one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from chargemart.operators.joins import join_lookup
from chargemart.session import checkpoint

# With Arrow's default of 10,000 rows per batch, a task contracts up to a million edges at a time.
_MAX_BUFFERED_BATCHES = 100


def merge_roots(roots: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Run local union-find on the 2 x n edge array ``ends``, and return the smallest index in each node's component."""
    while (roots[ends[0]] != roots[ends[1]]).any():
        np.minimum.at(roots, roots[ends].max(axis=0), roots[ends].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace edges with an equivalent set that links each node directly to the smallest in its local component."""
    for chunk in batched(batches, _MAX_BUFFERED_BATCHES):
        edges = pa.Table.from_batches(chunk)
        node_ids = pc.unique(
            pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
        ).sort()
        endpoints = np.stack(
            [
                pc.index_in(edges[column], node_ids).to_numpy()
                for column in ("node", "root")
            ]
        )
        roots = merge_roots(np.arange(len(node_ids)), endpoints)
        non_roots = np.flatnonzero(roots != np.arange(len(node_ids)))
        yield pa.record_batch(
            {"node": node_ids.take(non_roots), "root": node_ids.take(roots[non_roots])}
        )


def _find_unresolved_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that have multiple roots, or that have a root and are also the root of another node."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "name")
    is_unresolved = bool_or(col("role") == "node") & (count("*") > 1)
    return (
        endpoints.groupBy(col("name").alias("node"))
        .agg(is_unresolved.alias("tangled"))
        .filter("tangled")
    )


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least_root"))


def _propagate_roots(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each edge's root with that node's own root in ``roots``, if it has one."""
    joined = join_lookup(edges, roots.toDF("root", "next_root"), ["root"], "left")
    return joined.select("node", coalesce("next_root", "root").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    return _propagate_roots(edges, _get_min_roots(edges))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node, and each of its other roots, to the node's smallest root."""
    node = col("node")
    root = col("root")
    min_root = col("least_root")
    with_min_root = join_lookup(edges, _get_min_roots(edges), ["node"])
    return with_min_root.select(
        when(root == min_root, node).otherwise(root).alias("node"),
        min_root.alias("root"),
    )


def _resolve_final_roots(edges: DataFrame) -> DataFrame:
    id_type = edges.schema["node"].dataType.simpleString()
    edges = checkpoint(
        edges.distinct().mapInArrow(
            _contract_local_components, f"node {id_type}, root {id_type}"
        )
    )
    unresolved = _find_unresolved_nodes(edges)
    if unresolved.isEmpty():
        return edges
    flagged = checkpoint(join_lookup(edges, unresolved, ["node"], "left"))
    core_edges = flagged.filter("tangled")
    leaf_edges = flagged.filter("tangled IS NULL")
    roots = _resolve_final_roots(_small_star(checkpoint(_large_star(core_edges))))
    return checkpoint(roots.union(_propagate_roots(leaf_edges, roots)))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its component. Ids may be strings or numbers."""
    directed_edges = edges.select(
        greatest(left, right).alias("node"), least(left, right).alias("root")
    )
    return _resolve_final_roots(directed_edges.filter("node != root"))
