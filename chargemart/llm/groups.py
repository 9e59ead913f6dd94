"""Group rows into connected components, given edges between distinct values such as fingerprints or vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargemart.operators.components import connected_components
from chargemart.operators.joins import join_lookup
from chargemart.session import checkpoint


def min_per_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return, for each connected ``node``, the minimum of ``least`` over the ``nodes`` in its component.

    ``edges`` has the columns ``node`` and ``other``, and may reference auxiliary nodes that are not in ``nodes``.
    """
    roots = connected_components(edges, "node", "other")
    node_to_root = roots.union(roots.select("root", "root").distinct())
    members = checkpoint(nodes.select("node", "least").join(node_to_root, "node"))
    min_per_root = members.groupBy("root").agg(F.min("least").alias("least"))
    return join_lookup(members.drop("least"), min_per_root, ["root"]).select(
        "node", "least"
    )
