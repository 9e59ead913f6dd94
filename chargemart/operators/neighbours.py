"""Find approximate nearest neighbours by cosine similarity among sparse, positive vectors, with linear total work.

1. The vectors are sorted by several weighted MinHash signatures, which places similar vectors close together (Bawa et
   al., "LSH Forest", 2005), and compared within fixed-size blocks, regardless of how frequent a dimension is.
2. A few NN-Descent rounds compare each vector with its neighbours' neighbours (Dong, Charikar and Li, "Efficient
   K-Nearest Neighbor Graph Construction", 2011), which recovers matches that fell into different blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    desc,
    explode,
    lit,
    ln,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from chargemart.functions.expressions import integer_divide
from chargemart.operators.joins import HotKeys, salted_join
from chargemart.operators.per_key import top_per_key
from chargemart.operators.ranking import add_row_numbers
from chargemart.operators.vectors import (
    compare_in_tiles,
    compare_with_candidates,
    build_unit_vectors,
)
from chargemart.session import checkpoint

_NUM_ORDERINGS = 4
_HASH_RANGE = 2**30


def _weighted_minhash_signature(seed: Column) -> Column:
    """Build a signature by sorting a vector's dimensions by exponential draws, with squared weights as the rates."""

    def draw_sort_key(dimension: Column, weight: Column) -> Column:
        uniform = (pmod(xxhash64(seed, dimension), lit(_HASH_RANGE)) + 1) / _HASH_RANGE
        return struct(
            (-ln(uniform) / (weight * weight)).alias("time"),
            dimension.alias("dimension"),
        )

    return array_join(
        sort_array(zip_with("dimensions", "weights", draw_sort_key))["dimension"], " "
    )


def _search_blocks(vectors: DataFrame, k: int, tile_rows: int) -> DataFrame:
    replicated = vectors.withColumn(
        "ordering", explode(lit(list(range(_NUM_ORDERINGS))))
    )
    with_signature = replicated.withColumn(
        "signature", _weighted_minhash_signature(col("ordering"))
    )
    numbered = add_row_numbers(with_signature, ["ordering"], ["signature", "id"])
    blocks = numbered.withColumn("block", integer_divide(col("row_no"), tile_rows))
    return compare_in_tiles(
        blocks.drop("signature", "row_no"), ["ordering", "block"], k
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    deduplicated = matches.groupBy("id", "neighbour").agg(
        F.max("similarity").alias("similarity")
    )
    return top_per_key(deduplicated, ["id"], [desc("similarity"), "neighbour"], k)


def _build_neighbourhoods(knn_graph: DataFrame) -> DataFrame:
    """For each vector as ``centre``, list its current neighbours (the candidates) and its reverse neighbours.

    Oversized neighbourhoods are salted, and all their candidates are replicated to each salt value (``piece``).
    """
    forward = knn_graph.select("id", "neighbour", lit(True)).toDF(
        "centre", "id", "is_candidate"
    )
    bidirectional = forward.union(knn_graph.select("neighbour", "id", lit(False)))
    members = checkpoint(
        bidirectional.groupBy("centre", "id").agg(
            bool_or("is_candidate").alias("is_candidate")
        )
    )
    hot_keys = HotKeys(members.filter("NOT is_candidate"), ["centre"])
    if not hot_keys.exist:
        return members.withColumn("piece", lit(0))
    return (
        hot_keys.cut()
        .unionByName(hot_keys.copied(members.filter("is_candidate")))
        .withColumnRenamed("_piece", "piece")
    )


def _refine_neighbours(knn_graph: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Update each vector's top ``k`` from its reverse neighbours and its forward and reverse neighbours' neighbours.

    A vector is shuffled once per neighbourhood it belongs to, on average at most ``2 * k`` times, rather than once per
    pair. New matches are emitted only if their similarity is at least that of its current ``k``-th neighbour.
    """
    thresholds = knn_graph.filter(col("rank") == k).select(
        "id", col("similarity").alias("floor")
    )
    with_threshold = vectors.join(thresholds.hint("merge"), "id", "left").fillna(
        {"floor": 0}
    )
    new_matches = compare_with_candidates(
        salted_join(_build_neighbourhoods(knn_graph), with_threshold, ["id"]),
        ["centre", "piece"],
    )
    reverse_matches = knn_graph.select("neighbour", "id", "similarity")
    return _top_k_matches(
        knn_graph.drop("rank").union(reverse_matches).union(new_matches), k
    )


def nearest_neighbours(
    entries: DataFrame, k: int = 5, rounds: int = 2, tile_rows: int = 512
) -> DataFrame:
    """Return up to ``k`` neighbours per vector, as ``id``, ``neighbour``, exact cosine ``similarity`` and ``rank``.

    ``entries`` has one row per ``id`` and ``dimension``, both strings, with a positive ``weight``. Increasing
    ``rounds`` or the block size, ``tile_rows``, improves recall.
    """
    vectors = checkpoint(build_unit_vectors(entries))
    knn_graph = _top_k_matches(_search_blocks(vectors, k, tile_rows), k)
    for _ in range(rounds):
        knn_graph = _refine_neighbours(checkpoint(knn_graph), vectors, k)
    return knn_graph
