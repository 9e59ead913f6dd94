"""Cosine similarity for sparse vectors with positive weights, computed in tiles of bounded size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from chargemart.session import repartition_across_cores

_SIMILARITY_DECIMALS = 6
_MATCH_SCHEMA = "id string, neighbour string, cosine double"
_DIMENSION_CHUNK_SIZE = 2048


def build_unit_vectors(entries_df: DataFrame) -> DataFrame:
    """Build one sparse vector per id, as arrays of ``dimensions`` and L2-normalized ``weights``."""
    weight = col("weight").cast("double")
    vectors_df = entries_df.groupBy("id").agg(
        sort_array(collect_list(struct("dimension", weight.alias("weight")))).alias(
            "entries"
        ),
        sqrt(F.sum(weight * weight)).alias("norm"),
    )
    normalized_weights = transform("entries.weight", lambda x: x / col("norm"))
    return vectors_df.select("id", "entries.dimension", normalized_weights).toDF(
        "id", "dimensions", "weights"
    )


def _to_dense_matrix(vectors: pa.Table, dimensions: pa.Array) -> np.ndarray:
    """Convert sparse vectors to a dense matrix with one row per vector, keeping only the given ``dimensions``."""
    dimension_lists = vectors["dimensions"].combine_chunks()
    col_indices = (
        pc.index_in(dimension_lists.flatten(), dimensions)
        .fill_null(len(dimensions))
        .to_numpy()
    )
    matrix = np.zeros((len(dimension_lists), len(dimensions) + 1))
    matrix[dimension_lists.value_parent_indices().to_numpy(), col_indices] = (
        pc.list_flatten(vectors["weights"]).to_numpy()
    )
    return matrix[:, :-1]


def _top_k_in_tile(tile: pa.Table, k: int) -> pa.Table:
    """Find the ``k`` nearest neighbours of each vector in a tile using matrix multiplication."""
    tile = tile.sort_by("id")
    dimensions = pc.unique(pc.list_flatten(tile["dimensions"]))
    num_vectors = len(tile)
    cosines = np.zeros((num_vectors, num_vectors))
    for start in range(0, len(dimensions), _DIMENSION_CHUNK_SIZE):
        matrix = _to_dense_matrix(
            tile, dimensions[start : start + _DIMENSION_CHUNK_SIZE]
        )
        cosines += matrix @ matrix.T
    np.fill_diagonal(cosines, 0)
    # Break ties by the smallest id so the result does not depend on input row order.
    sort_keys = (
        np.arange(num_vectors)
        - np.rint(cosines * 10**_SIMILARITY_DECIMALS) * num_vectors
    )
    top_k_indices = (
        np.argpartition(sort_keys, k)[:, :k]
        if num_vectors > k
        else np.argsort(sort_keys)
    )
    row_indices = np.repeat(np.arange(num_vectors), top_k_indices.shape[1])
    col_indices = top_k_indices.ravel()
    ids = tile["id"]
    return pa.table(
        {
            "id": ids.take(row_indices),
            "neighbour": ids.take(col_indices),
            "cosine": cosines[row_indices, col_indices],
        }
    )


def _select_positive_matches(matches_df: DataFrame) -> DataFrame:
    similarity = F.round("cosine", _SIMILARITY_DECIMALS).alias("similarity")
    return matches_df.select("id", "neighbour", similarity).filter("similarity > 0")


def compare_in_tiles(
    vectors_df: DataFrame, tile_key: Sequence[str], k: int
) -> DataFrame:
    """Return up to ``k`` nearest neighbours of each vector within its tile, by cosine similarity."""

    def find_top_k(tile: pa.Table) -> pa.Table:
        return _top_k_in_tile(tile, k)

    return _select_positive_matches(
        repartition_across_cores(vectors_df, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(find_top_k, _MATCH_SCHEMA)
    )


def _compute_cosine_similarities(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the cosine similarity of each pair of unit vectors as a sparse dot product.

    Pairs that cannot reach their ``floor`` threshold, even after rounding, are dropped.
    """
    for batch in batches:
        left_dims, right_dims = batch["dimensions"], batch["other_dimensions"]
        dim_codes = (
            pa.concat_arrays([left_dims.flatten(), right_dims.flatten()])
            .dictionary_encode()
            .indices.to_numpy()
        )
        pair_indices = np.concatenate(
            [dims.value_parent_indices().to_numpy() for dims in (left_dims, right_dims)]
        )
        weights = np.concatenate(
            [
                batch[column].flatten().to_numpy()
                for column in ("weights", "other_weights")
            ]
        )
        packed_keys = pair_indices << 32 | dim_codes
        sort_order = np.argsort(packed_keys)
        match_positions = np.flatnonzero(np.diff(packed_keys[sort_order]) == 0)
        first_idx = sort_order[match_positions]
        second_idx = sort_order[match_positions + 1]
        cosines = np.bincount(
            pair_indices[first_idx],
            weights[first_idx] * weights[second_idx],
            batch.num_rows,
        )
        matches = batch.select(["id", "neighbour"]).append_column(
            "cosine", pa.array(cosines, pa.float64())
        )
        yield matches.filter(
            cosines >= batch["floor"].to_numpy() - 10**-_SIMILARITY_DECIMALS
        )


def compare_with_candidates(
    vectors_df: DataFrame, group_key: Sequence[str]
) -> DataFrame:
    """Compute the ``similarity`` of each vector to the vectors flagged ``is_candidate`` in its group.

    Each group should have only a few candidates. Matches below a vector's ``floor`` threshold, allowing for
    rounding, are dropped. Pairs are generated in the task that scores them, so only the vectors are shuffled.
    """
    aliases = {
        "id": "neighbour",
        "dimensions": "other_dimensions",
        "weights": "other_weights",
    }
    candidate = when(
        col("is_candidate"),
        struct(*(col(column).alias(alias) for column, alias in aliases.items())),
    )
    with_candidates_df = vectors_df.withColumn(
        "candidates", collect_list(candidate).over(Window.partitionBy(*group_key))
    )
    pairs_df = with_candidates_df.select(
        *aliases, "floor", inline("candidates")
    ).filter("id != neighbour")
    return _select_positive_matches(
        pairs_df.mapInArrow(_compute_cosine_similarities, _MATCH_SCHEMA)
    )
