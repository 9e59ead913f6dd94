"""Tests for hospital clustering and nearest-neighbour peer search."""

from __future__ import annotations

import numpy as np
import pytest

from chargemart.learning import queries
from chargemart.learning.segments import FEATURES, cluster_hospitals
from chargemart.warehouse.staging import stage_charges
from tests.support.brute_force import score_neighbours
from tests.support.comparing import as_tuples, run_reference_sql
from tests.support.rows import charge, raw_charges


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_segments_are_compact_and_match_nearest_centroid(request, spark, tables):
    result = queries.cluster_hospitals(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    features = result[list(FEATURES)].to_numpy()
    segments = result["segment"].to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.95
    assert (
        np.square(points - centroids[segments]).sum() <= 0.4 * np.square(points).sum()
    )


@pytest.mark.parametrize(
    ("hospitals", "kinds"), [(1, 1), (3, 3), (40, 1), (40, 2), (40, 5)]
)
def test_each_distinct_profile_gets_a_segment_even_if_rare(spark, hospitals, kinds):
    charges = [
        charge(str(i), "003", str(100 + min(i, kinds - 1))) for i in range(hospitals)
    ]
    result = (
        cluster_hospitals(stage_charges(raw_charges(spark, *charges)))
        .orderBy("provider_ccn")
        .collect()
    )
    assert {row.segment for row in result} == set(range(kinds))
    assert result[0][1:4] == pytest.approx(np.log([11, 100, 2.5]))


def test_peers_are_near_optimal_for_most_hospitals(spark, large_dir):
    prices = run_reference_sql("latest_charges", large_dir).select(
        ["provider_ccn", "drg_code", "total_discharges"]
    )
    discharge_rows = [row for row in as_tuples(prices) if row[2] > 0]
    scores = score_neighbours(
        discharge_rows, queries.similar_case_mix_peers(spark, large_dir).collect()
    )
    assert np.mean(np.array(scores) >= 0.9) >= 0.95
