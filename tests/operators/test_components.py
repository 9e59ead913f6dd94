"""Tests for connected components on graphs with known components."""

from __future__ import annotations

from itertools import pairwise
from random import Random

from chargemart.operators.components import connected_components
from chargemart.session import overriding
from chargemart.sources.lake import create_small_df
from tests.support.settings import NO_COALESCE_SETTINGS


def test_finds_chain_star_and_ring_components_across_partitions(spark):
    nodes = [f"{number:04d}" for number in Random(5).sample(range(10_000), 400)]
    chain = nodes[:250]
    star = nodes[250:395]
    ring = nodes[395:]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        *pairwise(ring * 2),
        ("alone", "alone"),
    ]
    with overriding(spark, NO_COALESCE_SETTINGS):
        actual = connected_components(
            create_small_df(spark, edges, "a string, b string"), "a", "b"
        ).collect()
    components = map(sorted, (chain, star, ring))
    assert sorted(actual) == sorted(
        (node, root) for root, *members in components for node in members
    )
