"""Tests for neighbourhood size estimation on multi-block graphs."""

import pytest

from railweave.graph import neighbourhoods
from railweave.graph.neighbourhoods import estimate_neighbourhood_sizes
from railweave.graph.structure import Graph
from tests.brute_force import bfs_distances, build_adjacency
from tests.sessions import measure_shuffle_bytes


@pytest.fixture(autouse=True)
def in_blocks(monkeypatch):
    monkeypatch.setattr(neighbourhoods, "MAX_SHUFFLED_BYTES", 0)


def test_extra_hop_shuffles_less_than_one_sketch_per_vertex(spark, lattice):
    two_hop_bytes, three_hop_bytes = (
        measure_shuffle_bytes(spark, lambda: estimate_neighbourhood_sizes(lattice, n))
        for n in (2, 3)
    )
    assert three_hop_bytes - two_hop_bytes < 2**8 * lattice.n_vertices


@pytest.mark.parametrize("radius", [1, 7])
def test_neighbourhood_sizes_match_bfs_across_blocks_and_hubs(
    spark, small_thresholds, radius
):
    edges = [(0, n) for n in range(1, 40)] + [(n, n + 1) for n in range(39, 70)]
    graph = Graph.of_edges(spark.createDataFrame(edges, "src long, dst long"))
    assert graph.both_ways().hub_ids(4) == [0]
    adjacency = build_adjacency(edges)
    expected = {
        n: sum(hops <= radius for hops in bfs_distances(adjacency, n).values())
        for n in adjacency
    }
    assert dict(estimate_neighbourhood_sizes(graph, radius).collect()) == expected
