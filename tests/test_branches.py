"""Test bridge and cut vertex detection on partitioned graphs, including its shuffle cost."""

import random
from dataclasses import replace

import pytest

from railweave import session as sizing
from railweave.graph import branches, cuts, patches
from railweave.graph.cuts import SpanningForest
from railweave.graph.structure import Graph
from railweave.sources.workspace import store
from tests.brute_force import (
    AdjacencyMap,
    bfs_distances,
    build_adjacency,
    pieces,
    make_mixed_topology_routes,
)
from tests.comparison import assert_same_rows
from tests.sessions import measure_shuffle_bytes


def make_numbered_graph(edges_df) -> Graph:
    graph = Graph.of_edges(edges_df)
    vertices_df = graph.both_ways().edges.groupBy("src").count().toDF("id", "n_links")
    return replace(graph, vertices=store(vertices_df), is_numbered=True)


def make_shuffled_id_network(seed: int) -> AdjacencyMap:
    """Build a mixed-topology graph plus a wheel with extra leaves, using shuffled vertex IDs."""
    wheel = [["axle", f"rim {n}"] for n in range(150)] + [
        [f"rim {n}" for n in range(12)]
    ]
    routes = make_mixed_topology_routes(seed) + wheel
    names = sorted({station for route in routes for station in route} - {"axle"})
    random.Random(seed).shuffle(names)
    names.insert(len(names) // 3, "axle")
    return build_adjacency(
        [[names.index(station) for station in route] for route in routes]
    )


@pytest.mark.parametrize(("seed", "gives_up"), [(1, False), (2, True)])
def test_bridges_and_cut_vertices_do_not_depend_on_ids(
    spark, small_thresholds, monkeypatch, seed, gives_up
):
    if gives_up:
        monkeypatch.setattr(sizing, "MIN_TASK_BYTES", 10**6)
        monkeypatch.setattr(patches, "MAX_FLOOD_STEPS", 1)
    else:
        monkeypatch.delattr(cuts, "_span")
    monkeypatch.setattr(branches, "_LINKS_PER_STEP", 2)
    network = make_shuffled_id_network(seed)
    edges = [(a, b) for a in network for b in network[a] if a < b]
    graph = make_numbered_graph(spark.createDataFrame(edges, "src long, dst long"))
    assert graph.hub_ids(4)
    forest = SpanningForest.of(graph)

    bridges, cut_vertices = [], []
    for a, b in edges:
        without_edge = {**network, a: network[a] - {b}, b: network[b] - {a}}
        if b not in bfs_distances(without_edge, a):
            bridges.append(
                (
                    a,
                    b,
                    len(bfs_distances(without_edge, a)),
                    len(bfs_distances(without_edge, b)),
                )
            )
    for vertex, neighbours in network.items():
        if (
            len(sizes := sorted(map(len, pieces(network, neighbours, closed={vertex}))))
            > 1
        ):
            cut_vertices.append((vertex, len(sizes), sum(sizes[:-1])))
    assert_same_rows(forest.bridges(), bridges)
    assert_same_rows(forest.cut_vertices(), cut_vertices)


def test_cut_vertices_shuffle_less_than_one_copy_of_the_edges(spark, no_broadcasts):
    n_edges, actual = 100_000, []
    ring = "struct(id AS src, id - id % 20 + (id + 1) % 20 AS dst)"
    spoke = f"struct(id - id % 20 AS src, {n_edges}L AS dst)"
    graph = make_numbered_graph(
        spark.range(n_edges).selectExpr(f"inline(array({ring}, {spoke}))").distinct()
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: actual.extend(SpanningForest.of(graph).cut_vertices().collect())
    )
    ring_cut_vertices = [(vertex, 2, 19) for vertex in range(0, n_edges, 20)]
    assert sorted(actual) == [
        *ring_cut_vertices,
        (n_edges, len(ring_cut_vertices), n_edges - 20),
    ]
    assert shuffle_bytes < 16 * n_edges
