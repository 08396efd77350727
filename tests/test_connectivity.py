"""Test components, bridges, cut vertices, corridors and communities against brute force."""

from itertools import combinations

import pytest

from railweave.graph.components import connected_labels
from railweave.graph.structure import Graph
from railweave.plans import connectivity
from tests.brute_force import (
    bfs_distances,
    find_top_hubs,
    build_adjacency,
    pieces,
    make_mixed_topology_routes,
)
from tests.comparison import assert_same_rows
from tests.tables import make_stops_from_routes, add_dirty_rows, write_tables

ROUTES = make_mixed_topology_routes()
GRAPH = build_adjacency(ROUTES)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tangle"),
        stops=add_dirty_rows(make_stops_from_routes(ROUTES)),
    )


def largest_component(components):
    return min(components, key=lambda component: (-len(component), min(component)))


def test_connected_components(spark, source, small_thresholds):
    components = pieces(GRAPH, GRAPH)
    expected = [
        (s, min(c), len(c), c == largest_component(components))
        for c in components
        for s in c
    ]
    assert_same_rows(connectivity.connected_components(spark, source), expected)


def test_long_path_is_one_component(spark):
    path = Graph.of_edges(spark.range(5_000).selectExpr("id AS src", "id + 1 AS dst"))
    assert connected_labels(path).groupBy("label").count().first()["count"] == 5_001


def test_strong_components(spark, source):
    successors = build_adjacency(ROUTES, directed=True)
    reachable = {
        station: set(bfs_distances(successors, station)) for station in successors
    }
    components = {
        s: {other for other in reachable[s] if s in reachable[other]}
        for s in successors
    }
    expected = [
        (s, min(scc), len(scc), reachable[s] == scc) for s, scc in components.items()
    ]
    assert_same_rows(connectivity.strong_components(spark, source), expected)


def test_critical_stations(spark, source, small_thresholds):
    expected = []
    for station, neighbours in GRAPH.items():
        sizes = sorted(map(len, pieces(GRAPH, neighbours, closed={station})))
        if len(sizes) > 1:
            expected.append((station, len(sizes), sum(sizes[:-1])))
    assert_same_rows(connectivity.critical_stations(spark, source), expected)


def test_critical_links(spark, source):
    expected = []
    for a, b in ((a, b) for a in GRAPH for b in GRAPH[a] if a < b):
        without_edge = {**GRAPH, a: GRAPH[a] - {b}, b: GRAPH[b] - {a}}
        if b not in bfs_distances(without_edge, a):
            expected.append(
                (
                    a,
                    b,
                    len(bfs_distances(without_edge, a)),
                    len(bfs_distances(without_edge, b)),
                )
            )
    assert_same_rows(connectivity.critical_links(spark, source), expected)


def test_hub_closure_impact(spark, source):
    hubs = find_top_hubs(GRAPH, 24)
    expected = []
    for original in pieces(GRAPH, hubs):
        remaining = pieces(GRAPH, original, closed=hubs)
        expected += [
            (
                min(c),
                len(c),
                min(original),
                len(original),
                c != largest_component(remaining),
            )
            for c in remaining
        ]
    assert_same_rows(
        connectivity.hub_closure_impact(spark, source, n_hubs=24), expected
    )


def test_corridor_contraction(spark, source):
    non_corridor = {
        station for station, neighbours in GRAPH.items() if len(neighbours) != 2
    }
    expected = []
    for corridor in pieces(GRAPH, GRAPH, closed=non_corridor):
        endpoints = sorted(
            endpoint
            for station in corridor
            for endpoint in GRAPH[station] & non_corridor
        )
        expected.append((min(corridor), len(corridor), *(endpoints or [None, None])))
    assert_same_rows(connectivity.corridor_contraction(spark, source), expected)


def test_communities_recover_cliques_joined_by_bridges(spark, tmp_path):
    cliques = [[f"town {t} stop {n}" for n in range(6)] for t in range(5)]
    routes = [list(pair) for clique in cliques for pair in combinations(clique, 2)]
    routes += [[clique[0] for clique in cliques], ["loner"]]
    cliques_source = write_tables(tmp_path, stops=make_stops_from_routes(routes))
    result_df = connectivity.station_communities(spark, cliques_source)

    total_degree = 2 * (5 * 15 + 4)
    expected = [("loner", "loner", 1, 0, 0, 0.0)]
    for clique, n_external in zip(cliques, [1, 2, 2, 2, 1]):
        modularity_share = 30 / total_degree - ((30 + n_external) / total_degree) ** 2
        expected += [
            (station, clique[0], 6, 15, n_external, modularity_share)
            for station in clique
        ]
    assert_same_rows(result_df, expected)


def test_communities_are_connected_with_high_modularity(spark, source):
    rows = connectivity.station_communities(spark, source).collect()
    assert sorted(row.station_key for row in rows) == sorted(GRAPH)
    modularity_shares = {row.community_key: row.modularity_share for row in rows}
    for key in modularity_shares:
        non_members = {row.station_key for row in rows if row.community_key != key}
        assert len(pieces(GRAPH, GRAPH, closed=non_members)) == 1
    assert sum(modularity_shares.values()) > 0.7
