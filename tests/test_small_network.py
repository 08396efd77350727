"""Check three graphs built from a CSV of 13 synthetic stops against independently computed results.

The data covers an invalid stop number, missing and tied distances, a self-loop, duplicate and
reversed edges, a mid-line outlier, points on the bounding box boundary, and an isolated station.
"""

import pytest

from railweave.graph.pagerank import NotConvergedError, pagerank
from railweave.graph.structure import Adjacency
from railweave.network import DirectedNetwork, MapNetwork, MultiNetwork
from railweave.operators.linking import links_with_line_arrays
from railweave.sources.tables import read_stops
from tests.brute_force import power_iteration
from tests.comparison import assert_same_rows

STOPS = """No,Name,Dist. (km),Line,Opened,Layout,Latitude,Longitude
1,Alder,0,North,,,28.5,77.0
2,Birch [Conn: East],1,North,,,28.5,77.25
3,Cedar,2,North,,,28.5,28.5
4,"Dune ",3,North,,,28.75,77.5
x,Gorse,4,North,,,29.0,77.75
1,ALDER,0,East,,,28.75,77.0
2,"Birch  [Conn: North,West]",1.5,East,,,28.75,77.25
3,birch,2,East,,,28.625,77.25
4,Elm,,East,,,29.5,78.5
1,Birch,0,West,,,28.625,77.25
2,Alder,0,West,,,28.625,77.0
3,Dune,2,West,,,28.75,77.5
1,Fir,0,Solo,,,28.0,76.5
"""


@pytest.fixture(scope="module")
def raw_stops(spark, tmp_path_factory):
    csv_path = tmp_path_factory.mktemp("small") / "stops.csv"
    csv_path.write_text(STOPS)
    return read_stops(spark, str(csv_path))


@pytest.fixture(scope="module")
def directed(raw_stops):
    return DirectedNetwork(raw_stops)


def approx_ranks_by_initial(network):
    return pytest.approx(
        {key[0]: rank for key, rank in network.ranks.collect()}, abs=1e-6
    )


def test_directed_graph(directed):
    edges = {(src[0], dst[0]): weight for src, dst, weight in directed.edges.collect()}
    assert edges == {
        ("a", "b"): 2,
        ("a", "d"): 1,
        ("b", "a"): 1,
        ("b", "c"): 1,
        ("c", "d"): 1,
    }
    degrees = {
        row[0][0]: (row.in_degree, row.out_degree) for row in directed.degrees.collect()
    }
    assert degrees == dict(a=(1, 2), b=(1, 2), c=(1, 1), d=(2, 0), f=(0, 0))
    birch = directed.stations.filter("station_key = 'birch'")
    assert_same_rows(birch, [("birch", "Birch [Conn: East]", 28.625, 77.25, 3, 4)])
    expected = dict(a=0.188311, b=0.207792, c=0.188311, d=0.320780, f=0.094805)
    assert approx_ranks_by_initial(directed) == expected


def test_map_graph(raw_stops):
    network = MapNetwork(raw_stops)
    links = {
        row.a[0] + row.b[0]: row.lines
        for row in links_with_line_arrays(network.hops).collect()
    }
    assert links == dict(
        ab=["East", "North", "West"], ad=["West"], bd=["North"], be=["East"]
    )
    expected = dict(a=0.241120, b=0.360752, d=0.241120, e=0.132616, f=0.024390)
    assert approx_ranks_by_initial(network) == expected


def test_multigraph(raw_stops):
    network = MultiNetwork(raw_stops)
    hops = sorted(row.src[0] + row.dst[0] for row in network.hops.collect())
    assert hops == ["ab", "ab", "ad", "ba", "bb", "bc", "cd", "dg"]
    assert network.spellings.count() == 11
    expected = dict(
        a=0.768860, b=1.204389, c=0.768860, d=1.298704, f=0.427644, g=1.531543
    )
    assert approx_ranks_by_initial(network) == expected


def test_fixed_iteration_pagerank_matches_power_iteration(directed):
    weights = {
        (edge.src, edge.dst): edge.weight for edge in directed.graph.edges.collect()
    }
    ranks = pagerank(directed.graph, threshold=0, max_iterations=3)
    assert_same_rows(ranks, power_iteration(range(5), weights, 3).items())


def test_pagerank_recovers_from_cache_eviction(spark, directed, monkeypatch):
    original_follow = Adjacency.follow

    def evict_then_follow(adjacency, state):
        spark.catalog.clearCache()
        return original_follow(adjacency, state)

    monkeypatch.setattr(Adjacency, "follow", evict_then_follow)
    weights = {
        (edge.src, edge.dst): edge.weight for edge in directed.graph.edges.collect()
    }
    ranks = pagerank(directed.graph, threshold=0, max_iterations=10)
    assert_same_rows(ranks, power_iteration(range(5), weights, 10).items())


def test_pagerank_fails_cleanly_when_it_does_not_converge(spark, directed):
    original_conf = spark.conf.getAll
    with pytest.raises(NotConvergedError):
        pagerank(directed.graph, max_iterations=2)
    assert spark.conf.getAll == original_conf
