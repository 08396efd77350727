"""Tests for connected components on a graph that spans multiple vertex ID ranges."""

from railweave.graph.components import connected_labels
from railweave.graph.structure import Graph
from tests.sessions import measure_shuffle_bytes


def test_components_within_id_ranges_have_low_shuffle_volume(spark, no_broadcasts):
    n_stations, labels = 100_000, {}
    keys = spark.range(n_stations).selectExpr(
        "id", "id + 1000000 AS src", "src + 1 AS dst"
    )
    edges = keys.filter("id % 20000 < 19999").select("src", "dst")
    graph = Graph.of_stations(keys.selectExpr("src AS station_key"), edges)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: labels.update(connected_labels(graph).collect())
    )
    assert len(labels) == n_stations
    assert (
        len({(vertex_id // 20_000, label) for vertex_id, label in labels.items()}) == 5
    )
    assert len(set(labels.values())) == 5
    assert shuffle_bytes < 70 * n_stations
