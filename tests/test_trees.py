"""Aggregations over a tree with a high-degree vertex, a long branch and edges between all blocks."""

import random

import pytest

from railweave.graph import cuts, trees
from railweave.graph.structure import Graph
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("doubles", [False, True])
def test_aggregations_fall_back_to_joins_only_at_step_limit(
    spark, small_thresholds, monkeypatch, doubles
):
    if doubles:
        monkeypatch.setattr(trees, "MAX_STEPS", 1)
    else:
        monkeypatch.delattr(cuts, "gather")
    rng = random.Random(0)
    n_vertices = 12 if doubles else 300
    shuffled_ids = sorted(
        range(n_vertices // 3, n_vertices), key=lambda _: rng.random()
    )
    order = [*range(n_vertices // 3), *shuffled_ids]
    paths_to_root = {0: [0]}
    for index, vertex in enumerate(order[1:], 1):
        is_on_branch = index < n_vertices // 3
        parent = (
            vertex - 1 if is_on_branch else rng.choice([2, rng.choice(order[:index])])
        )
        paths_to_root[vertex] = [vertex, *paths_to_root[parent]]
    edges = [tuple(path[:2]) for path in paths_to_root.values() if len(path) > 1]
    graph = Graph.of_edges(spark.createDataFrame(edges, "src long, dst long"))
    aggregator = cuts._TreeAggregator(graph, graph.edges.toDF("id", "parent"))

    values_df = graph.vertices.selectExpr(
        "id", "id AS total", "-id AS low", "id AS high"
    )
    subtrees = {
        vertex: [n for n in paths_to_root if vertex in paths_to_root[n]]
        for vertex in paths_to_root
    }
    assert_same_rows(
        aggregator.over_subtrees(values_df, total="sum", low="min", high="max"),
        [(vertex, sum(ids), -max(ids), max(ids)) for vertex, ids in subtrees.items()],
    )
    assert_same_rows(
        aggregator.sum_from_root(values_df.select("id", "total"), "total"),
        [(vertex, sum(path)) for vertex, path in paths_to_root.items()],
    )
