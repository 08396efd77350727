"""Block-partitioned PageRank must match power iteration while keeping shuffle volume low."""

import numpy as np
import pytest

from railweave.graph import blocks
from railweave.graph.blocks import BlockIterationRunner
from railweave.graph.pagerank import pagerank
from railweave.graph.structure import Graph
from tests.sessions import measure_shuffle_bytes


def test_extra_iterations_shuffle_less_than_rank_vector(spark, lattice):
    def make_action(n):
        return lambda: pagerank(
            lattice.both_ways(), threshold=0, max_iterations=n, home=0
        )

    short_run_bytes, long_run_bytes = (
        measure_shuffle_bytes(spark, make_action(n)) for n in (2, 6)
    )
    assert (long_run_bytes - short_run_bytes) / 4 < 2 * lattice.n_vertices


@pytest.mark.parametrize("loses_caches", [False, True])
def test_ranks_propagate_across_blocks_and_hubs(
    spark, small_thresholds, monkeypatch, loses_caches
):
    original_step = BlockIterationRunner.step

    def evict_then_step(*args):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().removeRdd(
                cached_rdd.id()
            )
        return original_step(*args)

    monkeypatch.setattr(blocks, "STEPS_PER_SAVE", 3)
    monkeypatch.setattr(
        BlockIterationRunner, "step", evict_then_step if loses_caches else original_step
    )
    rng = np.random.default_rng(0)
    weights = rng.integers(1, 4, (200, 200)) * (rng.random((200, 200)) < 0.01)
    weights[70], weights[::3, 150] = 1, 2
    edges = [
        (int(src), int(dst), int(weights[src, dst]))
        for src, dst in np.argwhere(weights)
    ]
    graph = Graph.of_edges(
        spark.createDataFrame(edges, "src long, dst long, weight long")
    )
    assert graph.n_tasks() == 4 and 70 in graph.hub_ids(4)

    expected = np.full(200, 1 / 200)
    for _ in range(5):
        expected = 0.9 * (expected / np.maximum(weights.sum(axis=1), 1)) @ weights
        expected += (1 - expected.sum()) / 200
    ranks = dict(pagerank(graph, threshold=0, max_iterations=5).collect())
    assert ranks == pytest.approx(dict(enumerate(expected)), rel=1e-12)
