"""Tests for incremental PageRank on a multi-block graph."""

import pytest

from railweave.graph.pagerank import incremental_pagerank
from tests.sessions import measure_shuffle_bytes


def test_extra_iterations_shuffle_less_than_rank_vector(spark, lattice):
    def run_pagerank(tolerance):
        ranks = incremental_pagerank(lattice.both_ways(), tolerance=tolerance).collect()
        assert [row.pagerank for row in ranks] == pytest.approx(
            [1] * lattice.n_vertices
        )

    # Rank deltas fall below these tolerances after two and six iterations, respectively.
    short_run_bytes, long_run_bytes = (
        measure_shuffle_bytes(spark, lambda: run_pagerank(tolerance))
        for tolerance in (0.12, 0.06)
    )
    assert (long_run_bytes - short_run_bytes) / 4 < 2 * lattice.n_vertices
