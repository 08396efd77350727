"""Test that approximate counts and quantiles stay within their error bounds."""

from itertools import product

import pytest

from railweave.plans import profiles
from railweave.plans.network_sql import DIRECTED
from tests.comparison import to_tuples, run_sql


@pytest.fixture(params=["sample_tables", "odd_tables"])
def source(request):
    return request.getfixturevalue(request.param)


def test_network_counts(spark, source):
    counts_sql = f"""{DIRECTED}
        SELECT count(DISTINCT station_name) AS spellings, count(DISTINCT station_key) AS stations,
               count(DISTINCT line_name) AS lines, (SELECT count(*) FROM edges) AS edges
        FROM kept"""
    exact = run_sql(counts_sql, source).to_pylist()[0]
    estimates = dict(profiles.approx_network_counts(spark, source).collect())
    assert estimates == pytest.approx(exact, rel=0.03)


def test_spacing_quantiles(spark, source):
    gaps_sql = f"""{DIRECTED}
        SELECT coalesce(nullif(lower(trim(layout)), ''), 'unknown'), list(gap_km)
        FROM hops WHERE src <> dst GROUP BY 1"""
    gaps = dict(to_tuples(run_sql(gaps_sql, source)))
    rows = profiles.approx_spacing_quantiles(spark, source).collect()
    assert sorted(row[:2] for row in rows) == sorted(product(gaps, (10, 50, 90, 99)))
    for layout, pct, n_hops, estimate in rows:
        assert n_hops == len(gaps[layout]) and estimate in gaps[layout]
        assert sum(gap < estimate for gap in gaps[layout]) <= (pct + 0.5) / 100 * n_hops
        assert (
            sum(gap <= estimate for gap in gaps[layout]) >= (pct - 0.5) / 100 * n_hops
        )
