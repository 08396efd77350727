"""Test that empty input gives empty or zero results, except in random forest jobs, which raise."""

import pytest

from railweave.catalog import all_jobs
from tests.comparison import assert_matches_sql, get_reference_sql
from tests.tables import write_tables

JOBS = all_jobs()
JOBS_REQUIRING_STATIONS = {
    "feature_importance",
    "forest_holdout",
    "ridership_forest",
    "score_updated_network",
    "station_analysis_job",
}


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", sorted(JOBS.keys() - JOBS_REQUIRING_STATIONS))
def test_job_accepts_empty_tables(spark, empty_tables, name):
    result_df = JOBS[name](spark, empty_tables)
    if sql := get_reference_sql(JOBS[name]):
        assert_matches_sql(result_df, sql, empty_tables)
    elif name == "approx_network_counts":
        assert [row.estimate for row in result_df.collect()] == [0, 0, 0, 0]
    else:
        assert result_df.collect() == []


@pytest.mark.parametrize("name", sorted(JOBS_REQUIRING_STATIONS))
def test_random_forest_job_rejects_empty_tables(spark, empty_tables, name):
    with pytest.raises(ValueError, match="at least two stations"):
        JOBS[name](spark, empty_tables)
