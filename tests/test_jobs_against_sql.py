"""Every job that has a reference SQL query must match that query's result."""

import pytest

from railweave.catalog import all_jobs
from tests.comparison import assert_matches_sql, get_reference_sql

JOBS = {name: job for name, job in all_jobs().items() if get_reference_sql(job)}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_dirty_data_with_skew_handling(
    spark, odd_tables, small_thresholds, name
):
    assert_matches_sql(
        JOBS[name](spark, odd_tables), get_reference_sql(JOBS[name]), odd_tables
    )
