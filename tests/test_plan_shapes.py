"""Query plan checks for scan-bound jobs: few shuffles, column pruning and no Python UDFs."""

import re

import pytest

from railweave import network
from railweave.catalog import all_jobs
from railweave.network import DirectedNetwork
from railweave.operators.ordering import OrderedGroups
from railweave.sources.tables import read_stops
from tests.sessions import with_row_counter


@pytest.fixture
def plan_of(spark, sample_tables, capsys):
    def explain(job_name: str) -> str:
        all_jobs()[job_name](spark, sample_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_multigraph_scan_prunes_unused_columns(plan_of):
    columns = "row_ord:bigint,station_name:string,dist_km:string,line_name:string"
    assert f"ReadSchema: struct<{columns}>" in plan_of("multigraph_degrees")


def test_top_n_avoids_global_sort(plan_of):
    plan = plan_of("busiest_stations")
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_edges_scan_stops_twice_including_sampling(spark, sample_tables):
    stops = read_stops(spark, sample_tables)
    instrumented_df, n_read = with_row_counter(stops)
    DirectedNetwork(instrumented_df).edges.collect()
    assert n_read.value == 2 * stops.count()


def test_range_boundaries_appear_once_in_plan(spark, small_thresholds, capsys):
    df = spark.range(400).selectExpr(
        "'long' AS line", "concat('stop', id, 'x') AS name"
    )
    OrderedGroups.of(df, ["line"], ["name"]).with_next("name").rows.explain("formatted")
    boundaries = re.findall(r"stop\d+x", capsys.readouterr().out)
    assert len(boundaries) == len(set(boundaries)) > 8
