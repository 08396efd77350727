"""Splitting and salting must distribute a skewed group across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    last,
    lead,
    row_number,
    spark_partition_id,
)

from railweave import session
from railweave.graph.structure import Graph, adjacency_of, gather
from railweave.operators.ordering import OrderedGroups, number_rows
from railweave.operators.skew import Salting, salted_join
from railweave.sources.workspace import store
from tests.comparison import assert_same_rows, to_tuples
from tests.sessions import scoped_settings

N_ROWS = 48_000


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: one group has a third of the rows, and half of those share a sort key."""
    return spark.range(N_ROWS).selectExpr(
        "if(id % 3 = 0, 'hot \"\u00e9', string(id % 400)) AS line",
        "if(id % 2 = 0, double('inf'), double(hash(id) % 50)) AS km",
        "id",
        "if(id % 9001 = 0, id, NULL) AS rare",
    )


def test_ordered_groups_match_window_functions(rows):
    groups = OrderedGroups.of(rows, ["line"], ["km"], ties=["id"])
    groups = (
        groups.with_position("seq").with_next("id").with_running_sum("id", "so_far")
    )

    asc_window = Window.partitionBy("line").orderBy("km", "id")
    desc_window = Window.partitionBy("line").orderBy(desc("km"), desc("id"))
    nearest_cols = [
        last("rare", True).over(window.rowsBetween(Window.unboundedPreceding, -1))
        for window in (asc_window, desc_window)
    ]
    window_cols = [
        column.over(asc_window) for column in (row_number(), lead("id"), F.sum("id"))
    ]
    expected = to_tuples(rows.select("*", *window_cols, *nearest_cols))
    assert_same_rows(groups.with_nearest("rare", "before", "after").rows, expected)


def test_skewed_group_is_sorted_by_multiple_tasks(spark, rows):
    ordered_df = (
        OrderedGroups.of(rows, ["line"], ["km"], ties=["id"]).with_next("id").rows
    )
    hot_key_df = ordered_df.withColumn("task", spark_partition_id()).filter(
        "line LIKE 'hot%'"
    )
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows_per_task = [
            n for _, n in hot_key_df.groupBy("task").agg(count("next_id")).collect()
        ]
    assert sum(rows_per_task) == N_ROWS // 3 - 1
    assert len(rows_per_task) > 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, how):
    sizes = rows.groupBy("line").count().filter("line NOT LIKE '1%'")
    assert_same_rows(
        salted_join(rows, sizes, "line", how), to_tuples(rows.join(sizes, "line", how))
    )


def test_salting_splits_only_the_hot_key(rows):
    salting = Salting.measure(rows, ["line"])
    bucket_sizes = salting.scatter(rows).groupBy(*salting.join_keys).count()
    assert list(salting.parts.values()) == [4]
    assert bucket_sizes.agg(F.max("count")).first()[0] < N_ROWS / 10


def test_rows_are_numbered_across_partitions(spark, rows):
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df, n_rows = number_rows(
            rows.selectExpr("-id AS key"), ["key"], "position"
        )
    assert n_rows == N_ROWS
    assert len(numbered_df.inputFiles()) > 1
    assert numbered_df.filter(f"position <> key + {N_ROWS - 1}").isEmpty()


def test_adjacency_sizes_partitions_without_changing_session_config(spark, monkeypatch):
    monkeypatch.setattr(session, "MAX_TASK_BYTES", 2**23)
    edges = spark.range(200_000).selectExpr(
        "if(id < 15000, -1, id) src", "id dst", "1L weight"
    )
    graph = Graph.of_edges(edges)
    original_conf = spark.conf.getAll
    assert (graph.n_tasks(), graph.n_tasks(state_bytes=512)) == (4, 25)
    with adjacency_of(graph, state_bytes=512) as adjacency:
        assert spark.conf.getAll == original_conf
        messages = adjacency.follow(graph.vertices).withColumn(
            "task", spark_partition_id()
        )
        assert messages.select("task").distinct().count() == 25
        assert messages.filter("id = -1").select("task").distinct().count() > 2
        assert store(gather(messages, "count(*) AS n")).sparkSession is spark
