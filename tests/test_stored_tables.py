"""Tests for persisted tables: versioning, idempotent reruns and failure recovery."""

import pytest
from pyspark.errors import PySparkException

from railweave.graph import refresh
from railweave.graph.pagerank import NotConvergedError, pagerank
from railweave.operators.linking import EDGE_SCHEMA
from railweave.plans import updates
from railweave.plans.updates_sql import MERGE_STOP_UPDATES, MERGED, register_graph_sql
from railweave.sources import versioned
from railweave.sources.versioned import VersionedTable
from tests.brute_force import power_iteration
from tests.comparison import assert_matches_sql, assert_same_rows, to_tuples, run_sql
from tests.sessions import count_rows_scanned
from tests.tables import make_dirty_tables, write_tables


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), ["id"], "id BIGINT, note STRING")


def notes(spark, start, stop, note_expr):
    return spark.range(start, stop).selectExpr("id", f"string({note_expr}) AS note")


def list_entry_names(directory):
    return sorted(entry.name for entry in directory.iterdir())


def test_merge_applies_upserts_and_deletes_and_compacts(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "CHANGES_PER_SNAPSHOT", 2)
    assert table.read().isEmpty()
    table.merge(notes(spark, 0, 3, "'a'"), 0)
    table.merge(notes(spark, 2, 4, "NULL"), 1, deletes=spark.range(1))
    table.merge(notes(spark, 0, 1, "'c'"), 2, deletes=spark.range(3, 4))
    assert not table.merge(notes(spark, 0, 9, "'repeated'"), 2)

    assert_same_rows(table.read(as_of=1), [(1, "a"), (2, None), (3, None)])
    assert_same_rows(table.read(), [(0, "c"), (1, "a"), (2, None)])
    assert list_entry_names(tmp_path)[-1] == "0000000002-snapshot"


def test_table_instance_expires_only_versions_it_wrote(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "CHANGES_PER_SNAPSHOT", 2)
    table.merge(notes(spark, 0, 1, "0"), 0)
    reopened = VersionedTable(
        spark, str(tmp_path), ["id"], "id BIGINT, note STRING", keep_versions=2
    )
    for version in (1, 2, 3):
        reopened.merge(notes(spark, version, version + 1, version), version)
    retained_dirs = ["0000000000-snapshot", "0000000002-snapshot", "0000000003-changes"]
    assert list_entry_names(tmp_path) == retained_dirs
    assert reopened.obsolete_folders(2) == [str(tmp_path / retained_dirs[0])]
    assert_same_rows(reopened.read(as_of=2), [(0, "0"), (1, "1"), (2, "2")])


def test_lookup_uses_data_skipping(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), ["id"], "id BIGINT, note STRING", ["id"]
    )
    table.merge(notes(spark, 0, 400_000, "'a'"), 0)
    table.merge(notes(spark, 11, 100_000, "'b'"), 1, deletes=spark.range(10))
    matched_df = table.lookup(spark.range(12))
    assert 0 < count_rows_scanned(matched_df) < 400_000 / 2
    assert_same_rows(matched_df, [(10, "a"), (11, "b")])
    assert (
        count_rows_scanned(table.lookup(spark.range(12), as_of=0))
        <= 12 * versioned.ROWS_PER_PAGE
    )
    assert (
        table.lookup(spark.range(versioned.MAX_SKIPPING_KEYS), as_of=0).count() == 512
    )
    assert table.lookup(spark.range(5_000)).count() == 4_990


def test_failed_write_preserves_previous_version(spark, table):
    table.merge(notes(spark, 0, 2, "'a'"), 0)
    with pytest.raises(PySparkException):
        table.merge(notes(spark, 0, 8, "if(id = 7, raise_error('stopped'), 'b')"), 1)
    assert_same_rows(table.read(), [(0, "a"), (1, "a")])
    assert table.merge(notes(spark, 1, 2, "'b'"), 1)
    assert_same_rows(table.read(), [(0, "a"), (1, "b")])


def test_register_and_edges_update_incrementally(spark, odd_tables, tmp_path):
    tables = make_dirty_tables()
    partial_source = write_tables(
        tmp_path / "earlier",
        stops=tables["stops"],
        stop_updates=tables["stop_updates"][:60],
    )
    out_dir = tmp_path / "out"
    for source in (partial_source, odd_tables, odd_tables):
        merged_df = updates.merge_stop_updates(spark, source, str(out_dir))
        updates.edge_changes(spark, source, str(out_dir))

    assert_matches_sql(merged_df, MERGE_STOP_UPDATES, odd_tables)
    edges = VersionedTable(
        spark, str(out_dir / "current_edges"), ["src", "dst"], EDGE_SCHEMA
    )
    expected_edges_sql = f"{MERGED} FROM ({register_graph_sql('merged')} FROM edges)"
    assert_matches_sql(edges.read(), expected_edges_sql, odd_tables)
    assert edges.latest_version() == 2
    assert list_entry_names(out_dir / "merged_stops") == [
        "0000000000-snapshot",
        "0000000001-changes",
    ]


def test_pagerank_refresh_resumes_after_failure(
    spark, odd_tables, tmp_path, monkeypatch
):
    initial_states = []

    def pagerank_failing_once(graph, start, on_progress, **options):
        initial_states.append(start)
        if len(initial_states) == 1:
            options["max_iterations"] = 2
        return pagerank(graph, start=start, on_progress=on_progress, **options)

    monkeypatch.setattr(refresh, "pagerank", pagerank_failing_once)
    with pytest.raises(NotConvergedError):
        updates.pagerank_refresh(spark, odd_tables, str(tmp_path))
    rows = updates.pagerank_refresh(spark, odd_tables, str(tmp_path)).collect()
    assert [state is not None for state in initial_states] == [False, True, True]

    versions = [("base", "rank_before", "added"), ("merged", "rank_after", "removed")]
    for register, column, excluded_status in versions:
        graph_sql = f"{MERGED} FROM ({register_graph_sql(register)}"
        stations = run_sql(f"{graph_sql} FROM stations)", odd_tables)[
            "station_key"
        ].to_pylist()
        edges = to_tuples(run_sql(f"{graph_sql} FROM edges)", odd_tables))
        expected = power_iteration(stations, {edge[:2]: edge[2] for edge in edges}, 300)
        ranks = {
            row.station_key: row[column]
            for row in rows
            if row.status != excluded_status
        }
        assert ranks.keys() == expected.keys()
        assert sum(ranks.values()) == pytest.approx(1)
        assert (
            sum(abs(ranks[station] - expected[station]) for station in expected) <= 0.01
        )
