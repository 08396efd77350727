"""Test file reads and writes. All malformed and edge-case contents are synthetic."""

import logging
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

from railweave.cli import main
from railweave.graph.cuts import SpanningForest
from railweave.graph.structure import Graph
from railweave.operators import stations
from railweave.operators.exchange import validate_referential_integrity
from railweave.plans import directed, files, register, updates
from railweave.plans.directed_sql import BUSIEST_STATIONS, DIRECTED_EDGES
from railweave.sources.csv_files import read_csv, write_csv
from railweave.sources.deliveries import HEADER
from railweave.sources.stop_csv import StopCsv
from railweave.sources.tables import read_stops
from railweave.sources.workspace import (
    RollingStore,
    cleans_up,
    get_shared_folder,
    store,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.sessions import scoped_settings
from tests.tables import (
    EDGE_CASE_NAMES,
    START_TIME,
    as_arrow,
    make_stops_from_routes,
    write_tables,
)


def test_csv_round_trip_preserves_text(spark, tmp_path):
    edge_cases = [
        *EDGE_CASE_NAMES,
        "",
        '"',
        '""',
        "\\",
        "\r",
        "\n",
        "null",
        "\ufeffx",
        "a\0b",
        "\t",
    ]
    rows = [(name, n, name) for n, name in enumerate(edge_cases)]
    df = spark.createDataFrame(rows, "first STRING, n BIGINT, last STRING")
    location = write_csv(df, str(tmp_path), "names")
    assert_same_rows(read_csv(spark, location, df.schema), rows)


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "nodes").mkdir()
    (tmp_path / "nodes" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(1), str(tmp_path), "nodes")


def test_stop_csv_preserves_row_order_across_files_and_splits(spark, tmp_path):
    for file_name, numbers in {"a.csv": range(5), "b.csv": range(5, 900)}.items():
        records = [f"NA,Line,Stop {n},{n}" for n in numbers]
        (tmp_path / file_name).write_text(
            "\r\n".join(["Built,Route,Name,Dist. (km)", *records])
        )
    headers = dict(
        opened="Built", line_name="Route", station_name="Name", dist_km="Dist. (km)"
    )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": 4_096}):
        stops_df = read_stops(
            spark, StopCsv(str(tmp_path), headers, ["NA"], splittable=True)
        )
    nulls = (None,) * 4
    expected = [(n + 1, None, f"Stop {n}", str(n), "Line", *nulls) for n in range(900)]
    assert_same_rows(stops_df, expected)


def test_missing_or_malformed_input_raises_clear_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_stops(spark, str(tmp_path / "nowhere"))
    with pytest.raises(FileNotFoundError, match="stops"):
        read_stops(spark, str(tmp_path))
    (tmp_path / "two.csv").write_text("a,b\n1,2\n")
    with pytest.raises(ValueError, match="2 columns"):
        read_stops(spark, str(tmp_path / "two.csv"))


def test_format_detection_ignores_hidden_directories(spark, tmp_path):
    (tmp_path / "_logs").mkdir()
    (tmp_path / "_logs" / "0").write_text("not data")
    with pytest.raises(FileNotFoundError):
        read_stops(spark, str(tmp_path))
    pq.write_table(
        as_arrow("stops", make_stops_from_routes([["Elm"]])),
        tmp_path / "part-0.parquet",
    )
    assert read_stops(spark, str(tmp_path)).count() == 1


def test_exported_graph_passes_audit_and_round_trips(spark, odd_tables, tmp_path):
    export_dir = str(tmp_path / "export")
    files.export_graph(
        spark,
        write_tables(tmp_path, stops=make_stops_from_routes([["Old", "Run"]])),
        export_dir,
    )
    files.export_graph(spark, odd_tables, export_dir)
    for name, header in {"nodes": b"Id,Label\n", "edges": b"Source,Target\n"}.items():
        parts = Path(export_dir, name).glob("*.csv")
        assert {part.read_bytes()[: len(header)] for part in parts} == {header}
    findings = files.audit_graph_export(spark, export_dir).collect()
    assert {finding.problem for finding in findings} == {"unused_node"}
    unweighted_sql = f"SELECT src, dst, 1 AS weight FROM ({DIRECTED_EDGES})"
    assert_matches_sql(
        files.import_graph(spark, export_dir), unweighted_sql, odd_tables
    )


@pytest.mark.parametrize(
    ("node_ids", "message"), [([1, 2, 2], "2 stations"), ([1], "0 stations")]
)
def test_rejects_duplicate_or_missing_node_ids(spark, node_ids, message):
    nodes_df = spark.createDataFrame([(n,) for n in node_ids], "node_id BIGINT")
    with pytest.raises(ValueError, match=message):
        validate_referential_integrity(
            nodes_df, spark.sql("SELECT 1L AS source_id, 2L AS target_id")
        )


def test_directory_ingest_is_idempotent(spark, tmp_path):
    landing = tmp_path / "landing"
    out_dir = tmp_path / "out"
    landing.mkdir()
    valid = "1,Elm,0,Red,,,28.5,77"
    incomplete = "x,Oak,1,Red,,,28.5,77"
    malformed = "2,Ash"
    (landing / "good.csv").write_text("\n".join([HEADER, valid, incomplete, malformed]))
    (landing / "bad.csv").write_text("1;Elm")
    for _ in range(2):
        files.ingest_stop_files(spark, str(landing), str(out_dir))
    loaded_df = spark.read.parquet(str(out_dir / "loaded_stops")).drop("file_id")
    assert_same_rows(loaded_df, [(2, 1.0, "Elm", 0.0, "Red", None, None, 28.5, 77.0)])
    assert_same_rows(
        spark.read.parquet(str(out_dir / "quarantined_records")).drop("file_id"),
        [
            (1, "bad_file", "1;Elm"),
            (3, "incomplete", incomplete),
            (4, "malformed", malformed),
        ],
    )


def test_rejected_and_superseded_deliveries_are_counted(spark, odd_tables, tmp_path):
    files.file_network_degrees(spark, odd_tables, str(tmp_path))
    summary = spark.read.parquet(str(tmp_path / "delivery_summary")).first()
    assert summary.asDict() == {"n_current": 3, "n_superseded": 4, "n_rejected": 4}


def test_quarantine_tables_preserve_raw_rows(spark, tmp_path):
    stop = (1, "12a", "Elm", "0", "Red", None, None, "77", "28.5")
    update = (1, START_TIME, START_TIME, "Upsert", "Red", "1", *[None] * 6)
    source = write_tables(
        tmp_path,
        stops=[stop],
        stop_updates=[update, update],
        legacy_nodes=[(1, "Elm"), (2, "")],
        legacy_edges=[(1, 1), (1, 2), (1, 2), (None, 1)],
    )
    out_dir = str(tmp_path / "out")
    for job in (
        register.rejected_stops,
        updates.merge_stop_updates,
        files.import_graph,
    ):
        job(spark, source, out_dir)
    expected = {
        "rejected_stops": [(*stop, "stop_no,outside_box", False, False, True)],
        "invalid_updates": [update],
        "quarantined_edges": [(1, 2, 2, "elm", None), (None, 1, 1, None, "elm")],
    }
    for name, rows in expected.items():
        assert_same_rows(spark.read.parquet(f"{out_dir}/{name}"), rows)


def test_report_logs_when_no_station_is_isolated(spark, tmp_path, caplog):
    write_tables(tmp_path, stops=make_stops_from_routes([["Elm", "Oak", "Elm"]]))
    with caplog.at_level(logging.INFO, "railweave"):
        report_df = directed.station_ranking_report(
            spark, str(tmp_path / "stops.parquet")
        )
    assert "No station is isolated" in caplog.text
    assert report_df.count() == 6


def test_command_line(spark, odd_tables, tmp_path, capsys):
    main(["busiest_stations", "--input", odd_tables, "--output", str(tmp_path)])
    output_df = spark.read.parquet(str(tmp_path / "busiest_stations"))
    assert_matches_sql(output_df, BUSIEST_STATIONS, odd_tables)
    main(["within_bounds", "--input", odd_tables, "--box", "29", "30", "76", "77"])
    assert "Far Away" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["clean_stops", "--input", str(tmp_path / "nowhere")])
    assert "Input not found" in capsys.readouterr().err


def test_rolling_store_keeps_only_latest_state(spark):
    shared_dir = Path(get_shared_folder(spark))
    paths_before = set(shared_dir.iterdir())
    rolling_store = RollingStore()
    state_df = spark.range(3)
    for _ in range(3):
        state_df, metrics = rolling_store.save(
            state_df.selectExpr("id + 1 AS id"), total="sum(id)"
        )
    assert metrics == {"total": 12}
    assert len(set(shared_dir.iterdir()) - paths_before) == 1


def test_cleans_up_deletes_only_intermediate_tables(spark):
    shared_dir = Path(get_shared_folder(spark))
    input_df = store(spark.range(3))
    paths_before = set(shared_dir.iterdir())
    store_twice = cleans_up(lambda df: store(store(df)))
    assert (
        cleans_up(lambda df: store_twice(store_twice(df)))(input_df).count()
        == input_df.count()
        == 3
    )
    assert len(set(shared_dir.iterdir()) ^ paths_before) == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_every_delivered_file_is_accounted_for(spark, tmp_path):
    landing = tmp_path / "landing"
    (landing / "_late").mkdir(parents=True)
    for name, stop in {
        "good.csv": "Elm",
        "_north.csv": "Oak",
        "_late/.a b.csv": "Ash",
    }.items():
        (landing / name).write_text(f"{HEADER}\n1,{stop},0,{stop} Line,,,28.5,77")
    for name in ("empty.csv", "_SUCCESS", ".old.csv.crc"):
        (landing / name).touch()
    status_df = files.ingest_stop_files(spark, str(landing)).select(
        "status", "station_name"
    )
    assert_same_rows(
        status_df, [("bad_file", None), *[("loaded", s) for s in ("Elm", "Oak", "Ash")]]
    )
    assert (
        files.file_network_degrees(spark, str(landing), str(tmp_path / "out")).count()
        == 3
    )
    summary = spark.read.parquet(str(tmp_path / "out" / "delivery_summary")).first()
    assert summary.asDict() == {"n_current": 3, "n_superseded": 0, "n_rejected": 1}
    assert files.ingest_stop_files(spark, str(landing / "_late")).count() == 1


def test_station_aliases_rejects_id_collisions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stations, "stable_id", length)
    with pytest.raises(ValueError, match="Id 3 belongs to 2 stations"):
        register.station_aliases(
            spark,
            write_tables(tmp_path, stops=make_stops_from_routes([["Elm", "Oak"]])),
        )


def test_spanning_forest_keeps_only_its_two_tables(spark):
    path = Graph.of_edges(spark.range(9).selectExpr("id AS src", "id + 1 AS dst"))
    shared_dir = Path(get_shared_folder(spark))
    paths_before = set(shared_dir.iterdir())
    forest = SpanningForest.of(
        replace(path, vertices=path.vertices.selectExpr("id", "1 n_links"))
    )
    assert len(set(shared_dir.iterdir()) - paths_before) == 2
    assert forest.bridges().count() == 9
