"""Tests for scan volume and dirty-row handling in update batches. All stops are synthetic."""

from railweave.operators import chains, changes
from railweave.plans.streams_sql import STREAM_STATION_DEGREES
from railweave.sources import versioned
from railweave.sources.tables import read_stops
from railweave.sources.versioned import VersionedTable
from railweave.streaming.live_graph import LiveGraph
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.sessions import with_row_counter, count_rows_scanned
from tests.tables import START_TIME, as_arrow, write_tables

STOPS = [
    (1, "1", "Ash", "0", "Red", None, None, "28.5", "77"),
    (2, "2", "Birch", "1", "Red", None, None, "28.5", "77"),
    (3, "2", "Second of its number", "2", "Red", None, None, "28.5", "77"),
    (4, "3", "Cedar", "3", "Red", None, None, "28.5", "77"),
    (5, "1", None, "0", "Unnamed", None, None, "28.5", "77"),
    (6, "1", "Unplaced", "0", "Unplaced", None, None, None, None),
    (7, "1", "No line", "0", None, None, None, "28.5", "77"),
    (8, "1", "[note]", "0", "Blue", None, None, "28.5", "77"),
    (9, "2", "Ash", "1", "Blue", None, None, "28.5", "77"),
]


def edit(update_id, operation, line, stop_no, name=None, dist_km=None):
    return (
        update_id,
        START_TIME,
        START_TIME,
        operation,
        line,
        stop_no,
        name,
        dist_km,
        None,
        None,
        "28.5",
        "77",
    )


def test_handles_dirty_rows_and_lines_without_valid_stops(spark, tmp_path):
    first_batch = [
        edit(1, "upsert", "Unnamed", "1", "Birch", "0"),
        *2 * [edit(2, "upsert", "Unnamed", "2", "Dell", "1")],
        edit(3, "upsert", "Red", "2", "Elm", "1"),
        edit(4, "upsert", None, "1", "No line", "0"),
        edit(5, "delete", "Blue", "2"),
    ]
    second_batch = [
        edit(6, "upsert", "Red", "3", None, "3"),
        edit(7, "delete", "Unplaced", "1"),
        *first_batch,
    ]
    source = write_tables(
        tmp_path, stops=STOPS, stop_updates=first_batch + second_batch
    )
    live_graph = LiveGraph(read_stops(spark, source), str(tmp_path / "live"))
    for batch_id, batch in enumerate([first_batch, second_batch]):
        live_graph.apply_batch(
            spark.createDataFrame(as_arrow("stop_updates", batch)), batch_id
        )
    assert_matches_sql(live_graph.degrees.read(), STREAM_STATION_DEGREES, source)


def test_changed_hops_excludes_unchanged_rows(spark):
    def make_hops(*hop_specs):
        rows = [
            ("Red", 0, float(n), float(n), src, None, 9.0, dst)
            for n, src, dst in hop_specs
        ]
        return spark.createDataFrame(rows, chains.HOP_SCHEMA)

    old_hops = make_hops((0, None, "a"), (1, "a", "b"), (2, "b", None))
    new_hops = make_hops((0, None, "a"), (1, "a", None), (3, "c", "a"))
    changed_df = chains.changed_hops(old_hops, new_hops).select(
        "stop_no", "old.src", "new.src"
    )
    assert_same_rows(changed_df, [(1.0, "a", "a"), (2.0, "b", None), (3.0, None, "c")])


def test_rechain_reads_both_hop_endpoints_in_one_scan(spark, tmp_path):
    register = changes.base_register(
        read_stops(spark, write_tables(tmp_path, stops=STOPS))
    )
    rows = chains.build_hops(register).collect()
    hops, n_read = with_row_counter(spark.createDataFrame(rows, chains.HOP_SCHEMA))
    assert_same_rows(
        chains.rechain(hops, register.filter("stop_no = 2")), map(tuple, rows)
    )
    # The second scan identifies new lines.
    assert n_read.value == 2 * len(rows)


def test_lookup_scans_each_version_once(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), ["id"], "id BIGINT, note STRING", ["id"]
    )
    table.merge(spark.range(1_000).selectExpr("id", "'first' AS note"), 0)
    table.merge(
        spark.range(500).selectExpr("id", "string(NULL) AS note"),
        1,
        spark.range(500, 600),
    )
    matched_df = table.lookup(spark.range(1_000))
    assert_same_rows(matched_df.groupBy("note").count(), [(None, 500), ("first", 400)])
    # Use few enough keys to skip the Bloom filter, whose rows would add to the scan count.
    assert count_rows_scanned(table.lookup(spark.range(300, 700))) == 1_000 + 600


def test_lookup_finds_key_after_many_duplicates(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"], "id BIGINT", ["id"])
    table.merge(spark.range(5), 0)
    n_duplicates = 10 * versioned.MAX_SKIPPING_KEYS
    lookup_keys = spark.range(n_duplicates + 1).selectExpr(
        f"id DIV {n_duplicates} AS id"
    )
    assert_same_rows(table.lookup(lookup_keys), [(0,), (1,)])
    assert table.lookup(lookup_keys.limit(0)).isEmpty()
