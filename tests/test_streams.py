"""A stream that fails in mid-batch and later finds more input must lose and repeat nothing."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from railweave.operators import chains
from railweave.plans import streams
from railweave.plans.files_sql import INGEST_STOP_FILES, VALIDATED_RECORDS
from railweave.plans.updates_sql import IS_VALID, MERGED, register_graph_sql
from railweave.sources.tables import read_stops
from railweave.sources.versioned import VersionedTable
from railweave.streaming.live_files import LiveFiles
from railweave.streaming.live_graph import LiveGraph
from tests.comparison import assert_matches_sql, assert_same_rows, get_reference_sql
from tests.sessions import count_rows_scanned
from tests.tables import START_TIME, as_arrow, make_dirty_tables


@pytest.fixture
def interrupted(spark, tmp_path, monkeypatch):
    """Run a job over a growing folder, failing once just after a table took its second batch."""

    def run(job, feed: str, failing_version: int) -> tuple[str, str]:
        tables = make_dirty_tables()
        source = tmp_path / "source"
        out_dir = tmp_path / "out"
        (source / f"{feed}.parquet").mkdir(parents=True)
        pq.write_table(as_arrow("stops", tables["stops"]), source / "stops.parquet")

        def deliver(part: int) -> None:
            rows = as_arrow(feed, tables[feed][part::3])
            pq.write_table(rows, source / f"{feed}.parquet" / f"{part}.parquet")

        merge = VersionedTable.merge

        def merge_then_fail(table, upserts, version, deletes=None):
            is_merged = merge(table, upserts, version, deletes)
            if version == failing_version:
                raise InterruptedError("stopped for the test")
            return is_merged

        deliver(2)
        deliver(1)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(VersionedTable, "merge", merge_then_fail)
            job(spark, str(source), str(out_dir))
        deliver(0)
        assert_matches_sql(
            job(spark, str(source), str(out_dir)), get_reference_sql(job), source
        )
        return str(source), str(out_dir / job.__name__)

    return run


def test_stop_state(spark, interrupted):
    source, folder = interrupted(streams.stream_stop_state, "stop_updates", 1)
    invalid = f"SELECT DISTINCT update_id FROM stop_updates WHERE NOT {IS_VALID}"
    quarantined = spark.read.parquet(f"{folder}/quarantine")
    assert_matches_sql(quarantined.select("update_id"), invalid, source)


def test_daily_ridership(interrupted):
    interrupted(streams.stream_daily_ridership, "passenger_counts", 1)


def test_feed_health(interrupted):
    interrupted(streams.stream_feed_health, "stop_updates", 1)


def test_one_edit_to_a_very_long_line_touches_little(spark, tmp_path, monkeypatch):
    n_stops, n_scanned, n_relinked = 200_000, [], []
    lookup = VersionedTable.lookup
    rechain = chains.rechain
    line = spark.range(n_stops).selectExpr(
        "id AS row_ord",
        *[
            f"string(id) AS {name}"
            for name in ("stop_no", "station_name", "opened", "layout")
        ],
        "string(id / 100) AS dist_km",
        "'Long' AS line_name",
        "'28.5' AS lat",
        "'77' AS lon",
    )
    live = LiveGraph(line, str(tmp_path))

    def measured_lookup(*args):
        n_scanned.append(count_rows_scanned(lookup(*args)))
        return lookup(*args)

    def measured_rechain(hops, edited):
        n_relinked.append(hops.count())
        return rechain(hops, edited)

    monkeypatch.setattr(VersionedTable, "lookup", measured_lookup)
    monkeypatch.setattr(chains, "rechain", measured_rechain)
    move = (
        1,
        START_TIME,
        START_TIME,
        "upsert",
        "Long",
        "70000",
        "Moved",
        "1234.565",
        "",
        "",
        "28.5",
        "77",
    )
    live.apply_batch(spark.createDataFrame(as_arrow("stop_updates", [move])), 0)

    before = live.edges.read(0).drop("weight")
    after = live.edges.read(1).drop("weight")
    added = [("69999", "70001"), ("123456", "moved"), ("moved", "123457")]
    removed = [("69999", "70000"), ("70000", "70001"), ("123456", "123457")]
    assert_same_rows(after.subtract(before), added)
    assert_same_rows(before.subtract(after), removed)
    assert sum(n_relinked) < 200
    assert len(n_scanned) == 5 and sum(n_scanned) < n_stops / 2


def test_a_partitioned_table_keeps_its_partition_column(spark, odd_tables, tmp_path):
    reports = spark.read.parquet(f"{odd_tables}/passenger_counts.parquet")
    reports.write.partitionBy("service_date").parquet(
        str(tmp_path / "passenger_counts.parquet")
    )
    job = streams.stream_daily_ridership
    assert_matches_sql(job(spark, str(tmp_path)), get_reference_sql(job), odd_tables)


def test_station_degrees(spark, interrupted):
    source, folder = interrupted(streams.stream_station_degrees, "stop_updates", 2)
    edges = LiveGraph(read_stops(spark, source), folder).edges.read()
    assert_matches_sql(
        edges, f"{MERGED} FROM ({register_graph_sql('merged')} FROM edges)", source
    )


def test_file_ingest(spark, interrupted):
    source, folder = interrupted(streams.stream_file_ingest, "stop_files", 1)
    live = LiveFiles(spark, folder)
    current = f"""{VALIDATED_RECORDS}
        SELECT * EXCLUDE (status) FROM judged SEMI JOIN current_files USING (file_id)
        WHERE status = 'loaded'"""
    assert_matches_sql(live.records.read(), current, source)
    rejected = f"""
        SELECT file_id, line_no, status FROM ({INGEST_STOP_FILES}) WHERE status <> 'loaded'"""
    assert_matches_sql(live.quarantine.read().drop("raw_text"), rejected, source)
