"""Streaming jobs. Each processes all available input and returns its persisted result.

Rerunning a job with the same ``out_dir`` resumes from its checkpoint. Each job stores its tables
and checkpoints in a subfolder named after the job.
"""

from pyspark.sql import DataFrame, SparkSession

from railweave.sources.filesystem import join_path
from railweave.sources.tables import locate_table, read_stops
from railweave.sources.workspace import resolve_output_folder
from railweave.streaming import aggregates
from railweave.streaming.feeds import Feed
from railweave.streaming.live_files import LiveFiles
from railweave.streaming.live_graph import LiveGraph


def stream_file_ingest(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest CSV deliveries incrementally, keeping the latest readable version of each file."""
    feed = _create_feed(spark, source, "stop_files", out_dir, "stream_file_ingest")
    sink = LiveFiles(spark, feed.folder)
    deliveries = feed.rows.dropDuplicates(["file_id"])
    feed.catch_up(files=deliveries.writeStream.foreachBatch(sink.apply_batch))
    return sink.files.read().drop("delivered_at")


def stream_stop_state(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest state of each updated stop, handling late and duplicate updates."""
    feed = _create_feed(spark, source, "stop_updates", out_dir, "stream_stop_state")
    return aggregates.maintain_stop_state(feed)


def stream_station_degrees(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Update edges and degrees per micro-batch so newly isolated stations appear immediately."""
    feed = _create_feed(
        spark, source, "stop_updates", out_dir, "stream_station_degrees"
    )
    sink = LiveGraph(read_stops(spark, source), feed.folder)
    feed.catch_up(degrees=feed.rows.writeStream.foreachBatch(sink.apply_batch))
    return sink.degrees.read()


def stream_feed_health(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Track hourly change feed metrics: volume, invalid updates and late arrivals."""
    feed = _create_feed(spark, source, "stop_updates", out_dir, "stream_feed_health")
    return aggregates.maintain_feed_health(feed)


def stream_daily_ridership(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily ridership per station from streaming gate reports and late corrections."""
    feed = _create_feed(
        spark, source, "passenger_counts", out_dir, "stream_daily_ridership"
    )
    return aggregates.maintain_daily_ridership(feed)


def _create_feed(
    spark: SparkSession, source: str, table: str, out_dir: str | None, job_name: str
) -> Feed:
    location = locate_table(spark, source, table)
    return Feed(
        spark, location, join_path(resolve_output_folder(spark, out_dir), job_name)
    )
