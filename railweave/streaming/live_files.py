"""Incrementally load records from a delivery stream, keeping each file's latest readable version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from railweave.operators.skew import salted_join
from railweave.sources.deliveries import (
    RECORD_KEY,
    validate_records,
    get_loaded_records,
    get_rejected_records,
)
from railweave.sources.filesystem import join_path
from railweave.sources.workspace import cleans_up, store
from railweave.streaming.feeds import open_live_table

_FILE_SCHEMA = """file_name STRING, n_deliveries BIGINT, n_bad_files BIGINT, delivered_at TIMESTAMP,
    current_file_id BIGINT, n_loaded BIGINT, n_rejected BIGINT"""
_RECORD_SCHEMA = """file_id BIGINT, line_no BIGINT, stop_no DOUBLE, station_name STRING,
    dist_km DOUBLE, line_name STRING, opened STRING, layout STRING, lat DOUBLE, lon DOUBLE"""
_REJECT_SCHEMA = "file_id BIGINT, line_no BIGINT, status STRING, raw_text STRING"


class LiveFiles:
    """Maintains the ``files``, ``records`` and ``quarantine`` tables under a folder.

    Batch ``n`` writes version ``n`` and reads only earlier versions, so it is safe to retry after
    a failure at any point.
    """

    def __init__(self, spark: SparkSession, folder: str):
        name_key, id_key = ["file_name"], ["file_id"]
        self.files = open_live_table(
            spark, join_path(folder, "files"), name_key, _FILE_SCHEMA, name_key
        )
        self.records = open_live_table(
            spark, join_path(folder, "records"), RECORD_KEY, _RECORD_SCHEMA, id_key
        )
        self.quarantine = open_live_table(
            spark, join_path(folder, "quarantine"), RECORD_KEY, _REJECT_SCHEMA
        )

    @cleans_up
    def apply_batch(self, deliveries: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of deliveries to all three tables."""
        deliveries = store(deliveries)
        validated = store(validate_records(deliveries))
        existing = store(self.files.lookup(deliveries, batch_id - 1))
        files = store(
            _merge_file_summaries(
                existing.unionByName(_summarise_deliveries(deliveries, validated))
            )
        )

        current_ids = files.selectExpr("current_file_id AS file_id")
        superseded_ids = existing.selectExpr("current_file_id AS file_id").subtract(
            current_ids
        )
        upserts = salted_join(
            get_loaded_records(validated), current_ids, "file_id", "left_semi"
        )
        deletes = self.records.lookup(superseded_ids, batch_id - 1)
        self.quarantine.merge(get_rejected_records(validated), batch_id)
        self.records.merge(upserts, batch_id, deletes)
        self.files.merge(files, batch_id)


def _summarise_deliveries(deliveries: DataFrame, validated: DataFrame) -> DataFrame:
    """Build one summary row per delivery, using the schema of the ``files`` table."""
    status_counts = validated.groupBy("file_id").agg(
        expr("count_if(status = 'bad_file') AS n_bad_files"),
        expr("count_if(status = 'loaded') AS n_loaded"),
        expr("count_if(status IN ('malformed', 'incomplete')) AS n_rejected"),
    )
    with_counts = deliveries.join(status_counts, "file_id", "left").fillna(0)
    return with_counts.selectExpr(
        "file_name",
        "1L AS n_deliveries",
        "n_bad_files",
        "if(n_bad_files = 0, delivered_at, NULL) AS delivered_at",
        "if(n_bad_files = 0, file_id, NULL) AS current_file_id",
        "n_loaded",
        "n_rejected",
    )


def _merge_file_summaries(summaries: DataFrame) -> DataFrame:
    """Sum delivery counts per file and select its latest readable delivery (nulls sort first)."""
    files = summaries.groupBy("file_name").agg(
        F.sum("n_deliveries").alias("n_deliveries"),
        F.sum("n_bad_files").alias("n_bad_files"),
        expr(
            "max(struct(delivered_at, current_file_id, n_loaded, n_rejected)) AS latest"
        ),
    )
    return files.select("file_name", "n_deliveries", "n_bad_files", "latest.*")
