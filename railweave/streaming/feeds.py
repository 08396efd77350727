"""Read a growing table as a stream and run streaming queries over all available data.

Feeds have no watermark, because corrections must be applied however late they arrive. State
therefore grows with the number of distinct keys, and is kept in RocksDB, off the executor heap.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from railweave.session import estimate_partitions, derive_session
from railweave.sources.filesystem import join_path, is_complete, is_folder
from railweave.sources.tables import fingerprint
from railweave.sources.versioned import VersionedTable

N_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
# A retried batch needs the previous version; older versions are retained for slow readers.
RETAINED_VERSIONS = 16
_PARQUET_COMPRESSION_RATIO = 4
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class Feed:
    """A Parquet table read as a stream, with checkpoints stored under ``folder``.

    A folder of files is streamed in place. A single file is first split into smaller files, because
    the file source cannot spread one across batches; if it changes it is replayed in full, so
    consumers must tolerate duplicates. The backlog is read in about ``n_batches`` micro-batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        folder: str,
        n_batches: int = N_BATCHES,
    ):
        self.spark = spark
        self.folder = folder
        df = spark.read.parquet(location)
        n_files, n_bytes = _get_file_stats(df)
        n_partitions = estimate_partitions(spark, _PARQUET_COMPRESSION_RATIO * n_bytes)
        settings = {
            _STATE_STORE_SETTING: spark.conf.get(
                _STATE_STORE_SETTING, _ROCKSDB_PROVIDER
            ),
            "spark.sql.shuffle.partitions": max(
                spark.sparkContext.defaultParallelism, n_partitions
            ),
        }
        reader = derive_session(spark, settings).readStream.schema(df.schema)
        if is_folder(spark, location):
            files_per_batch = min(MAX_FILES_PER_BATCH, ceil(n_files / n_batches)) or 1
            self.rows = reader.option("maxFilesPerTrigger", files_per_batch).parquet(
                location
            )
            return

        landing_path = join_path(folder, "landing")
        chunks_path = join_path(landing_path, fingerprint(df))
        if not is_complete(spark, chunks_path):
            writer = df.write.option("maxRecordsPerFile", ceil(df.count() / n_batches))
            writer.mode("overwrite").parquet(chunks_path)
        files_per_batch = max(
            1, _get_file_stats(spark.read.parquet(chunks_path))[0] // n_batches
        )
        reader = reader.options(
            maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
        )
        self.rows = reader.parquet(landing_path)

    def quarantine(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends rows to the ``quarantine`` table exactly once."""
        return df.writeStream.format("parquet").option(
            "path", join_path(self.folder, "quarantine")
        )

    def keep_current(
        self,
        name: str,
        results: DataFrame,
        keys: Sequence[str],
        rejects: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert a streaming aggregate into the versioned table ``name`` and return its rows."""
        table = open_live_table(
            self.spark, join_path(self.folder, name), keys, results.schema
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not table.merge(batch_df, batch_id):
                # The batch is already committed, but must still run to update the state store.
                batch_df.write.format("noop").mode("append").save()

        writers = {
            name: results.writeStream.outputMode("update").foreachBatch(upsert_batch)
        }
        if rejects is not None:
            writers["quarantine"] = self.quarantine(rejects)
        self.catch_up(**writers)
        return table.read()

    def catch_up(self, **writers: DataStreamWriter) -> None:
        """Run the named streaming queries over all data that has arrived since their last run."""
        queries = []
        try:
            for name, writer in writers.items():
                writer = writer.option(
                    "checkpointLocation", join_path(self.folder, "progress", name)
                )
                queries.append(writer.trigger(availableNow=True).start())
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def open_live_table(
    spark: SparkSession,
    location: str,
    keys: Sequence[str],
    schema: StructType | str,
    lookup_keys: Sequence[str] = (),
) -> VersionedTable:
    """Open a versioned table for streaming updates, with expiry of old versions."""
    return VersionedTable(spark, location, keys, schema, lookup_keys, RETAINED_VERSIONS)


def _get_file_stats(df: DataFrame) -> tuple[int, int]:
    """Return the count and total size in bytes of the files containing the rows of ``df``."""
    files = df.select("_metadata.file_path", "_metadata.file_size").distinct()
    return files.selectExpr("count(*)", "coalesce(sum(file_size), 0)").first()
