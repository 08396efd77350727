"""Batch change feed jobs: merge updates into the register, build history and diff the graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from railweave.graph.refresh import resumable_pagerank
from railweave.network import DirectedNetwork
from railweave.operators import changes, linking
from railweave.sources.filesystem import join_path
from railweave.sources.tables import read_stops, read_table, write_table
from railweave.sources.versioned import VersionedTable
from railweave.sources.workspace import resolve_output_folder, store


def merge_stop_updates(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Apply upserts and deletes from the change feed to the stop register.

    Maintains the versioned table ``merged_stops`` and writes ``invalid_updates``.
    """
    updates = read_table(spark, source, "stop_updates")
    base = changes.base_register(read_stops(spark, source))
    folder = resolve_output_folder(spark, out_dir)
    write_table(
        updates.filter(~changes.is_valid_update()).distinct(), folder, "invalid_updates"
    )

    merged = changes.active_stops(
        changes.apply_updates(base, changes.parse_updates(updates))
    )
    table = VersionedTable(
        spark, join_path(folder, "merged_stops"), changes.STOP_KEY, merged.schema
    )
    table.sync(merged)
    return table.read()


def stop_history(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Build each stop's SCD Type 2 history with validity intervals. Writes ``stop_history``."""
    history = changes.stop_versions(*_read_base_and_edits(spark, source))
    return write_table(history, resolve_output_folder(spark, out_dir), "stop_history")


def edge_changes(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Return the directed edges added, removed or reweighted by the change feed.

    Maintains the versioned table ``current_edges``, whose first version is the pre-update graph.
    """
    base, edits = map(store, _read_base_and_edits(spark, source))
    edges = store(changes.register_edges(base))
    affected = store(changes.filter_affected_lines(base, edits))
    edge_diff = store(
        changes.changed_edges(
            edges, affected, store(changes.apply_updates(affected, edits))
        )
    )

    location = join_path(resolve_output_folder(spark, out_dir), "current_edges")
    table = VersionedTable(spark, location, ["src", "dst"], linking.EDGE_SCHEMA)
    weights = edge_diff.selectExpr("src", "dst", "weight_after AS weight")
    if table.merge(edges, 0):
        table.merge(weights.filter("weight > 0"), 1, weights.filter("weight = 0"))
    else:
        unchanged_edges = edges.join(edge_diff, ["src", "dst"], "left_anti")
        table.sync(unchanged_edges.union(weights.filter("weight > 0")))
    return edge_diff


def pagerank_refresh(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    max_error: float = 0.01,
) -> DataFrame:
    """Compare each station's PageRank before and after applying the change feed.

    The second computation is warm-started from the first, and an interrupted run resumes from its
    checkpoint in ``out_dir``. Writes ``rank_changes``.
    """
    base, edits = _read_base_and_edits(spark, source)
    base = store(base)
    folder = resolve_output_folder(spark, out_dir)

    def compute_ranks(
        register: DataFrame, version: str, initial_ranks: DataFrame | None
    ) -> DataFrame:
        graph = DirectedNetwork(register, changes.REGISTER_ORDER).graph
        return resumable_pagerank(
            graph, join_path(folder, f"ranks_{version}"), max_error, initial_ranks
        )

    ranks_before = store(compute_ranks(base, "before", None))
    ranks_after = compute_ranks(
        changes.overlay_updates(base, edits), "after", ranks_before
    )
    joined = ranks_before.toDF("station_key", "rank_before").join(
        ranks_after.toDF("station_key", "rank_after"), "station_key", "full"
    )
    status = when(isnull("rank_before"), "added").when(isnull("rank_after"), "removed")
    rank_changes = joined.select(
        "station_key",
        status.otherwise("kept").alias("status"),
        "rank_before",
        "rank_after",
    )
    return write_table(rank_changes, folder, "rank_changes")


def _read_base_and_edits(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    base = changes.base_register(read_stops(spark, source))
    return base, changes.parse_updates(read_table(spark, source, "stop_updates"))
