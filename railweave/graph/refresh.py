"""Resumable PageRank with warm starts and checkpointing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from railweave.graph.pagerank import DAMPING, pagerank
from railweave.graph.structure import Graph
from railweave.sources.filesystem import join_path, is_complete, mark_complete
from railweave.sources.tables import fingerprint
from railweave.sources.versioned import VersionedTable
from railweave.sources.workspace import RollingStore


def resumable_pagerank(
    graph: Graph,
    checkpoint_dir: str,
    max_error: float,
    prior_ranks: DataFrame | None = None,
) -> DataFrame:
    """Compute ``pagerank`` per ``station_key`` with an L1 error of at most ``max_error``.

    Ranks are checkpointed periodically under ``checkpoint_dir``. A later call for the same graph
    resumes from there; the first call warm-starts from a similar graph's ``prior_ranks``, if given.
    """
    spark = graph.edges.sparkSession
    stations = graph.vertices.select("id", "station_key")
    path = join_path(checkpoint_dir, fingerprint(stations, graph.edges))
    checkpoint = VersionedTable(
        spark, path, ["id"], "id BIGINT, pagerank DOUBLE", keep_versions=1
    )
    if graph.n_vertices and not is_complete(spark, path):
        if checkpoint.latest_version() is not None:
            start = checkpoint.read()
        else:
            start = (
                None
                if prior_ranks is None
                else _warm_start_ranks(stations, prior_ranks, graph.n_vertices)
            )
        # Each iteration shrinks the error by the damping factor, so the latest change bounds it.
        threshold = max_error * (1 - DAMPING) / DAMPING
        pagerank(
            graph, threshold=threshold, start=start, on_progress=checkpoint.replace
        )
        mark_complete(spark, path)
    return stations.join(checkpoint.read(), "id").drop("id")


def _warm_start_ranks(
    stations: DataFrame, prior_ranks: DataFrame, n_stations: int
) -> DataFrame:
    """Join prior ranks to current stations, fill new ones with 1/n, and normalise to sum to 1."""
    ranks = stations.join(prior_ranks, "station_key", "left").fillna(
        1 / n_stations, ["pagerank"]
    )
    ranks, metrics = RollingStore().save(
        ranks.select("id", "pagerank"), total="sum(pagerank)"
    )
    return ranks.withColumn("pagerank", col("pagerank") / metrics["total"])
