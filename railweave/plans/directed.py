"""Directed network jobs: hops, edges, degrees, PageRank and the ranking report."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from railweave.graph.pagerank import DAMPING
from railweave.graph.structure import Graph
from railweave.network import DirectedNetwork
from railweave.operators import linking, reports
from railweave.operators.maps import CONNECTIVITY_MARKER
from railweave.operators.ordering import number_rows
from railweave.operators.ranking import top_k
from railweave.sources.tables import read_stops, write_table
from railweave.sources.workspace import resolve_output_folder

logger = logging.getLogger(__name__)


def consecutive_hops(spark: SparkSession, source: str) -> DataFrame:
    """Pair each stop with the next one along its line."""
    lines = DirectedNetwork(read_stops(spark, source)).lines
    return linking.hops(lines.with_position("seq"), "seq")


def directed_edges(spark: SparkSession, source: str) -> DataFrame:
    """Build the directed edge list, weighted by hop count per (src, dst) pair."""
    return DirectedNetwork(read_stops(spark, source)).edges


def station_degrees(spark: SparkSession, source: str) -> DataFrame:
    """Compute the in-degree, out-degree and total degree of each station."""
    degrees = DirectedNetwork(read_stops(spark, source)).degrees
    return degrees.selectExpr(
        "station_key", *linking.DEGREES, "degree = 0 AS is_isolated"
    )


def busiest_stations(
    spark: SparkSession, source: str, k: int = reports.BUSIEST.k
) -> DataFrame:
    """Return the ``k`` stations with the highest degree."""
    return DirectedNetwork(read_stops(spark, source)).by_degree(k)


def least_connected(
    spark: SparkSession, source: str, k: int = reports.LEAST_CONNECTED.k
) -> DataFrame:
    """Return the ``k`` stations with the lowest degree, including isolated stations."""
    return DirectedNetwork(read_stops(spark, source)).by_degree(k, lowest=True)


def isolated_stations(spark: SparkSession, source: str) -> DataFrame:
    """Return the stations with degree 0."""
    degrees = DirectedNetwork(read_stops(spark, source)).station_degrees
    return degrees.filter("degree = 0").select("station_key", "station_name")


def pagerank_directed(
    spark: SparkSession, source: str, damping: float = DAMPING
) -> DataFrame:
    """Compute weighted PageRank for every station in the directed graph."""
    return DirectedNetwork(read_stops(spark, source), damping=damping).ranks


def top_pagerank(
    spark: SparkSession, source: str, k: int = reports.TOP_PAGERANK.k
) -> DataFrame:
    """Return the ``k`` stations with the highest directed PageRank."""
    ranked_stations = DirectedNetwork(read_stops(spark, source)).ranked
    return top_k(
        ranked_stations.select("station_key", "station_name", "pagerank"), "pagerank", k
    )


def station_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Build the feature table: each station's name, degrees, PageRank and number of lines."""
    return DirectedNetwork(read_stops(spark, source)).metrics


def station_ranking_report(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Report the busiest, least connected, isolated and highest-PageRank stations.

    Writes ``ranking_report``.
    """
    network = DirectedNetwork(read_stops(spark, source))
    return write_ranking_report(network, resolve_output_folder(spark, out_dir))


def connectivity_map_layers(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Build the connectivity map layers: station points sized by PageRank, and edge segments.

    Writes ``map_points`` and ``map_segments``, and returns the union of both layers.
    """
    network = DirectedNetwork(read_stops(spark, source))
    ranked_stations = network.ranked_with("id", "station_key", "lon", "lat", "pagerank")
    points, segments = write_map_layers(
        network.graph, ranked_stations, resolve_output_folder(spark, out_dir)
    )
    points_as_segments = points.selectExpr(
        "'point' AS layer",
        *[f"station_key AS {endpoint}" for endpoint in ("src", "dst")],
        *[
            f"{axis} AS {axis}{endpoint}"
            for endpoint in (1, 2)
            for axis in ("lon", "lat")
        ],
        "pagerank",
        "marker_size",
    )
    segments = segments.withColumn("layer", lit("segment"))
    return points_as_segments.unionByName(segments, allowMissingColumns=True)


def write_ranking_report(network: DirectedNetwork, folder: str) -> DataFrame:
    """Write a network's ranking report and return the written table."""
    isolated, n_isolated = number_rows(
        network.ranked.filter("degree = 0"), ["station_key"], "place"
    )
    if not n_isolated:
        logger.info("No station is isolated")
    isolated = isolated.withColumn("place", col("place") + 1)
    report = reports.build_ranked_report(network.ranked, reports.DIRECTED_SECTIONS)
    report = report.union(reports.to_report_rows(isolated, "isolated", "degree"))
    return write_table(report, folder, "ranking_report")


def write_map_layers(
    graph: Graph, ranked_stations: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write the station point and edge segment layers and return the written tables."""
    marker_size = CONNECTIVITY_MARKER.size().alias("marker_size")
    points = ranked_stations.select(
        "station_key", "lon", "lat", "pagerank", marker_size
    )
    edges_with_coords = graph.edges_with(
        ranked_stations.select("id", "station_key", "lon", "lat")
    )
    segments = edges_with_coords.selectExpr(
        "src_station_key AS src",
        "dst_station_key AS dst",
        "src_lon AS lon1",
        "src_lat AS lat1",
        "dst_lon AS lon2",
        "dst_lat AS lat2",
    )
    return write_table(points, folder, "map_points"), write_table(
        segments, folder, "map_segments"
    )
