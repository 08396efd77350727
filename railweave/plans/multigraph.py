"""Multigraph jobs: every hop is an edge, so parallel edges and self-loops are retained."""

import logging

from pyspark.sql import DataFrame, SparkSession

from railweave.network import MultiNetwork
from railweave.operators import linking, reports
from railweave.operators.sieve import sift
from railweave.operators.skew import salted_join
from railweave.operators.stations import get_canonical_names
from railweave.sources.tables import read_stops, write_table
from railweave.sources.workspace import resolve_output_folder

logger = logging.getLogger(__name__)


def multigraph_edges(spark: SparkSession, source: str) -> DataFrame:
    """Build the multigraph edge list, with one edge of weight 1 per hop."""
    return MultiNetwork(read_stops(spark, source)).hops.selectExpr(
        "src", "dst", "1L AS weight"
    )


def multigraph_degrees(spark: SparkSession, source: str) -> DataFrame:
    """Compute the in-degree, out-degree and total degree of each non-isolated station."""
    return linking.degrees(MultiNetwork(read_stops(spark, source)).hops)


def metrics_by_alias(spark: SparkSession, source: str) -> DataFrame:
    """Return the degrees of each non-isolated station, with one row per alias."""
    network = MultiNetwork(read_stops(spark, source))
    alias_degrees = salted_join(
        network.spellings, linking.degrees(network.hops), "station_key"
    )
    return alias_degrees.select("station_name", "station_key", *linking.DEGREES)


def isolated_vertices(spark: SparkSession, source: str) -> DataFrame:
    """Return the stations with degree 0, each named by its lexicographically smallest alias."""
    degrees = MultiNetwork(read_stops(spark, source)).station_degrees
    return degrees.filter("degree = 0").select("station_key", "station_name")


def top_in_degree(spark: SparkSession, source: str) -> DataFrame:
    """Return the five stations with the highest in-degree."""
    return reports.TOP_IN_DEGREE.select(
        MultiNetwork(read_stops(spark, source)).station_degrees
    )


def top_out_degree(spark: SparkSession, source: str) -> DataFrame:
    """Return the five stations with the highest out-degree."""
    return reports.TOP_OUT_DEGREE.select(
        MultiNetwork(read_stops(spark, source)).station_degrees
    )


def pagerank_multigraph(spark: SparkSession, source: str) -> DataFrame:
    """Compute PageRank for every station in the multigraph, normalized to a mean of 1."""
    return MultiNetwork(read_stops(spark, source)).ranks


def multigraph_leaders(spark: SparkSession, source: str) -> DataFrame:
    """Return the top stations per metric, ranked by station so aliases do not displace others."""
    ranked_stations = MultiNetwork(read_stops(spark, source)).ranked
    return reports.build_ranked_report(ranked_stations, reports.MULTIGRAPH_SECTIONS)


def multigraph_report(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Report degrees and top-k rankings by alias, and isolated stations by canonical name.

    Writes ``multigraph_report``.
    """
    network = MultiNetwork(read_stops(spark, source))
    vertices = network.graph.vertices
    sections = reports.MULTIGRAPH_SECTIONS
    top_stations = network.ranked_among(
        reports.get_top_station_ids(vertices, network.ranks_by_id, sections)
    )
    alias_degrees = salted_join(
        network.spellings, vertices["station_key", "degree"], "station_key"
    )
    isolated = vertices.filter("degree = 0")
    if isolated.isEmpty():
        logger.info("No station is isolated")
    canonical_names = get_canonical_names(
        sift(network.spellings, isolated, ["station_key"])
    )
    isolated = isolated.join(canonical_names, "station_key")
    report = (
        reports.build_report_by_alias(top_stations, network.spellings, sections)
        .union(
            reports.to_report_rows(
                alias_degrees.filter("degree > 0"), "degree", "degree"
            )
        )
        .union(reports.to_report_rows(isolated, "isolated", "degree"))
        .select("section", "station_name", "station_key", "place", "value")
    )
    return write_table(
        report, resolve_output_folder(spark, out_dir), "multigraph_report"
    )
