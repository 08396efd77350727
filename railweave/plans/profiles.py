"""Summary statistics for individual lines and the whole network."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from railweave.functions.geo import SERVICE_AREA_BBOX, BoundingBox
from railweave.network import DirectedNetwork, MapNetwork, MultiNetwork
from railweave.operators import lines, linking, statistics
from railweave.operators.cleaning import DIRECTED_RULES, MAP_RULES, MULTIGRAPH_RULES
from railweave.sources.tables import read_stops
from railweave.sources.workspace import store


def graph_variant_comparison(
    spark: SparkSession, source: str, box: BoundingBox = SERVICE_AREA_BBOX
) -> DataFrame:
    """Compare network size across the three sets of cleaning and linking rules."""
    raw_stops = read_stops(spark, source)
    undirected_degrees = MapNetwork(raw_stops, box).degrees.withColumnRenamed(
        "n_links", "degree"
    )
    variants = {
        "directed": (DIRECTED_RULES, DirectedNetwork(raw_stops).degrees),
        "undirected": (replace(MAP_RULES, box=box), undirected_degrees),
        "multigraph": (MULTIGRAPH_RULES, MultiNetwork(raw_stops).degrees),
    }
    return statistics.compute_network_size(raw_stops, variants)


def line_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each line: size, length, terminal stations, longest gap and interchanges."""
    network = DirectedNetwork(read_stops(spark, source))
    return lines.profile_lines(network.lines, network.calls)


def shared_track_lines(
    spark: SparkSession, source: str, box: BoundingBox = SERVICE_AREA_BBOX
) -> DataFrame:
    """Find pairs of lines that share links and compute their overlap (Jaccard similarity)."""
    hops = MapNetwork(read_stops(spark, source), box).hops
    return lines.shared_track(store(linking.undirected(hops).distinct()))


def degree_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Compute the distribution of degrees and line counts across stations."""
    degrees = DirectedNetwork(read_stops(spark, source)).station_degrees
    return statistics.compute_distribution(degrees, [*linking.DEGREES, "num_lines"])


def network_growth(spark: SparkSession, source: str) -> DataFrame:
    """Compute new and cumulative station, line and interchange counts by year."""
    return statistics.compute_growth_by_year(
        DirectedNetwork(read_stops(spark, source)).stops
    )


def approx_network_counts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct alias, station, line and edge counts for very large inputs."""
    return statistics.estimate_network_size(
        DirectedNetwork(read_stops(spark, source)).lines
    )


def approx_spacing_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate quantiles of the distance between stops for each layout type."""
    return statistics.estimate_spacing_quantiles(
        DirectedNetwork(read_stops(spark, source)).lines
    )
