"""Network connectivity jobs: connected components, single points of failure and communities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from railweave.functions.geo import SERVICE_AREA_BBOX, BoundingBox
from railweave.graph.communities import community_labels, describe_communities
from railweave.graph.components import (
    Corridors,
    inter_component_edges,
    connected_labels,
    describe_components,
)
from railweave.graph.cuts import SpanningForest
from railweave.graph.cycles import strong_labels
from railweave.graph.neighbourhoods import triangle_counts
from railweave.graph.structure import Graph
from railweave.network import DirectedNetwork, MapNetwork
from railweave.operators.ranking import argmax_sql, top_k
from railweave.operators.skew import join_endpoint_attributes, salted_join
from railweave.sources.tables import read_stops
from railweave.sources.workspace import store


def connected_components(
    spark: SparkSession, source: str, box: BoundingBox = SERVICE_AREA_BBOX
) -> DataFrame:
    """Find the connected components and flag the stations in the largest one."""
    graph = MapNetwork(read_stops(spark, source), box).graph
    members = graph.vertices.join(connected_labels(graph), "id").select(
        "station_key", "label"
    )
    components = store(describe_components(members, "component_key", "component_size"))
    largest_label = (
        top_k(components, "component_size", 1, ["component_key"])
        .select("label")
        .scalar()
    )
    components = components.withColumn("in_main", col("label") == largest_label)
    return salted_join(members, components, "label").drop("label")


def strong_components(spark: SparkSession, source: str) -> DataFrame:
    """Find the strongly connected components and flag the sinks, which trap PageRank."""
    graph = DirectedNetwork(read_stops(spark, source)).graph
    labels = strong_labels(graph)
    members = graph.vertices.join(labels, "id").select("station_key", "label")
    outgoing_edges = graph.edges_with(labels).filter("src_label <> dst_label")
    non_sinks = outgoing_edges.selectExpr(
        "src_label AS label", "false AS is_dead_end"
    ).distinct()
    components = describe_components(members, "component_key", "component_size")
    components = components.join(non_sinks, "label", "left").fillna(
        True, ["is_dead_end"]
    )
    return salted_join(members, components, "label").drop("label")


def critical_stations(
    spark: SparkSession, source: str, box: BoundingBox = SERVICE_AREA_BBOX
) -> DataFrame:
    """Find the cut vertices (articulation points) and how many stations each would disconnect."""
    graph = MapNetwork(read_stops(spark, source), box).graph
    cut_vertices = SpanningForest.of(graph).cut_vertices()
    return graph.vertices.join(cut_vertices, "id").select(
        "station_key", "n_pieces", "n_cut_off"
    )


def critical_links(
    spark: SparkSession, source: str, box: BoundingBox = SERVICE_AREA_BBOX
) -> DataFrame:
    """Find the bridges (edges with no alternative route) and the station count on each side."""
    graph = MapNetwork(read_stops(spark, source), box).graph
    keys = graph.vertices.selectExpr("id", "station_key AS key")
    return join_endpoint_attributes(
        SpanningForest.of(graph).bridges(), keys, "id"
    ).selectExpr(
        "src_key AS a", "dst_key AS b", "src_side AS size_a", "dst_side AS size_b"
    )


def hub_closure_impact(
    spark: SparkSession,
    source: str,
    box: BoundingBox = SERVICE_AREA_BBOX,
    n_hubs: int = 10,
) -> DataFrame:
    """Find the components the network splits into if its top ``n_hubs`` hubs close at once."""
    network = MapNetwork(read_stops(spark, source), box)
    graph = network.graph
    hub_ids = [hub.id for hub in network.hubs(n_hubs).collect()]
    is_hub_edge = col("src").isin(hub_ids) | col("dst").isin(hub_ids)
    labels = connected_labels(graph.with_edges(graph.edges.filter(~is_hub_edge)))
    components = describe_components(
        graph.vertices.join(labels, "id"), "piece_key", "n_stations"
    )

    # Recover the original components by restoring the hub edges; each hub is now its own component.
    removed_edges = inter_component_edges(
        graph.with_edges(graph.edges.filter(is_hub_edge)), labels
    )
    original_labels = connected_labels(Graph.of_edges(removed_edges.distinct())).toDF(
        "label", "former"
    )
    components = store(
        components.join(original_labels, "label").withColumn(
            "is_open", ~col("label").isin(hub_ids)
        )
    )
    largest_open = argmax_sql("if(is_open, n_stations, 0)", "piece_key")
    # At most one row per hub, so this is small enough to broadcast.
    original_components = components.groupBy("former").agg(
        F.min("piece_key").alias("former_key"),
        F.sum("n_stations").alias("former_size"),
        expr(f"{largest_open} AS largest_key"),
    )
    return (
        components.filter("is_open")
        .join(broadcast(original_components), "former")
        .withColumn("is_cut_off", expr("piece_key <> largest_key"))
        .select("piece_key", "n_stations", "former_key", "former_size", "is_cut_off")
    )


def corridor_contraction(
    spark: SparkSession, source: str, box: BoundingBox = SERVICE_AREA_BBOX
) -> DataFrame:
    """Contract each chain of degree-2 stations into one corridor between its two endpoints."""
    graph = MapNetwork(read_stops(spark, source), box).graph
    corridors = Corridors.of(graph, "n_links = 2")
    keys = graph.vertices.select("id", "station_key")
    corridor_sizes = describe_components(
        keys.join(corridors.members, "id"), "corridor_key", "n_stations"
    )
    endpoints = corridors.ends.groupBy("label")
    endpoints = store(
        endpoints.agg(F.min("outside").alias("src"), F.max("outside").alias("dst"))
    )
    return corridor_sizes.join(
        join_endpoint_attributes(endpoints, keys, "id"), "label", "left"
    ).selectExpr(
        "corridor_key",
        "n_stations",
        "src_station_key AS end_a",
        "dst_station_key AS end_b",
    )


def station_triangles(
    spark: SparkSession, source: str, box: BoundingBox = SERVICE_AREA_BBOX
) -> DataFrame:
    """Compute each station's triangle count and clustering coefficient (local redundancy)."""
    graph = MapNetwork(read_stops(spark, source), box).graph
    station_counts = graph.vertices.join(triangle_counts(graph), "id", "left").fillna(
        0, ["n_triangles"]
    )
    clustering = (
        "if(n_links < 2, 0, 2D * n_triangles / n_links / (n_links - 1)) AS clustering"
    )
    return station_counts.selectExpr(
        "station_key", "n_links", "n_triangles", clustering
    )


def station_communities(
    spark: SparkSession,
    source: str,
    box: BoundingBox = SERVICE_AREA_BBOX,
    resolution: float = 1.0,
) -> DataFrame:
    """Detect connected, densely linked communities in the map graph, each named after its hub."""
    graph = MapNetwork(read_stops(spark, source), box).graph
    labels = community_labels(graph, resolution)
    members = graph.vertices.join(labels, "id").select("station_key", "label")
    return salted_join(members, describe_communities(graph, labels), "label").drop(
        "label"
    )
