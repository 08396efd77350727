"""Build, validate and resolve node and edge lists for exchange with graph tools."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    struct,
    when,
)

from railweave.functions.hashing import stable_id
from railweave.functions.text import is_present, station_key
from railweave.operators.skew import join_endpoint_attributes
from railweave.sources.workspace import store


def node_list(stations: DataFrame) -> DataFrame:
    """Return ``node_id`` and ``node_label`` per station. Ids depend only on the station key."""
    return stations.select(
        stable_id("station_key").alias("node_id"),
        col("station_name").alias("node_label"),
    )


def edge_list(edges: DataFrame) -> DataFrame:
    """Return ``source_id`` and ``target_id`` per edge, using the same ids as :func:`node_list`."""
    return edges.select(
        stable_id("src").alias("source_id"), stable_id("dst").alias("target_id")
    )


def validate_referential_integrity(nodes: DataFrame, edges: DataFrame) -> None:
    """Raise ``ValueError`` unless every id in both lists matches exactly one node."""
    references = nodes.selectExpr("node_id", "1 AS n_nodes").union(
        edges.selectExpr("explode(array(source_id, target_id))", "0")
    )
    counts = references.groupBy("node_id").agg(F.sum("n_nodes").alias("n_nodes"))
    invalid = counts.filter("n_nodes <> 1").first()
    if invalid:
        raise ValueError(
            f"Id {invalid.node_id} belongs to {invalid.n_nodes} stations instead of one"
        )


def labelled_listing(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Union valid node and edge lists, labelling both endpoints. Each node is its own target."""
    node_rows = nodes.selectExpr(
        "'node'", "node_label", "node_label", "node_id", "node_id"
    )
    edge_rows = join_endpoint_attributes(
        edges, nodes, "node_id", ("source_id", "target_id")
    ).selectExpr(
        "'edge' AS kind",
        "source_id_node_label AS source_label",
        "target_id_node_label AS target_label",
        "source_id",
        "target_id",
    )
    return edge_rows.union(node_rows)


def list_problems(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Report data quality problems per ``node_id``, with ``n`` counting affected rows or keys."""
    key = when(is_present("node_label"), station_key("node_label"))
    node_stats = nodes.withColumn("station_key", key).groupBy("node_id")
    node_stats = node_stats.agg(
        count("*").alias("n_rows"),
        count_distinct("station_key").alias("n_keys"),
        expr("count_if(station_key IS NULL) AS n_unlabelled"),
    )
    endpoints = edges.selectExpr("*", "explode(array(source_id, target_id)) AS node_id")
    endpoint_stats = endpoints.groupBy("node_id").agg(
        count("*").alias("n_ends"),
        expr("count_if(source_id = target_id) DIV 2 AS n_loops"),
    )
    id_stats = node_stats.join(endpoint_stats, "node_id", "full").filter(
        "node_id IS NOT NULL"
    )
    counts = id_stats.selectExpr(
        "node_id",
        "if(n_rows > 1, n_rows, 0) AS repeated_id",
        "if(n_keys > 1, n_keys, 0) AS conflicting_labels",
        "n_unlabelled AS missing_label",
        "if(n_ends IS NULL, n_rows, 0) AS unused_node",
        "if(n_rows IS NULL, n_ends, 0) AS unknown_endpoint",
        "n_loops AS self_loop",
    )
    problem_dfs = [
        counts.unpivot("node_id", None, "problem", "n").select(
            "problem", "node_id", "n"
        ),
        nodes.selectExpr("'null_node_id'", "NULL", "count_if(node_id IS NULL)"),
        edges.selectExpr(
            "'null_endpoint'", "NULL", "count(*) - count(source_id, target_id)"
        ),
    ]
    return reduce(DataFrame.union, problem_dfs).filter("n > 0")


def resolve_nodes(nodes: DataFrame) -> DataFrame:
    """Map each labelled ``node_id`` to a station, choosing the smallest key among its labels."""
    labelled = nodes.filter(isnotnull("node_id") & is_present("node_label"))
    station = struct(
        station_key("node_label").alias("station_key"),
        col("node_label").alias("station_name"),
    )
    return (
        labelled.groupBy("node_id")
        .agg(F.min(station).alias("it"))
        .select("node_id", "it.*")
    )


def resolve_edges(edges: DataFrame, resolved_nodes: DataFrame) -> DataFrame:
    """Return distinct edges with ``n_rows`` and endpoint station keys, null where unresolved."""
    edge_counts = store(
        edges.groupBy("source_id", "target_id").agg(count("*").alias("n_rows"))
    )
    keys = resolved_nodes.selectExpr("node_id", "station_key AS key")
    return join_endpoint_attributes(
        edge_counts, keys, "node_id", ("source_id", "target_id"), "left"
    ).selectExpr(
        "source_id",
        "target_id",
        "n_rows",
        "source_id_key AS src",
        "target_id_key AS dst",
    )
