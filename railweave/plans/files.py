"""Jobs for CSV ingestion and for importing and exporting graph node and edge lists."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railweave.network import DirectedNetwork
from railweave.operators import exchange, linking
from railweave.operators.cleaning import STOP_FIELDS
from railweave.session import run_concurrently
from railweave.sources import deliveries
from railweave.sources.graph_files import read_graph_lists, write_graph_files
from railweave.sources.tables import read_stops, write_table
from railweave.sources.workspace import resolve_output_folder, store

logger = logging.getLogger(__name__)


def ingest_stop_files(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    header: str = deliveries.HEADER,
) -> DataFrame:
    """Load delivered CSV files as typed rows, and quarantine invalid files and records.

    ``source`` may also be a folder of CSV files. Writes ``loaded_stops`` and
    ``quarantined_records``, and returns every record with its status.
    """
    validated = store(
        deliveries.validate_records(deliveries.read_deliveries(spark, source), header)
    )
    folder = resolve_output_folder(spark, out_dir)
    loaded = write_table(
        deliveries.get_loaded_records(validated), folder, "loaded_stops"
    )
    rejected = write_table(
        deliveries.get_rejected_records(validated), folder, "quarantined_records"
    )
    loaded = loaded.selectExpr(
        *deliveries.RECORD_KEY, "'loaded' AS status", *STOP_FIELDS
    )
    return loaded.unionByName(rejected.drop("raw_text"), allowMissingColumns=True)


def file_network_degrees(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    header: str = deliveries.HEADER,
) -> DataFrame:
    """Build a station table from the latest readable version of each delivered file.

    Writes ``file_stations`` and ``delivery_summary``.
    """
    all_files = deliveries.read_deliveries(spark, source)
    folder = resolve_output_folder(spark, out_dir)
    latest_files = store(deliveries.get_latest_readable_deliveries(all_files, header))
    summary = latest_files.selectExpr(
        "count(file_id) AS n_current",
        "coalesce(sum(n_readable), 0) - count(file_id) AS n_superseded",
        "coalesce(sum(n_deliveries - n_readable), 0) AS n_rejected",
    )
    logger.info(
        "Deliveries: %s",
        write_table(summary, folder, "delivery_summary").first().asDict(),
    )

    validated = deliveries.validate_records(
        all_files.join(latest_files, "file_id", "left_semi"), header
    )
    network = DirectedNetwork(
        store(deliveries.get_loaded_records(validated)), deliveries.RECORD_KEY
    )
    columns = ["station_key", "station_name", *linking.DEGREES, "num_lines"]
    return write_table(
        network.station_degrees.select(*columns), folder, "file_stations"
    )


def export_graph(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Export the directed network for graph tools, then read the export back and return it.

    Writes the CSV folders ``nodes`` (Id,Label) and ``edges`` (Source,Target). Fails before
    writing if two stations share an id or an edge references an unknown node id.
    """
    network = DirectedNetwork(read_stops(spark, source))
    nodes, edges = run_concurrently(
        spark,
        lambda: store(exchange.node_list(network.stations)),
        lambda: store(exchange.edge_list(network.edges)),
    )
    exchange.validate_referential_integrity(nodes, edges)
    folder = resolve_output_folder(spark, out_dir)
    write_graph_files(nodes, edges, folder)
    return exchange.labelled_listing(*read_graph_lists(spark, folder))


def audit_graph_export(spark: SparkSession, source: str) -> DataFrame:
    """Validate node and edge lists and return the data quality issues found.

    ``source`` may also be a folder in the format written by :func:`export_graph`.
    """
    return exchange.list_problems(*read_graph_lists(spark, source))


def import_graph(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Import external node and edge lists as a weighted station graph and return its edges.

    ``source`` may also be a folder in the format written by :func:`export_graph`. Writes
    ``imported_stations``, ``imported_edges`` and ``quarantined_edges``.
    """
    nodes, edges = read_graph_lists(spark, source)
    folder = resolve_output_folder(spark, out_dir)
    nodes = store(exchange.resolve_nodes(nodes))
    stations = nodes.groupBy("station_key").agg(
        F.min("station_name").alias("station_name")
    )
    write_table(stations, folder, "imported_stations")

    resolved_edges = store(exchange.resolve_edges(edges, nodes))
    write_table(
        resolved_edges.filter("src IS NULL OR dst IS NULL"), folder, "quarantined_edges"
    )
    grouped_edges = linking.drop_self_loops(resolved_edges).groupBy("src", "dst")
    return write_table(
        grouped_edges.agg(F.sum("n_rows").alias("weight")), folder, "imported_edges"
    )
