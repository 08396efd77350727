"""Read and write graphs as CSV folders of nodes (``Id,Label``) and edges (``Source,Target``)."""

from pyspark.sql import DataFrame, SparkSession

from railweave.sources.csv_files import read_csv, write_csv
from railweave.sources.filesystem import join_path, exists
from railweave.sources.tables import read_table

NODES_FOLDER = "nodes"
EDGES_FOLDER = "edges"


def write_graph_files(nodes: DataFrame, edges: DataFrame, folder: str) -> None:
    """Write the node and edge lists under ``folder``, overwriting previous output."""
    write_csv(nodes.toDF("Id", "Label"), folder, NODES_FOLDER)
    write_csv(edges.toDF("Source", "Target"), folder, EDGES_FOLDER)


def read_graph_lists(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    """Read the node and edge lists from their CSV folders, falling back to the legacy tables."""
    if not exists(spark, join_path(source, NODES_FOLDER)):
        return read_table(spark, source, "legacy_nodes"), read_table(
            spark, source, "legacy_edges"
        )
    nodes = read_csv(spark, join_path(source, NODES_FOLDER), "Id BIGINT, Label STRING")
    edges = read_csv(
        spark, join_path(source, EDGES_FOLDER), "Source BIGINT, Target BIGINT"
    )
    return nodes.toDF("node_id", "node_label"), edges.toDF("source_id", "target_id")
