"""Connected components and corridors (chains of degree-2 vertices between junctions)."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from railweave.graph.structure import STEPS_PER_JOB, Graph, adjacency_of, gather
from railweave.operators.skew import Salting
from railweave.session import add_package_to_worker_path
from railweave.sources.workspace import cleans_up, store

IDS_PER_RANGE = 2**15


@cleans_up
def connected_labels(graph: Graph, radius: int = STEPS_PER_JOB) -> DataFrame:
    """Return the connected component ``label`` of each ``id``.

    Each vertex takes the label with the lowest hash within ``radius`` hops, and each group is
    contracted to one vertex of a much smaller graph. The number of levels is logarithmic even for
    one long path. A numbered graph is first contracted within its id ranges, in a single shuffle.
    """
    levels = []
    if graph.is_numbered:
        labels, cross_range_graph = _label_ranges(graph)
        levels.append((labels, graph.n_vertices))
        graph = Graph.of_edges(
            inter_component_edges(cross_range_graph, labels).distinct()
        )
    while not levels or graph.n_edges:
        min_hash_label = f"min_by(label, xxhash64(label, {len(levels)})) AS label"
        labels = graph.vertices.selectExpr("id", "id AS label")
        with adjacency_of(graph.both_ways()) as adjacency:
            for _ in range(radius):
                labels = gather(adjacency.follow(labels), min_hash_label)
            labels = store(labels)
        levels.append((labels, graph.n_vertices))
        graph = Graph.of_edges(inter_component_edges(graph, labels).distinct())
    return compose_labels(levels)


@dataclass(frozen=True)
class Corridors:
    """Maximal chains of degree-2 (through) vertices in a graph.

    ``members`` maps each chain vertex ``id`` to its corridor ``label``. ``ends`` holds the
    ``outside`` vertex at both ends of each non-cyclic corridor, and whether that edge ``enters``
    the corridor. ``other_edges`` holds the edges with no endpoint in a corridor.
    """

    members: DataFrame
    ends: DataFrame
    other_edges: DataFrame

    @classmethod
    def of(cls, graph: Graph, chain_predicate: str) -> "Corridors":
        """Find the corridors, given a SQL predicate that matches only degree-2 vertices."""
        flags = graph.vertices.selectExpr("id", f"{chain_predicate} AS through")
        edges = store(graph.edges_with(flags))
        subgraph = graph.with_edges(
            edges.filter("src_through AND dst_through").select("src", "dst")
        )
        members = connected_labels(replace(subgraph, vertices=flags.filter("through")))
        ends = edges.filter("src_through <> dst_through").selectExpr(
            "if(src_through, src, dst) AS id",
            "if(src_through, dst, src) AS outside",
            "dst_through AS enters",
        )
        other_edges = edges.filter("NOT (src_through OR dst_through)").select(
            "src", "dst"
        )
        return cls(members, ends.join(members, "id").drop("id"), other_edges)


def describe_components(members: DataFrame, key: str, size: str) -> DataFrame:
    """Return the minimum ``station_key`` and the station count for each ``label``."""
    return members.groupBy("label").agg(
        F.min("station_key").alias(key), count("*").alias(size)
    )


def inter_component_edges(
    graph: Graph, labels: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return edges between different labels as undirected label pairs, without deduplicating."""
    cross_edges = graph.edges_with(labels).filter("src_label <> dst_label")
    return cross_edges.selectExpr(
        "least(src_label, dst_label) AS src",
        "greatest(src_label, dst_label) AS dst",
        *extra_cols,
    )


def compose_labels(levels: list[tuple[DataFrame, int]]) -> DataFrame:
    """Compose ``id -> label`` mappings, given finest first with row counts, into final labels."""
    labels, _ = levels[-1]
    for finer, n_rows in reversed(levels[:-1]):
        coarser = labels.selectExpr("label AS coarser", "id AS label")
        joined = Salting.measure(finer, ["label"], n_rows=n_rows).join(
            finer, coarser, "left"
        )
        labels = joined.selectExpr("id", "coalesce(coarser, label) AS label")
    return labels


def local_connected_components(n_vertices: int, edges: np.ndarray) -> np.ndarray:
    """Label each vertex index with the smallest index in its component, within a single task.

    ``edges`` has two rows of endpoint indices. Each tree is hooked to its smallest neighbour and
    compressed by pointer jumping, until no edge connects two trees.
    """
    roots = np.arange(n_vertices)
    edges = edges.astype(np.int64)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots


def _label_ranges(graph: Graph) -> tuple[DataFrame, Graph]:
    """Return the component labels within each id range, and the graph of cross-range edges."""
    add_package_to_worker_path(graph.edges.sparkSession)
    same_range = expr(f"src DIV {IDS_PER_RANGE} = dst DIV {IDS_PER_RANGE}")
    links = (
        graph.edges.filter(same_range)
        .select("src", "dst")
        .union(graph.vertices["id", "id"])
    )
    ranges = links.groupBy(expr(f"src DIV {IDS_PER_RANGE}"))
    labels = store(ranges.applyInArrow(_label_range, "id long, label long"))
    return labels, replace(graph, edges=graph.edges.filter(~same_range))


def _label_range(links: pa.Table) -> pa.Table:
    ids, edges = np.unique(
        [links[col].to_numpy() for col in ("src", "dst")], return_inverse=True
    )
    return pa.table(
        {
            "id": ids,
            "label": ids[local_connected_components(len(ids), edges.reshape(2, -1))],
        }
    )
