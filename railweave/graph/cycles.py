"""Strongly connected components of a directed graph."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, min_by

from railweave.graph.components import Corridors
from railweave.graph.paths import least_costs
from railweave.graph.structure import STEPS_PER_JOB, Graph, adjacency_of
from railweave.operators.skew import join_endpoint_attributes, salted_join
from railweave.sources.workspace import cleans_up, store

_IS_CHAIN_VERTEX = "(in_degree = 1 AND out_degree = 1)"


@cleans_up
def strong_labels(graph: Graph) -> DataFrame:
    """Return the strongly connected component ``label`` of each ``id``.

    Vertices must have ``in_degree`` and ``out_degree``. Each directed corridor is contracted to a
    single edge: its vertices lie on a cycle if and only if the corridor is itself a cycle or its
    two endpoints share a component.
    """
    corridors = Corridors.of(graph, _IS_CHAIN_VERTEX)
    ends = max_by("outside", "enters").alias("src"), min_by("outside", "enters").alias(
        "dst"
    )
    contracted_edges = store(corridors.ends.groupBy("label").agg(*ends))
    edges = corridors.other_edges.union(contracted_edges.select("src", "dst"))
    junctions = graph.vertices.filter(f"NOT {_IS_CHAIN_VERTEX}").select("id")
    labels = store(
        _label_components_by_hash(junctions, Graph.of_edges(edges.filter("src <> dst")))
    )

    endpoint_labels = join_endpoint_attributes(contracted_edges, labels, "id")
    corridor_labels = salted_join(
        corridors.members, endpoint_labels, "label", "left"
    ).selectExpr(
        "id",
        """CASE WHEN src IS NULL THEN xxhash64(label) WHEN src_label = dst_label THEN src_label
                ELSE xxhash64(id) END""",
    )
    return labels.union(corridor_labels)


def _label_components_by_hash(ids: DataFrame, graph: Graph) -> DataFrame:
    """Label each of ``ids`` with the minimum id hash in its strongly connected component.

    Hashing a single long is a bijection, so there are no collisions. The minimum upstream and
    downstream hashes are propagated to every vertex. If the two match, the vertex is on a cycle
    with the vertex that has that hash. An edge whose endpoints have different minima is on no
    cycle, so the remainder splits into ever smaller subgraphs, which are searched in parallel.
    """
    results = [ids.selectExpr("id", "xxhash64(id) AS ticket")]
    while graph.n_edges:
        combined_graph = _with_reversed_copy(graph)
        candidates = _find_cycle_candidates(combined_graph)
        sources = candidates.selectExpr(
            "explode(array(id, ~id)) AS id", "xxhash64(id) AS cost"
        )
        min_hashes = least_costs(combined_graph, sources).groupBy(
            expr("greatest(id, ~id) AS id")
        )
        min_hashes = min_hashes.agg(
            expr("max(if(id >= 0, cost, NULL)) AS upstream"),
            expr("max(if(id < 0, cost, NULL)) AS downstream"),
        )
        min_hashes = store(min_hashes.join(candidates, "id"))
        results.append(
            min_hashes.filter("upstream = downstream").select("id", "upstream")
        )
        unresolved_edges = graph.edges_with(
            min_hashes.filter("upstream <> downstream")
        ).filter("src_upstream = dst_upstream AND src_downstream = dst_downstream")
        graph = Graph.of_edges(unresolved_edges.select("src", "dst"))
    return (
        reduce(DataFrame.union, results)
        .groupBy("id")
        .agg(F.min("ticket").alias("label"))
    )


def _with_reversed_copy(graph: Graph) -> Graph:
    """Add a reversed copy with ids ``~id``, so the same jobs search both directions."""
    return Graph(
        graph.vertices.selectExpr("explode(array(id, ~id)) AS id"),
        graph.edges.selectExpr(
            "inline(array(struct(src, dst), struct(~dst AS src, ~src AS dst)))",
            "0L AS weight",
        ),
        2 * graph.n_vertices,
        2 * graph.n_edges,
        graph.is_even,
    )


def _find_cycle_candidates(combined_graph: Graph) -> DataFrame:
    """Return vertices with long incoming and outgoing walks; only these can lie on a cycle."""
    with adjacency_of(combined_graph) as adjacency:
        reached = combined_graph.vertices
        for _ in range(STEPS_PER_JOB):
            reached = (
                adjacency.follow(reached)
                .filter("NOT stay")
                .selectExpr("dst AS id")
                .distinct()
            )
        direction_counts = reached.groupBy(expr("greatest(id, ~id) AS id")).count()
        return store(direction_counts.filter("count = 2").select("id"))
