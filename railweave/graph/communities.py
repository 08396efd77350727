"""Community detection by greedy modularity agglomeration, with multiple merges per iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from railweave.graph.components import inter_component_edges, compose_labels
from railweave.graph.structure import Graph
from railweave.operators.ordering import OrderedGroups
from railweave.operators.ranking import argmax_sql
from railweave.operators.skew import Salting
from railweave.sources.workspace import RollingStore, cleans_up, store, store_and_count


@cleans_up
def community_labels(
    graph: Graph, resolution: float = 1.0, min_gain: float = 1e-3
) -> DataFrame:
    """Assign a community ``label`` to each ``id``. Vertices must have an ``n_links`` column.

    Each vertex starts in its own community. Each iteration merges adjacent communities where that
    increases modularity and contracts the graph, until the gain is at most ``min_gain``.
    Communities are always connected. A higher ``resolution`` produces smaller communities.
    """
    if not graph.n_edges:
        return graph.vertices.selectExpr("id", "id AS label")
    levels = []
    total_degree = 2.0 * graph.n_edges
    graph = Graph(
        graph.vertices.selectExpr("id", "double(n_links) AS volume"),
        graph.edges.selectExpr("src", "dst", "1D AS weight"),
        graph.n_vertices,
        graph.n_edges,
    )
    while graph.n_edges:
        merged = graph.vertices.join(
            _find_merges(graph, total_degree / resolution), "id", "left"
        )
        merged = merged.selectExpr(
            "id", "coalesce(label, id) AS label", "volume", "surplus"
        )
        merged, metrics = RollingStore().save(
            merged, surplus="coalesce(sum(surplus), 0)"
        )
        labels = merged.select("id", "label")
        levels.append((labels, graph.n_vertices))
        if 2 * metrics["surplus"] / total_degree <= min_gain:
            break
        volumes = merged.groupBy(expr("label AS id")).agg(
            F.sum("volume").alias("volume")
        )
        cross_edges = inter_component_edges(graph, labels, "weight").groupBy(
            "src", "dst"
        )
        edges, n_edges = store_and_count(
            cross_edges.agg(F.sum("weight").alias("weight"))
        )
        vertices, n_vertices = store_and_count(volumes)
        graph = Graph(vertices, edges, n_vertices, n_edges)
    return compose_labels(levels)


def describe_communities(graph: Graph, labels: DataFrame) -> DataFrame:
    """Return the top-degree station, size, inner/outer edges and modularity share per ``label``."""
    communities = graph.vertices.join(labels, "id").groupBy("label")
    communities = communities.agg(
        expr(f"{argmax_sql('n_links')} AS community_key"),
        count("*").alias("community_size"),
        F.sum("n_links").alias("volume"),
    )
    internal_edges = graph.edges_with(labels).filter("src_label = dst_label")
    internal_edges = internal_edges.groupBy(expr("src_label AS label")).count()
    total_degree = max(1, 2 * graph.n_edges)
    return communities.join(internal_edges, "label", "left").selectExpr(
        "label",
        "community_key",
        "community_size",
        "coalesce(count, 0) AS inner_links",
        "volume - 2 * inner_links AS outer_links",
        f"2 * inner_links / {total_degree} - pow(volume / {total_degree}, 2) AS modularity_share",
    )


def _find_merges(graph: Graph, scale: float) -> DataFrame:
    """Return each merging ``id``'s new ``label`` and ``surplus`` (actual minus expected edges).

    Each community selects its most densely connected neighbour. Mutual pairs form a core, and
    communities that selected either member become its ranked merge candidates. A candidate is
    accepted only if it would still increase modularity with all earlier candidates merged too.
    """
    scored = graph.edges_with(graph.vertices).selectExpr(
        f"src_volume * dst_volume / weight / {scale!r}D AS sparsity",
        "xxhash64(src, dst) AS ticket",
        "weight",
        "inline(array(struct(src AS id, dst AS partner, src_volume AS volume),"
        " struct(dst AS id, src AS partner, dst_volume AS volume)))",
    )
    densest = F.min(struct("sparsity", "ticket", "partner", "weight", "volume")).alias(
        "pick"
    )
    proposals = store(
        scored.filter("sparsity < 1").groupBy("id").agg(densest).select("id", "pick.*")
    )

    pairs = proposals.groupBy(expr("sort_array(array(id, partner)) AS couple")).count()
    cores = pairs.filter("count = 2").selectExpr(
        "explode(couple) AS partner", "couple[0] label"
    )
    salting = Salting.measure(proposals, ["partner"], n_rows=graph.n_vertices)
    candidates = store(salting.join(proposals, cores))
    ranked = OrderedGroups.of(
        candidates, ["label"], ["sparsity", "ticket"], ties=["id"]
    )
    surplus = f"weight - volume * (so_far - volume) / {scale!r}D"
    return (
        ranked.with_running_sum("volume", "so_far")
        .rows.filter(f"{surplus} > 0")
        .selectExpr("id", "label", f"if(so_far > volume, {surplus}, 0) AS surplus")
    )
