"""Bridges and cut vertices without depth-first search, based on Tarjan and Vishkin (1985).

A spanning forest is numbered in preorder, so each subtree is a contiguous interval. Whether a
non-tree edge leaves a subtree then depends only on the lowest and highest preorder numbers that
the subtree's non-tree edges reach.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from railweave.graph.branches import find_branches
from railweave.graph.components import connected_labels
from railweave.graph.paths import least_costs
from railweave.graph.structure import Graph, gather, create_iteration_session
from railweave.graph.trees import aggregate_over_forest
from railweave.operators.ordering import OrderedGroups
from railweave.operators.ranking import argmax_sql
from railweave.operators.skew import Salting, salted_join
from railweave.session import rebind_to_session
from railweave.sources.workspace import cleans_up, store, store_and_count


@dataclass(frozen=True)
class SpanningForest:
    """A BFS spanning forest of an undirected graph, used to find bridges and cut vertices.

    Both tables describe subtrees by ``parent``, ``size`` and ``component_size``. ``sealed`` holds
    the ``id`` of each subtree whose tree edge is a bridge. ``branches`` computes the biconnected
    ``block`` of each subtree whose tree edge shares no cycle with its parent's tree edge.
    """

    sealed: DataFrame
    branches: Callable[[], DataFrame]

    @classmethod
    def of(cls, graph: Graph) -> "SpanningForest":
        """Build the forest. Vertices need ``n_links``, as high-degree roots keep trees shallow.

        A numbered graph is processed entirely within its patches. The join-based fallback
        shuffles far more, but accepts arbitrary ids and handles paths of any length in few steps.
        """
        if graph.is_numbered and (branches := find_branches(graph)) is not None:
            return cls(branches.filter("is_bridge = 1"), lambda: branches)
        nodes, cross_edges = _span(graph)
        bridge_subtrees = nodes.filter(
            "parent IS NOT NULL AND low >= first AND high < first + size"
        )
        return cls(
            bridge_subtrees,
            partial(_join_branches, nodes, cross_edges, graph.is_numbered),
        )

    def bridges(self) -> DataFrame:
        """Return the edges (``src < dst``) on no cycle, with the vertex count on each side."""
        return self.sealed.selectExpr(
            "least(id, parent) AS src",
            "greatest(id, parent) AS dst",
            "if(id < parent, size, component_size - size) AS src_side",
            "if(id < parent, component_size - size, size) AS dst_side",
        )

    @cleans_up
    def cut_vertices(self) -> DataFrame:
        """Return the vertices whose removal splits their component into ``n_pieces >= 2``, with
        ``n_cut_off`` vertices outside the largest piece."""
        branches = self.branches().withColumn("others", col("component_size") - 1)
        block_sizes = branches.groupBy("parent", "others", "block").agg(
            F.sum("size").alias("size")
        )
        parent_stats = block_sizes.groupBy("parent", "others").agg(
            count("*").alias("n_below"),
            F.sum("size").alias("all_below"),
            F.max("size").alias("largest_below"),
        )
        return parent_stats.selectExpr(
            "parent AS id",
            "n_below + int(others > all_below) AS n_pieces",
            "others - greatest(largest_below, others - all_below) AS n_cut_off",
        ).filter("n_pieces >= 2")


class _TreeAggregator:
    """Aggregates over a forest by block, falling back to pointer doubling for deep trees."""

    def __init__(self, graph: Graph, parents: DataFrame):
        self._graph, self._parents = graph, parents
        self._session = create_iteration_session(parents.sparkSession, graph.n_tasks())
        self._n_parents = parents.count()

    @cached_property
    def _jumps(self) -> list[tuple[DataFrame, Salting]]:
        """Tables of each vertex's ancestors 1, 2, 4... levels up, for O(log depth) joins."""
        jumps, n_rows = [], self._n_parents
        jump = self._parents.selectExpr("id", "parent AS ancestor")
        while n_rows:
            salting = Salting.measure(jump, ["ancestor"], n_rows=n_rows)
            jumps.append((jump, salting))
            doubled = salting.join(
                jump, jump.selectExpr("ancestor AS further", "id AS ancestor")
            )
            jump, n_rows = store_and_count(
                doubled.selectExpr("id", "further AS ancestor")
            )
        return jumps

    def _forest(self, src: str, dst: str) -> Graph:
        edges = self._parents.selectExpr(
            f"{src} AS src", f"{dst} AS dst", "1L AS weight"
        )
        return replace(self._graph, edges=edges, n_edges=self._n_parents)

    def over_subtrees(self, values: DataFrame, **aggregates: str) -> DataFrame:
        """Aggregate the named columns over each vertex and all its descendants."""
        child_to_parent = replace(self._forest("id", "parent"), is_even=True)
        if (
            result := aggregate_over_forest(child_to_parent, values, **aggregates)
        ) is not None:
            return result
        agg_exprs = [
            f"{aggregate}({name}) AS {name}" for name, aggregate in aggregates.items()
        ]
        targets = "explode(if(ancestor IS NULL, array(id), array(id, ancestor))) AS dst"
        for jump, _ in self._jumps:
            messages = values.join(jump, "id", "left").selectExpr(targets, *aggregates)
            values = gather(messages, *agg_exprs)
        return store(rebind_to_session(self._session, values))

    def sum_from_root(self, values: DataFrame, name: str) -> DataFrame:
        """Sum a column over each vertex and all its ancestors."""
        parent_to_child = self._forest("parent", "id")
        if (
            result := aggregate_over_forest(parent_to_child, values, **{name: "sum"})
        ) is not None:
            return result
        self_loops = self._graph.vertices.select("id", "id")
        for jump, salting in self._jumps:
            recipients = jump.union(self_loops).withColumnRenamed("id", "dst")
            ancestor_values = values.withColumnRenamed("id", "ancestor").hint(
                "shuffle_hash"
            )
            values = gather(
                salting.join(recipients, ancestor_values), f"sum({name}) AS {name}"
            )
        return store(rebind_to_session(self._session, values))


@cleans_up
def _span(graph: Graph) -> tuple[DataFrame, DataFrame]:
    """Return the nodes and non-tree edges of a :class:`SpanningForest`.

    Each node has its ``parent`` (null for a root), subtree ``size``, preorder number ``first``,
    the ``low`` and ``high`` preorder numbers in its subtree or one non-tree edge away from it,
    and its ``component_size``.
    """
    members = store(
        connected_labels(graph).join(graph.vertices.select("id", "n_links"), "id")
    )
    components = members.groupBy("label").agg(
        expr(f"{argmax_sql('n_links', 'id')} AS root"),
        count("*").alias("component_size"),
    )
    parents = _parents(graph, store(components.selectExpr("root AS id", "0L AS cost")))
    aggregator = _TreeAggregator(graph, parents)
    numbered = _number_in_preorder(graph, parents, aggregator)

    edges = graph.edges_with(numbered.select("id", "parent", "first"))
    cross_edges = store(edges.filter("NOT (src_parent <=> dst OR dst_parent <=> src)"))
    reachable = cross_edges.selectExpr(
        "inline(array(struct(src AS id, dst_first AS other),"
        " struct(dst AS id, src_first AS other)))"
    ).union(numbered.select("id", "first"))
    bounds = aggregator.over_subtrees(
        reachable.groupBy("id").agg(
            F.min("other").alias("low"), F.max("other").alias("high")
        ),
        low="min",
        high="max",
    )
    sizes = salted_join(members, components, "label").select("id", "component_size")
    return numbered.join(bounds, "id").join(sizes, "id"), cross_edges.select(
        "src", "dst"
    )


def _join_branches(
    nodes: DataFrame, cross_edges: DataFrame, is_numbered: bool
) -> DataFrame:
    """Aggregate the children outside their parent's ``block`` to one row per parent and block."""
    intervals = nodes.selectExpr(
        "id AS parent", "first AS start", "first + size AS stop"
    )
    children = salted_join(nodes.filter("parent IS NOT NULL"), intervals, "parent")
    # Each vertex represents the edge to its parent; two such edges on one cycle share a block.
    same_block_edges = children.filter("low < start OR high >= stop").select(
        "id", "parent"
    )
    auxiliary_graph = Graph.of_edges(cross_edges.union(same_block_edges))
    blocks = connected_labels(replace(auxiliary_graph, is_numbered=is_numbered))
    node_blocks = nodes.join(blocks, "id", "left").selectExpr(
        "id", "parent", "size", "component_size", "coalesce(label, id) AS block"
    )
    sizes = node_blocks.filter("parent IS NOT NULL").groupBy("parent", "block")
    sizes = sizes.agg(
        F.sum("size").alias("size"), F.max("component_size").alias("component_size")
    )
    parent_blocks = node_blocks.selectExpr("id AS parent", "block")
    return sizes.join(parent_blocks, ["parent", "block"], "left_anti")


def _parents(graph: Graph, roots: DataFrame) -> DataFrame:
    """Return each non-root vertex's parent: its lowest-id neighbour one hop closer to the root."""
    depths = least_costs(graph.both_ways(), roots)
    candidates = graph.edges_with(depths).filter("src_cost <> dst_cost")
    candidates = candidates.selectExpr(
        "if(src_cost < dst_cost, src, dst) AS upper",
        "if(src_cost < dst_cost, dst, src) AS dst",
    )
    return store(gather(candidates, "min(upper) AS parent"))


def _number_in_preorder(
    graph: Graph, parents: DataFrame, aggregator: _TreeAggregator
) -> DataFrame:
    """Return each vertex's ``parent``, subtree ``size`` and per-tree preorder number ``first``."""
    sizes = aggregator.over_subtrees(
        graph.vertices.selectExpr("id", "1L AS size"), size="sum"
    )
    nodes = store(sizes.join(parents, "id", "left"))
    siblings = OrderedGroups.of(nodes.filter("parent IS NOT NULL"), ["parent"], ["id"])
    # A child comes after its parent and after the subtrees of its earlier siblings.
    offsets = siblings.with_running_sum("size", "so_far").rows.selectExpr(
        "id", "so_far - size + 1"
    )
    roots = nodes.filter("parent IS NULL").selectExpr("id", "0L AS first")
    return store(
        nodes.join(aggregator.sum_from_root(roots.union(offsets), "first"), "id")
    )
