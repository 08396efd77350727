"""Graphs with integer station ids, and the message-passing join used by iterative algorithms."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from railweave.operators import skew
from railweave.operators.ordering import number_rows
from railweave.session import (
    NARROW_ROW_BYTES,
    run_concurrently,
    rebind_to_session,
    estimate_partitions,
    derive_session,
)
from railweave.sources.workspace import store_and_count

# Iterations chained into one Spark job before the state is materialized to truncate its lineage.
STEPS_PER_JOB = 8


@dataclass(frozen=True)
class Graph:
    """Materialized ``vertices`` (``id``, ...) and ``edges`` (``src``, ``dst``, ...) with counts.

    ``is_even`` means that no vertex has enough edges to skew a join. ``is_numbered`` means that
    ids are assigned sequentially in key order, so adjacent vertices often have nearby ids.
    """

    vertices: DataFrame
    edges: DataFrame
    n_vertices: int
    n_edges: int
    is_even: bool = False
    is_numbered: bool = False

    @classmethod
    def of_stations(cls, stations: DataFrame, edges: DataFrame) -> "Graph":
        """Replace station keys with integer ids, which are faster to shuffle and compare.

        Ids are assigned from 0 in key order, so they cannot collide and the smallest id maps to
        the smallest key. Other columns of both tables are preserved.
        """
        (vertices, n_vertices), hot_keys = run_concurrently(
            edges.sparkSession,
            lambda: number_rows(stations, ["station_key"], "id"),
            lambda: skew.find_hot_endpoint_keys(edges),
        )
        joined = skew.join_endpoint_attributes(
            edges, vertices["station_key", "id"], "station_key", hot=hot_keys
        )
        renamed = joined.drop("src", "dst").withColumnsRenamed(
            {"src_id": "src", "dst_id": "dst"}
        )
        indexed_edges, n_edges = store_and_count(renamed)
        return cls(
            vertices,
            indexed_edges,
            n_vertices,
            n_edges,
            is_even=not hot_keys,
            is_numbered=True,
        )

    @classmethod
    def of_edges(cls, edges: DataFrame) -> "Graph":
        """Build a graph from edges with integer ids, deriving the vertices from their endpoints."""
        stored_edges, n_edges = store_and_count(edges)
        vertices = stored_edges.selectExpr("explode(array(src, dst)) AS id").distinct()
        vertices, n_vertices = store_and_count(vertices) if n_edges else (vertices, 0)
        return cls(vertices, stored_edges, n_vertices, n_edges)

    def n_tasks(self, state_bytes: int = NARROW_ROW_BYTES) -> int:
        """Estimate the task count for iterating with ``state_bytes`` per vertex and per message."""
        n_bytes = (self.n_vertices + self.n_edges) * state_bytes
        return estimate_partitions(self.edges.sparkSession, n_bytes)

    @property
    def may_have_hubs(self) -> bool:
        """Whether it is worth checking for hubs: high-degree vertices that cause skew."""
        return not self.is_even and self.n_edges >= skew.HOT_KEY_ROWS

    def hub_edges(self, n_tasks: int) -> int:
        """Return the degree at which a vertex counts as a hub, given ``n_tasks`` tasks."""
        return max(skew.HOT_KEY_ROWS, (self.n_edges + self.n_vertices) // n_tasks // 4)

    def hub_ids(self, n_tasks: int) -> list[int]:
        """Return the ids of hubs whose edges must be split across tasks, at most one per task."""
        if n_tasks == 1 or not self.may_have_hubs:
            return []
        salting = skew.Salting.measure(
            self.edges, ["src"], self.hub_edges(n_tasks), n_tasks=n_tasks
        )
        hubs = self.vertices.select("id").filter(xxhash64("id").isin([*salting.parts]))
        return sorted(hub.id for hub in hubs.collect())

    def with_out_weight(self, df: DataFrame) -> DataFrame:
        """Add ``out_weight``, the total outgoing edge weight of each ``id``, defaulting to 0."""
        out_weights = self.edges.groupBy(expr("src AS id")).agg(
            F.sum("weight").alias("out_weight")
        )
        return df.join(out_weights, "id", "left").fillna(0, ["out_weight"])

    def with_edges(self, edges: DataFrame) -> "Graph":
        """Materialize filtered or reweighted edges and return a graph with the same vertices."""
        stored_edges, n_edges = store_and_count(edges)
        return replace(self, edges=stored_edges, n_edges=n_edges)

    def both_ways(self, weight: str = "1L") -> "Graph":
        """Return a graph with every edge in both directions, weighted by a SQL expression."""
        endpoints_expr = (
            "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
        )
        edges = self.edges.selectExpr(endpoints_expr, f"{weight} AS weight")
        return replace(self, edges=edges, n_edges=2 * self.n_edges)

    def edges_with(
        self, attributes: DataFrame, endpoints: Sequence[str] = ("src", "dst")
    ) -> DataFrame:
        """Inner join ``attributes`` to the edges' ``endpoints`` as ``<endpoint>_*`` columns."""
        hot_keys = (
            skew.find_hot_endpoint_keys(self.edges, endpoints)
            if self.may_have_hubs
            else {}
        )
        return skew.join_endpoint_attributes(
            self.edges, attributes, "id", endpoints, hot=hot_keys
        )


@dataclass(frozen=True)
class Adjacency:
    """A graph's edges, partitioned by source once and cached on the executors.

    Every vertex also has a zero-weight self-loop, flagged ``stay``, which propagates its own
    state. An iteration therefore references the previous state only once, and several iterations
    chain into one plan of linear size with one shuffle each.
    """

    _edges: DataFrame
    _hubs: skew.Salting

    def follow(self, state: DataFrame) -> DataFrame:
        """Join each ``state`` row to its vertex's outgoing edges on ``id``.

        Downstream transformations use the iteration session's config until they are materialized.
        """
        replicated_state = self._hubs.replicate(state).hint("shuffle_hash")
        return self._edges.join(replicated_state, self._hubs.join_keys)


def gather(messages: DataFrame, *aggregates: str) -> DataFrame:
    """Apply SQL aggregates to the messages grouped by ``dst``, which becomes the new ``id``."""
    return messages.groupBy(expr("dst AS id")).agg(*map(expr, aggregates))


def own(column: str) -> str:
    """Build a :func:`gather` aggregate for the minimum of ``column`` over self-loops, or null."""
    return f"min(if(stay, {column}, NULL))"


def create_iteration_session(spark: SparkSession, n_tasks: int) -> SparkSession:
    """Create a separate session in which every shuffle has ``n_tasks`` partitions.

    Each iteration's output is then already partitioned for the next, and a long chain of
    iterations is planned once instead of being replanned after every shuffle.
    """
    settings = {
        "spark.sql.shuffle.partitions": n_tasks,
        "spark.sql.adaptive.enabled": "false",
        # Let identical iterations share one generated class, which the JVM compiles only once.
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.constraintPropagation.enabled": "false",
    }
    return derive_session(spark, settings)


@contextmanager
def adjacency_of(
    graph: Graph, state_bytes: int = NARROW_ROW_BYTES
) -> Iterator[Adjacency]:
    """Cache the edges for iteration, sizing partitions to the state and salting hubs."""
    out_edges = graph.edges.selectExpr("src AS id", "* EXCEPT (src)", "false AS stay")
    self_loops = graph.vertices.selectExpr(
        "id", "id AS dst", "0 AS weight", "true AS stay"
    )
    salting = skew.Salting(("id",), {})
    n_tasks = graph.n_tasks(state_bytes)
    if graph.may_have_hubs:
        # Salting adds a second shuffle per iteration, so only salt hubs that would skew a task.
        salting = skew.Salting.measure(
            out_edges, ["id"], graph.hub_edges(n_tasks), n_tasks=n_tasks
        )
    edges = salting.scatter(out_edges.unionByName(self_loops, allowMissingColumns=True))
    edges = rebind_to_session(
        create_iteration_session(edges.sparkSession, n_tasks), edges
    )
    partitioned = edges.repartition(*salting.join_keys).persist()
    try:
        yield Adjacency(partitioned, salting)
    finally:
        partitioned.unpersist()
