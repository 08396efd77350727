"""PageRank using power iteration or delta propagation."""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from railweave.graph.blocks import Edges, MessageAggregator, State, loop_over
from railweave.graph.structure import STEPS_PER_JOB, Graph, adjacency_of, gather
from railweave.sources.workspace import RollingStore, store

DAMPING = 0.9
MAX_ITERATIONS = 100
TOLERANCE_PER_STATION = 1e-6
# Without this cap the threshold would exceed any possible change at two million stations.
TOLERANCE_STATION_CAP = 1_000
CHECKPOINT_INTERVAL = 8
_WEIGHTED_SUM = MessageAggregator(np.add, np.multiply)


class NotConvergedError(RuntimeError):
    """Raised when PageRank does not converge within the maximum number of iterations."""


def pagerank(
    graph: Graph,
    damping: float = DAMPING,
    threshold: float | None = None,
    max_iterations: int = MAX_ITERATIONS,
    home: int | None = None,
    start: DataFrame | None = None,
    on_progress: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Compute weighted PageRank (``id``, ``pagerank``), normalized to sum to 1.

    In each iteration a vertex distributes a ``damping`` fraction of its rank over its outgoing
    edges. The remaining mass, including the rank of dangling vertices, teleports uniformly to
    all vertices, or to the vertex ``home`` if given (personalized PageRank).

    Returns the ranks from the first iteration whose L1 change is below ``threshold``; a
    threshold of 0 runs exactly ``max_iterations``. ``start`` provides an initial rank for every
    vertex and must sum to 1. Ranks are co-located with the edges, so only contributions that
    cross blocks are shuffled. ``on_progress`` is called with the ranks every
    ``CHECKPOINT_INTERVAL`` iterations and after the final iteration.
    """
    if graph.n_vertices == 0:
        return graph.vertices.selectExpr("id", "0D AS pagerank")
    if threshold is None:
        threshold = TOLERANCE_PER_STATION * min(graph.n_vertices, TOLERANCE_STATION_CAP)

    def distribute_teleport_mass(mass: float, state: State) -> np.ndarray | float:
        return mass / n_vertices if home is None else mass * (state["id"] == home)

    def update_ranks(
        outgoing_mass: float, state: State, incoming: np.ndarray, _: Edges
    ) -> tuple:
        ranks = damping * incoming + distribute_teleport_mass(
            1 - damping * outgoing_mass, state
        )
        metrics = (
            ranks[state["out_weight"] > 0].sum(),
            np.abs(ranks - state["pagerank"]).sum(),
        )
        return {"pagerank": ranks}, np.array(metrics)

    n_vertices = graph.n_vertices
    checkpoints = RollingStore()
    if start is None:
        initial_rank_expr = f"{1 / n_vertices!r}D" if home is None else f"id = {home}"
        start = graph.vertices.selectExpr("id", f"{initial_rank_expr} AS pagerank")
    ranks = start.selectExpr("id", "double(pagerank)")
    with loop_over(graph, graph.with_out_weight(ranks)) as loop:
        outgoing_mass = loop.total(
            lambda state: state["pagerank"][state["out_weight"] > 0].sum()
        )
        for iteration in range(1, max_iterations + 1):
            outgoing_mass, l1_change = loop.step(
                _WEIGHTED_SUM,
                _contributions_per_weight,
                partial(update_ranks, outgoing_mass),
            )
            has_converged = l1_change < threshold
            is_checkpoint_due = on_progress and iteration % CHECKPOINT_INTERVAL == 0
            if has_converged or iteration == max_iterations or is_checkpoint_due:
                ranks, _ = checkpoints.save(loop.rows(pagerank="double"))
                if on_progress:
                    on_progress(ranks)
            if has_converged:
                return ranks
    if threshold > 0:
        raise NotConvergedError(
            f"PageRank did not converge in {max_iterations} iterations"
        )
    return ranks


def incremental_pagerank(
    graph: Graph, reset: float = 0.15, tolerance: float = 1e-4
) -> DataFrame:
    """Compute PageRank (``id``, ``pagerank``) incrementally, normalized to a mean rank of 1.

    Each vertex is initialized to ``reset`` and propagates only its latest delta, and only while
    that delta exceeds ``tolerance``, so the work decreases as parts of the graph converge.
    """
    if graph.n_vertices == 0:
        return graph.vertices.selectExpr("id", "0D AS pagerank")

    def compute_messages(state: State) -> np.ndarray:
        return _contributions_per_weight(state, "increment") * (
            state["increment"] > tolerance
        )

    def update_ranks(
        state: State, incoming: np.ndarray, _: Edges
    ) -> tuple[State, np.ndarray]:
        increment = (1 - reset) * incoming
        total = state["total"] + increment
        metrics = total.sum(), np.count_nonzero(increment > tolerance)
        return {"total": total, "increment": increment}, np.array(metrics)

    initial_df = graph.vertices.selectExpr(
        "id", f"{reset!r}D AS total", f"{reset!r}D AS increment"
    )
    with loop_over(graph, graph.with_out_weight(initial_df)) as loop:
        n_active = graph.n_vertices
        while n_active:
            total_mass, n_active = loop.step(
                _WEIGHTED_SUM, compute_messages, update_ranks
            ).tolist()
        ranks = store(loop.rows(total="double"))
    return ranks.selectExpr(
        "id", f"total * {graph.n_vertices / total_mass!r}D AS pagerank"
    )


def propagate_deltas(
    graph: Graph, initial_df: DataFrame, tolerance: float = 0.0
) -> tuple[DataFrame, float]:
    """Propagate each initial ``amount`` and return the ``total`` per ``id`` and the overall sum.

    Each vertex sends its latest delta along its outgoing edges, multiplied by the edge weights,
    as long as that delta exceeds ``tolerance``.
    """
    is_active = f"increment > {tolerance!r}D"
    state = initial_df.selectExpr("id", "amount AS total", "amount AS increment")
    checkpoints = RollingStore()
    with adjacency_of(graph) as adjacency:
        while True:
            frontier = state.filter(is_active)
            inactive_df = state.filter(f"NOT {is_active}").selectExpr(
                "id", "total", "0D"
            )
            for step in range(STEPS_PER_JOB):
                messages = adjacency.follow(frontier).filter(f"stay OR {is_active}")
                messages = messages.selectExpr(
                    "dst", "if(stay, total, 0) held", "increment * weight share"
                )
                if step == STEPS_PER_JOB - 1:
                    messages = messages.union(inactive_df)
                frontier = gather(
                    messages,
                    "sum(held) + sum(share) AS total",
                    "sum(share) AS increment",
                )
            state, metrics = checkpoints.save(
                frontier, mass="sum(total)", busy=f"bool_or({is_active})"
            )
            if not metrics["busy"]:
                return state.drop("increment"), metrics["mass"]


def _contributions_per_weight(state: State, name: str = "pagerank") -> np.ndarray:
    """Return each vertex's contribution per unit of outgoing edge weight."""
    return state[name] / np.where(state["out_weight"] > 0, state["out_weight"], np.inf)
