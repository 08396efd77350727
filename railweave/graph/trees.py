"""Sum, min and max aggregation along the edges of a block-partitioned forest."""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from railweave.graph.blocks import Block, MessageAggregator, State, loop_over
from railweave.graph.structure import Graph
from railweave.sources.workspace import store

MAX_STEPS = 64
# Maximum hops that values propagate within a block between message exchanges.
_LEVELS_PER_STEP = 32
_FLOWS = {
    "sum": MessageAggregator(np.add),
    "min": MessageAggregator(np.minimum, nothing=2**63 - 1),
    "max": MessageAggregator(np.maximum, nothing=-(2**63)),
}


def aggregate_over_forest(
    forest: Graph, values: DataFrame, **aggregates: str
) -> DataFrame | None:
    """Aggregate integer columns (sum, min or max) over each ``id`` and all vertices that reach it.

    Edges must all point towards the roots or all away from them. Only cross-block messages are
    shuffled. Returns ``None`` if the values have not converged after ``MAX_STEPS``.
    """
    flows = {name: _FLOWS[aggregate] for name, aggregate in aggregates.items()}
    with loop_over(forest, values.select("id", *flows)) as loop:
        for _ in range(MAX_STEPS):
            if not loop.exchange(partial(_send, flows), partial(_receive, flows)):
                return store(loop.rows(**dict.fromkeys(flows, "long")))
    return None


def _send(
    flows: dict[str, MessageAggregator], block: Block, state: State
) -> Iterator[tuple[int, dict]]:
    outgoing = {
        name: dict(block.send(flows[name], state.get(f"{name} gained", state[name])))
        for name in flows
    }
    for receiver in set().union(*outgoing.values()):
        yield receiver, {name: outgoing[name][receiver] for name in flows}


def _receive(
    flows: dict[str, MessageAggregator], block: Block, state: State, messages: dict
) -> tuple:
    """Propagate values within the block. The full delta (``gained``) must still be sent to other
    blocks, while only the final frontier (``last``) must continue along intra-block edges.
    """
    updates, n_active = {}, 0
    for name, aggregator in flows.items():
        incoming = {sender: message[name] for sender, message in messages.items()}
        delta = frontier = block.receive(
            aggregator, state.get(f"{name} last", state[name]), incoming
        )
        for _ in range(_LEVELS_PER_STEP):
            if (frontier == aggregator.nothing).all():
                break
            frontier = block.inner.carry(aggregator, frontier)
            delta = aggregator.merge(delta, frontier)
        updates[name] = aggregator.merge(state[name], delta)
        updates |= {f"{name} gained": delta, f"{name} last": frontier}
        n_active += np.count_nonzero(delta != aggregator.nothing)
    return updates, n_active
