"""Partitioning of an undirected graph into overlapping subgraphs for multi-phase algorithms.

A patch holds a range of vertices, its edges, and ghost vertices (replicas of remote endpoints).
Each edge belongs to exactly one patch. Columns stay in their patch between phases, so no joins
are needed. Only values that another patch does not have yet are shuffled.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from railweave.graph.blocks import (
    BlockIterationRunner,
    Ranges,
    State,
    compress,
    decompress,
    loop_over,
)
from railweave.graph.structure import Graph

MAX_FLOOD_STEPS = 256
UNSET = 2**63 - 1

# Payload arrays, keyed by destination or source patch number.
Messages = dict[int, list[np.ndarray]]


@dataclass(frozen=True)
class Patch:
    """A graph partition with sorted ``ids``; those outside ``own`` are ghost vertices. ``ends``
    (two rows of edge endpoints) and ``shared`` (shared vertices by peer) index into ``ids``.
    """

    number: int
    ranges: Ranges
    columns: State
    ids: np.ndarray
    own: slice
    ends: np.ndarray
    shared: dict[int, np.ndarray]

    @classmethod
    def of(
        cls, ranges: Ranges, columns: State, edges: State, incoming: State
    ) -> "Patch":
        own_ids = columns.pop("id")
        number = int(ranges.block_of(own_ids[0]))
        all_ids = np.concatenate([edges["src"], edges["dst"], ranges.hubs, own_ids])
        ids, indices = np.unique(all_ids, return_inverse=True)
        offsets = np.r_[0, ids.searchsorted(ranges.bounds), len(ids)]
        own_hubs = ranges.hubs[ranges.block_of(ranges.hubs) == number]
        shared = {}
        for peer in set(range(ranges.n_blocks)) - {number}:
            replicated_ids = np.union1d(
                incoming["id"][incoming["sender"] == peer], own_hubs
            )
            overlap = np.r_[
                offsets[peer] : offsets[peer + 1], ids.searchsorted(replicated_ids)
            ]
            shared[peer] = np.sort(overlap).astype(np.int32)
        ends = indices[: 2 * len(edges["src"])].reshape(2, -1).astype(np.int32)
        own = slice(offsets[number], offsets[number + 1])
        return cls(number, ranges, _downcast_arrays(columns), ids, own, ends, shared)

    @property
    def own_ids(self) -> np.ndarray:
        return self.ids[self.own]

    def owns(self, ids: np.ndarray) -> np.ndarray:
        return (ids >= self.own_ids[0]) & (ids <= self.own_ids[-1])

    def to_owners(self, ids: np.ndarray, *values: np.ndarray) -> Messages:
        """Partition sorted ids and their values by the patch that owns them."""
        offsets = ids.searchsorted(self.ranges.bounds)
        parts = zip(*(np.split(column, offsets) for column in (ids, *values)))
        return {peer: list(part) for peer, part in enumerate(parts) if len(part[0])}

    def keep_own(self, state: State, **columns: np.ndarray) -> Messages:
        """Store owned vertex values in ``state`` and return ghost values as messages to owners."""
        state |= {name: values[self.own] for name, values in columns.items()}
        return self.to_owners(
            *(np.delete(x, self.own) for x in (self.ids, *columns.values()))
        )


class SubgraphRunner:
    """Runs steps that update each patch's state in place. Arrays must hold non-negative integers.

    Messages from the last :meth:`post` are available in the state's ``inbox``, ordered by sender.
    """

    def __init__(self, loop: BlockIterationRunner):
        self._loop = loop
        self._waiting: list[Callable[[Patch, State], None]] = []

    def then(self, step: Callable[[Patch, State], None]) -> None:
        """Queue a local step, which sends no messages and so needs no Spark job of its own."""
        self._waiting.append(step)

    def post(self, step: Callable[[Patch, State], Messages]) -> bool:
        """Run a step and return whether it sent any messages."""
        waiting, self._waiting = self._waiting, []
        return self._loop.exchange(_send, partial(_receive, waiting, step)) > 0

    def flood(self, start: Callable, spread: Callable) -> bool:
        """Propagate minimum ``key`` values; return whether they converge in ``MAX_FLOOD_STEPS``.

        ``start`` returns a patch's initial keys. ``spread`` also receives the keys and a mask of
        those that decreased, lowers other keys in place, and returns the indices still to process.
        """
        steps = (
            partial(_propagate, None if n else start, spread)
            for n in range(MAX_FLOOD_STEPS)
        )
        return not all(map(self.post, steps))

    def look_up(self, id_column: str, **columns: str) -> None:
        """For each vertex, fetch and alias columns of the vertex referenced by ``id_column``."""

        def send_requests(patch: Patch, state: State) -> Messages:
            ids, state["asked"] = np.unique(state[id_column], return_inverse=True)
            return patch.to_owners(ids)

        def send_responses(patch: Patch, state: State) -> Messages:
            indices = {
                x: patch.own_ids.searchsorted(ids)
                for x, (ids,) in state["inbox"].items()
            }
            return {
                x: [state[name][indices[x]] for name in columns.values()]
                for x in indices
            }

        def read_responses(_: Patch, state: State) -> None:
            state |= zip(
                columns, np.hstack([*state["inbox"].values()])[:, state.pop("asked")]
            )

        self.post(send_requests)
        self.post(send_responses)
        self.then(read_responses)

    def copy(self, **columns: str) -> None:
        """Replicate owned columns to ghost vertices, as new columns covering a patch's ``ids``."""

        def send_values(patch: Patch, state: State) -> Messages:
            start, outbox = patch.own.start, {}
            for peer, indices in patch.shared.items():
                if len(own_indices := indices[patch.owns(patch.ids[indices])] - start):
                    outbox[peer] = [
                        state[name][own_indices] for name in columns.values()
                    ]
            return outbox

        def read_values(patch: Patch, state: State) -> None:
            parts = state["inbox"] | {
                patch.number: [state[name] for name in columns.values()]
            }
            state |= zip(columns, np.hstack([parts[peer] for peer in sorted(parts)]))

        self.post(send_values)
        self.then(read_values)

    def rows(self, *names: str) -> DataFrame:
        """Finish the loop and return ``id`` and the named state arrays for the caller to store."""
        waiting, self._waiting = self._waiting, []
        self._loop.exchange(
            _send, lambda *inputs: (_run_pending_steps(waiting, *inputs), 0)
        )
        return self._loop.rows(**dict.fromkeys(names, "long"))


@contextmanager
def loop_over_patches(graph: Graph, *columns: str) -> Iterator[SubgraphRunner]:
    """Partition a graph with the given vertex columns. Edges must appear in one direction only."""
    weighted = replace(graph, edges=graph.edges.selectExpr("src", "dst", "1 AS weight"))
    with loop_over(
        weighted, graph.vertices.select("id", *columns), build=Patch.of
    ) as loop:
        yield SubgraphRunner(loop)


def _send(patch: Patch, state: State) -> Iterator[tuple[int, bytes]]:
    return (
        message
        for message in state.get("outbox", {}).items()
        if message[0] != patch.number
    )


def _receive(
    waiting: list[Callable],
    step: Callable,
    patch: Patch,
    state: State,
    messages: dict[int, bytes],
) -> tuple[State, int]:
    state = _run_pending_steps(waiting, patch, state, messages)
    outbox = {peer: compress(payload) for peer, payload in step(patch, state).items()}
    next_state = {
        k: v for k, v in state.items() if k != "inbox" and k not in patch.columns
    }
    return _downcast_arrays(next_state) | {"outbox": outbox}, len(outbox)


def _run_pending_steps(
    waiting: list[Callable], patch: Patch, state: State, messages: dict[int, bytes]
) -> State:
    """Upcast the state arrays, decompress the messages, and run the queued steps."""
    if local_message := state.get("outbox", {}).get(patch.number):
        messages = messages | {patch.number: local_message}
    state = {
        name: values.astype(np.int64)
        for name, values in state.items()
        if name != "outbox"
    }
    state["inbox"] = {peer: decompress(messages[peer]) for peer in sorted(messages)}
    for step in waiting:
        step(patch, state)
    return state


def _propagate(
    start: Callable | None, spread: Callable, patch: Patch, state: State
) -> Messages:
    if start:
        keys, previous_keys, inbox = (
            start(patch, state),
            np.full(len(patch.ids), UNSET),
            {},
        )
    else:
        keys, previous_keys, inbox = state["key"].copy(), state["key"], state["inbox"]
    (frontier,) = inbox.pop(patch.number, [[]])
    peer_keys = {peer: previous_keys[indices] for peer, indices in patch.shared.items()}
    for peer, (is_updated, received_keys) in inbox.items():
        indices = patch.shared[peer][is_updated]
        peer_keys[peer][is_updated] = np.minimum(previous_keys[indices], received_keys)
        keys[indices] = np.minimum(keys[indices], received_keys)
    has_decreased = keys < previous_keys
    has_decreased[frontier] = True
    frontier, state["key"] = spread(patch, state, keys, has_decreased), keys
    outbox = {patch.number: [frontier]} if len(frontier) else {}
    for peer, indices in patch.shared.items():
        if (is_updated := keys[indices] < peer_keys[peer]).any():
            outbox[peer] = [is_updated, keys[indices[is_updated]]]
    return outbox


def _downcast_arrays(arrays: State) -> State:
    return {
        k: v.astype(np.min_scalar_type(v.max(initial=0))) for k, v in arrays.items()
    }
