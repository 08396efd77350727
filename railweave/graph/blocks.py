"""Block-partitioned sparse matrix representation of a graph, for iterative algorithms.

Each partition holds a range of vertices, their state and their outgoing edges as NumPy arrays.
A step shuffles only cross-block messages: one value per block and destination vertex. Both sides
know the order of the values, so ids are omitted. The edges of a hub (a high-degree vertex) are
colocated with their destination vertices, and its value is sent to every block.
"""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from railweave.graph.structure import Graph
from railweave.session import NARROW_ROW_BYTES, add_package_to_worker_path
from railweave.sources.workspace import RollingStore, store

# Checkpoint interval. A checkpoint writes the state, truncates lineage and frees shuffle files.
STEPS_PER_SAVE = 16
_ROWS_PER_BATCH = 2**16
# Partitioning one batch at a time would produce ever smaller chunks as the block count grows.
_BATCHES_PER_DEAL = 32
_PACKED = "block int, packed binary"

# Named arrays whose last axis indexes a block's vertices in ascending ``id`` order.
State = dict[str, np.ndarray]


@dataclass(frozen=True)
class MessageAggregator:
    """Message reducer (``merge``), edge weighting (``weigh``) and identity value (``nothing``)."""

    merge: np.ufunc
    weigh: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None
    nothing: float = 0


@dataclass(frozen=True)
class Edges:
    """Edge list stored as indices into a source array and a target array of size ``n_targets``."""

    sources: np.ndarray
    targets: np.ndarray
    weights: np.ndarray
    n_targets: int

    @classmethod
    def between(cls, src_ids: np.ndarray, dst_ids: np.ndarray, edges: State) -> "Edges":
        """Map endpoints to indices in the sorted ids. Edges are sorted for deterministic sums."""
        sources = src_ids.searchsorted(edges["src"])
        targets = dst_ids.searchsorted(edges["dst"])
        order = np.argsort(sources << 32 | targets)
        endpoints = (indices[order].astype(np.int32) for indices in (sources, targets))
        return cls(*endpoints, edges["weight"][order], len(dst_ids))

    def carry(self, agg: MessageAggregator, values: np.ndarray) -> np.ndarray:
        """Propagate the source ``values`` along the edges and aggregate them by target."""
        aggregated = np.full(
            (*values.shape[:-1], self.n_targets), agg.nothing, values.dtype.type
        )
        for row, src_values in zip(np.atleast_2d(aggregated), np.atleast_2d(values)):
            is_active = src_values != agg.nothing
            active_edges = slice(None)
            if 4 * np.count_nonzero(is_active) < len(src_values):
                active_edges = np.flatnonzero(is_active.take(self.sources))
            messages = src_values.take(self.sources[active_edges])
            if agg.weigh:
                messages = agg.weigh(messages, self.weights[active_edges])
            _merge_at(agg, row, self.targets[active_edges], messages)
        return aggregated


@dataclass(frozen=True)
class Ranges:
    """Range partitioner holding the first id of each block after block 0 and the sorted hub ids."""

    bounds: np.ndarray
    hubs: np.ndarray

    @classmethod
    def of(cls, graph: Graph, n_blocks: int) -> "Ranges":
        bounds, hubs = [], graph.hub_ids(n_blocks)
        if n_blocks > 1:
            probs = [block / n_blocks for block in range(1, n_blocks)]
            bounds = graph.vertices.agg(
                percentile_approx("id", probs, 20 * n_blocks)
            ).first()[0]
        return cls(np.unique(np.array(bounds, np.int64)), np.array(hubs, np.int64))

    @property
    def n_blocks(self) -> int:
        return len(self.bounds) + 1

    def block_of(self, ids: np.ndarray) -> np.ndarray:
        return self.bounds.searchsorted(ids, "right")

    def deal_vertices(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for vertices in _as_arrays(batches):
            yield _pack("vertices", self.block_of(vertices["id"]), vertices)

    def deal_edges(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Partition edges by block and emit routing entries for their destination blocks."""
        for edges in _as_arrays(batches):
            dest = self.block_of(edges["dst"])
            owner = np.where(
                np.isin(edges["src"], self.hubs), dest, self.block_of(edges["src"])
            )
            yield _pack("edges", owner, edges)
            ids, indices = np.unique(edges["dst"][owner != dest], return_inverse=True)
            senders, indices = np.divmod(
                np.unique(owner[owner != dest] << 32 | indices), 2**32
            )
            routes = {"sender": senders, "id": ids[indices]}
            yield _pack("expected", self.block_of(routes["id"]), routes)


@dataclass(frozen=True)
class Block:
    """A range of vertices. ``cuts`` splits the targets of the ``leaving`` edges by block.
    ``expected`` holds the local indices of incoming values, grouped by sending block, and
    ``first_expected`` holds each sender's start offset in it."""

    columns: State
    inner: Edges
    leaving: Edges
    from_hubs: Edges
    own_hubs: np.ndarray
    cuts: np.ndarray
    expected: np.ndarray
    first_expected: np.ndarray
    hub_ids: np.ndarray

    @classmethod
    def of(cls, ranges: Ranges, columns: State, edges: State, routes: State) -> "Block":
        ids = columns["id"]
        is_from_hub = np.isin(edges["src"], ranges.hubs)
        is_remote = ranges.block_of(edges["dst"]) != ranges.block_of(ids[0])
        remote_ids = np.unique(edges["dst"][is_remote])
        route_keys = np.unique(routes["sender"] << 32 | ids.searchsorted(routes["id"]))
        return cls(
            columns,
            Edges.between(ids, ids, _select(edges, ~is_remote & ~is_from_hub)),
            Edges.between(ids, remote_ids, _select(edges, is_remote)),
            Edges.between(ranges.hubs, ids, _select(edges, is_from_hub)),
            np.flatnonzero(np.isin(ids, ranges.hubs)),
            remote_ids.searchsorted(ranges.bounds),
            route_keys % 2**32,
            route_keys.searchsorted(np.arange(ranges.n_blocks) << 32),
            ranges.hubs,
        )

    def send(
        self, agg: MessageAggregator, values: np.ndarray
    ) -> Iterator[tuple[int, State]]:
        chunks = np.split(self.leaving.carry(agg, values), self.cuts, axis=-1)
        for receiver, chunk in enumerate(chunks):
            if chunk.size or self.own_hubs.size:
                yield receiver, {"merged": chunk, "hubs": values[..., self.own_hubs]}

    def receive(
        self, agg: MessageAggregator, values: np.ndarray, messages: dict[int, State]
    ) -> np.ndarray:
        aggregated = self.inner.carry(agg, values)
        if messages:
            received = _concatenate([messages[sender] for sender in sorted(messages)])
            for row, incoming in zip(
                np.atleast_2d(aggregated), np.atleast_2d(received["merged"])
            ):
                _merge_at(agg, row, self.expected, incoming)
            if received["hubs"].size:
                agg.merge(
                    aggregated,
                    self.from_hubs.carry(agg, received["hubs"]),
                    out=aggregated,
                )
        return aggregated


class BlockIterationRunner:
    """Runs message-passing steps over a graph's blocks and their co-partitioned state."""

    def __init__(self, spark: SparkSession, blocks: RDD, n_blocks: int):
        self._spark = spark
        self._blocks = blocks
        self._n_blocks = n_blocks
        self._states: list[RDD] = []
        self._progress = RollingStore()
        self._n_unsaved = 0

    def step(
        self,
        agg: MessageAggregator,
        send: Callable[[State], np.ndarray],
        update: Callable[[State, np.ndarray, Edges], tuple[State, Any]],
    ) -> Any:
        """Propagate the values from ``send`` along all edges and return the summed block metrics.

        ``update`` takes a block's state, the aggregated messages and the intra-block edges. It
        returns all arrays that differ from the initial columns, and a scalar or array of metrics.
        """

        def receive(
            block: Block, state: State, messages: dict[int, State]
        ) -> tuple[State, Any]:
            return update(state, block.receive(agg, send(state), messages), block.inner)

        return self.exchange(lambda block, state: block.send(agg, send(state)), receive)

    def exchange(
        self,
        send: Callable[[Block, State], Iterable[tuple[int, Any]]],
        receive: Callable[[Block, State, dict[int, Any]], tuple[State, Any]],
        saved_state: DataFrame | None = None,
    ) -> Any:
        """Run a :meth:`step` with arbitrary messages, at most one per sender and receiver block.

        ``receive`` gets the messages keyed by sender. Its state also includes ``saved_state``, the
        result of an earlier :meth:`set_aside` call, if provided.
        """
        if self._n_unsaved == STEPS_PER_SAVE:
            self._save()

        def scatter(rows: Iterable) -> Iterator:
            for block_id, block, state, _ in _unpack_blocks(rows):
                for receiver, message in send(block, state):
                    yield receiver, ("messages", (block_id, message))

        def gather(rows: Iterable) -> Iterator:
            for block_id, block, state, messages in _unpack_blocks(rows):
                yield block_id, ("state", receive(block, state, messages))

        inputs = self._current()
        if self._n_blocks > 1:
            inputs = self._current(
                _partition_by_block(inputs.mapPartitions(scatter), self._n_blocks)
            )
        if saved_state is not None:
            inputs = inputs.union(
                _partition_by_block(
                    saved_state.rdd.mapValues(pickle.loads), self._n_blocks
                )
            )
        updated = _persist(inputs.mapPartitions(gather, preservesPartitioning=True))
        metrics = sum(updated.values().values().values().collect())
        self._replace_state(updated)
        self._n_unsaved += 1
        return metrics

    def set_aside(self, name: str) -> DataFrame:
        """Materialize one entry of the last step's state so that later steps can drop it."""
        (state,) = self._states
        parts = state.mapValues(
            lambda row: pickle.dumps(("recalled", (name, row[1][0][name])))
        )
        return store(self._spark.createDataFrame(parts, _PACKED))

    def total(self, metric_fn: Callable[[State], Any]) -> Any:
        """Sum a scalar or array metric over the states of all blocks."""
        states = self._current().mapPartitions(_unpack_blocks)
        return sum(states.map(lambda unpacked: metric_fn(unpacked[2])).collect())

    def rows(self, **types: str) -> DataFrame:
        """Return ``id`` and the named arrays as these SQL types; materialize before continuing."""

        def to_batches(rows: Iterable) -> Iterator[tuple[int, bytes]]:
            for block_id, _, state, _ in _unpack_blocks(rows):
                for start in range(0, len(state["id"]), _ROWS_PER_BATCH):
                    chunk = {
                        x: state[x][start : start + _ROWS_PER_BATCH]
                        for x in ("id", *types)
                    }
                    yield block_id, pickle.dumps(pa.record_batch(chunk))

        def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pickle.loads(blob.as_py())
                for batch in batches
                for blob in batch["packed"]
            )

        packed = self._spark.createDataFrame(
            self._current().mapPartitions(to_batches), _PACKED
        )
        fields = [
            f"{name} {sql_type}" for name, sql_type in {"id": "long", **types}.items()
        ]
        return packed.mapInArrow(unpack, ", ".join(fields))

    def close(self) -> None:
        """Unpersist the runner's cached RDDs and clean up its shuffle files."""
        current = self._current()
        self._replace_state()
        self._blocks.unpersist()
        current.cleanShuffleDependencies()

    def _current(self, *extra_rdds: RDD) -> RDD:
        """Union the blocks, state and ``extra_rdds``; co-partitioning avoids a shuffle."""
        return reduce(RDD.union, [*self._states, *extra_rdds], self._blocks)

    def _replace_state(self, *states: RDD) -> None:
        for old_state in self._states:
            old_state.unpersist()
        self._states = list(states)

    def _save(self) -> None:
        (state,) = self._states
        packed = self._spark.createDataFrame(state.mapValues(compress), _PACKED)
        checkpoint = self._progress.save(packed)[0].rdd
        self._replace_state(
            _partition_by_block(checkpoint, self._n_blocks).mapValues(decompress)
        )
        state.cleanShuffleDependencies()
        self._n_unsaved = 0


@contextmanager
def loop_over(
    graph: Graph,
    columns: DataFrame,
    state_bytes: int = NARROW_ROW_BYTES,
    build: Callable[[Ranges, State, State, State], Any] = Block.of,
) -> Iterator[BlockIterationRunner]:
    """Yield a runner for a weighted graph; ``columns`` must have one row per ``id`` and no nulls.

    ``build`` creates a block from its sorted vertices, its edges and its incoming routing entries.
    """
    spark = columns.sparkSession
    add_package_to_worker_path(spark)
    ranges = Ranges.of(graph, graph.n_tasks(state_bytes))
    edges = graph.edges.selectExpr("bigint(src)", "bigint(dst)", "double(weight)")
    vertices = columns.withColumn("id", col("id").cast("long"))
    packed = vertices.mapInArrow(ranges.deal_vertices, _PACKED)
    packed = packed.union(edges.mapInArrow(ranges.deal_edges, _PACKED))
    parts = _partition_by_block(packed.rdd, ranges.n_blocks).mapValues(decompress)
    blocks = parts.mapPartitions(
        partial(_build_blocks, build, ranges), preservesPartitioning=True
    )
    runner = BlockIterationRunner(spark, _persist(blocks), ranges.n_blocks)
    try:
        yield runner
    finally:
        runner.close()


def compress(arrays: Any) -> bytes:
    """Pickle and compress, byte-shuffling 64-bit values to group their repetitive high bytes."""
    data = pickle.dumps(arrays)
    planes = (
        np.frombuffer(data + bytes(-len(data) % 8), np.uint8).reshape(-1, 8).T.tobytes()
    )
    return len(planes).to_bytes(8) + pa.compress(planes, "zstd", asbytes=True)


def decompress(data: bytes) -> Any:
    """Decompress and deserialize the output of :func:`compress`."""
    planes = pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd")
    return pickle.loads(np.frombuffer(planes, np.uint8).reshape(8, -1).T.tobytes())


def _partition_by_block(rows: RDD, n_blocks: int) -> RDD:
    return rows.partitionBy(n_blocks, int)


def _persist(rows: RDD) -> RDD:
    return rows.persist(StorageLevel.MEMORY_AND_DISK)


def _group_by_block_and_kind(rows: Iterable) -> dict[int, dict[str, list]]:
    """Group a partition's ``(block, (kind, part))`` rows by block and kind."""
    grouped = defaultdict(partial(defaultdict, list))
    for block_id, (kind, part) in rows:
        grouped[block_id][kind].append(part)
    return grouped


def _build_blocks(build: Callable, ranges: Ranges, rows: Iterable) -> Iterator:
    empty = np.zeros(0, np.int64)
    for block_id, parts in _group_by_block_and_kind(rows).items():
        columns = _concatenate(parts["vertices"])
        edges = _concatenate(
            [dict.fromkeys(("src", "dst", "weight"), empty), *parts["edges"]]
        )
        routes = _concatenate(
            [dict.fromkeys(("sender", "id"), empty), *parts["expected"]]
        )
        columns = _select(columns, np.argsort(columns["id"]))
        yield block_id, ("block", build(ranges, columns, edges, routes))


def _unpack_blocks(
    rows: Iterable,
) -> Iterator[tuple[int, Block, State, dict[int, State]]]:
    """Yield ``(block_id, block, state, messages_by_sender)`` for each block in a partition."""
    for block_id, parts in _group_by_block_and_kind(rows).items():
        updates = parts["state"][0][0] if parts["state"] else {}
        updates |= dict(parts["recalled"])
        for block in parts["block"]:
            yield block_id, block, block.columns | updates, dict(parts["messages"])


def _pack(kind: str, blocks: np.ndarray, arrays: State) -> pa.RecordBatch:
    order = np.argsort(blocks, kind="stable")
    block_ids, starts = np.unique(blocks[order], return_index=True)
    parts = [
        compress((kind, _select(arrays, indices)))
        for indices in np.split(order, starts)[1:]
    ]
    return pa.record_batch(
        {
            "block": pa.array(block_ids, pa.int32()),
            "packed": pa.array(parts, pa.binary()),
        }
    )


def _as_arrays(batches: Iterable[pa.RecordBatch]) -> Iterator[State]:
    for table in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_DEAL)):
        yield {name: table[name].to_numpy() for name in table.column_names}


def _select(arrays: State, indexer: np.ndarray) -> State:
    return {name: values[indexer] for name, values in arrays.items()}


def _concatenate(parts: list[State]) -> State:
    return {
        name: np.concatenate([part[name] for part in parts], axis=-1)
        for name in parts[0]
    }


def _merge_at(
    agg: MessageAggregator, row: np.ndarray, targets: np.ndarray, values: np.ndarray
) -> None:
    # NumPy's fast path requires the identical dtype object, which an unpickled array does not have.
    agg.merge.at(row, targets, values.view(row.dtype))
