"""Pack documents into training sequences balanced by token count and compute cost.

With attention restricted to each document, the cost of an ``n``-token piece has a linear term for
the dense layers and a quadratic term for attention. Pieces are assigned, longest first, to the
lowest-cost sequence with enough capacity (Graham's longest-processing-time rule), so that a
sequence of long pieces does not become a straggler in a training step.

Documents are hash-partitioned into pools of a few thousand sequences, each packed independently.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from math import ceil
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from railweave.llm import arrays
from railweave.llm.byte_bpe import Encoder, shared_encoder
from railweave.llm.tasks import Batches, Columns, group_batches, map_batches
from railweave.llm.texts import Texts, iter_chunks, select_texts
from railweave.session import get_shuffle_partitions

POOL_BYTES = 4 * 2**20
_ROW_BYTES = 16
_POOLS_PER_TASK = 16
_PIECE_SCHEMA = (
    "doc_id long, occurrence long, start long, length long, doc_tokens long, token_ids binary,"
    " sequence_id long, offset long, sequence_tokens long, sequence_cost double"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacity and cost model settings.

    A transformer layer of width ``d`` needs about ``24 n d^2 + 4 n^2 d`` FLOPs for ``n`` tokens,
    so ``quadratic_cost`` is ``1 / (6 d)`` of ``linear_cost``; the default assumes a width of 768.
    Pieces are never split to fill a gap of fewer than ``min_fragment`` tokens.
    """

    capacity: int = 1024
    separator_id: int = 0
    linear_cost: float = 1.0
    quadratic_cost: float = 1 / 4608
    min_fragment: int = 8

    def cost(self, n_tokens: int | np.ndarray) -> float | np.ndarray:
        """Estimate the cost of training on one piece."""
        return self.linear_cost * n_tokens + self.quadratic_cost * n_tokens * n_tokens


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    config: PackingConfig = PackingConfig(),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize each text, append the separator, and pack every token into exactly one piece.

    Returns one row per piece: ``length`` tokens from position ``start`` of document ``doc_id``
    (``doc_tokens`` long), encoded as little-endian 32-bit ``token_ids`` and placed at ``offset`` in
    ``sequence_id``. A sequence's pieces are contiguous and sum to ``sequence_tokens`` and
    ``sequence_cost``.

    A null or empty text yields only the separator, and a long text fills whole sequences first.
    Rows with a duplicate ``doc_id`` are all packed and distinguished by a zero-based
    ``occurrence``. Ties are broken by the lowest document and sequence id. Other columns are
    ignored, and empty input returns an empty result.

    ``tokenizer_path`` is a driver-local byte-level BPE file in the ``tokenizers`` library's format.
    """
    texts = select_texts(docs)
    n_bytes = texts.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 1
    n_pools = ceil(n_bytes / pool_bytes)
    n_partitions = max(
        min(n_pools, get_shuffle_partitions(docs.sparkSession)),
        n_pools // _POOLS_PER_TASK,
    )
    pool_expr = pmod(xxhash64("doc_id"), lit(n_pools)).cast("int")
    partitioned = texts.withColumn("pool", pool_expr).repartitionById(
        n_partitions, "pool"
    )
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        packer = None
        # A pool spans multiple chunks only when it is skewed by a heavily duplicated row.
        for chunk in iter_chunks(
            group_batches(batches, "pool", 2 * pool_bytes), 2 * pool_bytes
        ):
            pool_id = chunk.rows["pool"][0].as_py()
            if packer is None or packer.pool != pool_id:
                packer = _PoolPacker(
                    shared_encoder(tokenizer_bc.value), config, pool_id, n_pools
                )
            yield packer.pack(chunk)

    return map_batches(
        partitioned.sortWithinPartitions("pool", "doc_id", "text"),
        pack_partition,
        _PIECE_SCHEMA,
    )


def assign_pieces(doc_tokens: np.ndarray, config: PackingConfig) -> np.ndarray:
    """Split documents of the given lengths into pieces and assign them to zero-indexed sequences.

    Returns one row per piece: sequence, document, start and length. Starts with the fewest
    sequences that can hold all tokens. A piece that fits in none is split across the gaps.
    """
    n_pieces = -(-doc_tokens // config.capacity)
    doc_indices = arrays.row_numbers(n_pieces)
    starts = config.capacity * arrays.ranges(0, n_pieces)
    lengths = np.minimum(doc_tokens[doc_indices] - starts, config.capacity)
    sorted_pieces = np.column_stack([doc_indices, starts, lengths])[
        np.argsort(-lengths, kind="stable")
    ]
    n_sequences = ceil(doc_tokens.sum() / config.capacity)

    # Piece lengths never increase, so a sequence stays in `fill_heap` until the next piece fits.
    cost_heap = [(0.0, seq_idx, 0) for seq_idx in range(n_sequences)]
    fill_heap = []
    assigned, unassigned = [], []
    for doc_idx, start, length in sorted_pieces.tolist():
        while fill_heap and fill_heap[0][0] + length <= config.capacity:
            heappush(cost_heap, heappop(fill_heap)[::-1])
        if cost_heap:
            cost, seq_idx, fill = heappop(cost_heap)
            heappush(fill_heap, (fill + length, seq_idx, cost + config.cost(length)))
            assigned.append((seq_idx, doc_idx, start, length))
        else:
            unassigned.append((doc_idx, start, length))

    fill_heap = sorted([*fill_heap, *(entry[::-1] for entry in cost_heap)])
    for doc_idx, start, length in unassigned:
        while length:
            if config.capacity - fill_heap[0][0] < min(length, config.min_fragment):
                heappush(fill_heap, (0, len(fill_heap), 0.0))
            fill, seq_idx, cost = heappop(fill_heap)
            fragment_length = min(length, config.capacity - fill)
            heappush(
                fill_heap,
                (fill + fragment_length, seq_idx, cost + config.cost(fragment_length)),
            )
            assigned.append((seq_idx, doc_idx, start, fragment_length))
            start = start + fragment_length
            length = length - fragment_length
    return np.array(assigned, np.int64).reshape(-1, 4)


@dataclass
class _PoolPacker:
    """Packs one pool's rows, sorted by ``doc_id``. Sequence ids are interleaved across pools."""

    encoder: Encoder
    rules: PackingConfig
    pool: int
    n_pools: int
    n_sequences: int = 0
    last_doc_id: int | None = None
    last_occurrence: int = 0

    def pack(self, texts: Texts) -> Columns:
        token_ids, offsets = self.encoder.encode(texts)
        token_ids = np.insert(token_ids, offsets[1:], self.rules.separator_id)
        doc_ids = texts.rows["doc_id"].to_numpy()
        doc_tokens = np.diff(offsets) + 1
        pieces = assign_pieces(doc_tokens, self.rules)
        seq_idx, doc_idx, start, length = pieces[
            np.argsort(pieces[:, 0], kind="stable")
        ].T
        token_offsets = arrays.lengths_to_offsets(doc_tokens)[doc_idx] + start
        seq_lengths = np.bincount(seq_idx, length).astype(np.int64)
        sequence_ids = (self.n_sequences + seq_idx) * self.n_pools + self.pool
        self.n_sequences += len(seq_lengths)
        return [
            doc_ids[doc_idx],
            self._number_repeats(doc_ids)[doc_idx],
            start,
            length,
            doc_tokens[doc_idx],
            arrays.span_array(token_ids, token_offsets, token_offsets + length),
            sequence_ids,
            arrays.lengths_to_offsets(length)[:-1]
            - arrays.lengths_to_offsets(seq_lengths)[seq_idx],
            seq_lengths[seq_idx],
            np.bincount(seq_idx, self.rules.cost(length))[seq_idx],
        ]

    def _number_repeats(self, doc_ids: np.ndarray) -> np.ndarray:
        occurrences = arrays.ranges(0, np.diff(arrays.run_offsets(doc_ids)))
        occurrences[doc_ids == self.last_doc_id] += self.last_occurrence + 1
        self.last_doc_id, self.last_occurrence = doc_ids[-1], occurrences[-1]
        return occurrences
