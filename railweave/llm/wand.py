"""Block-max WAND over one shard of an inverted index (Ding and Suel, 2011), in NumPy.

WAND scores a document only if it is a pivot, meaning the upper bounds of the posting lists that may
contain it sum to at least the current k-th best score. Here short lists are always scanned first,
so their contribution to each document is exact. Long lists are bounded by the maximum of the
document's block; they are read only at pivots, skipping all other postings.

Block maxima are summed for a batch of queries in one matrix product. The pivot test is vectorized
across documents, and the pivots with the highest bounds are scored first to raise the threshold
early. Scores are integers, so sums are order-independent, rounding never invalidates a bound, and
identical documents get the same score in any shard.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa

from railweave.llm import arrays

IMPACT_SCALE = 2**26
WEIGHT_SCALE = 2**36
BLOCK_DOCS = 8
# A posting list is long if it contains at least 1 in this many of the shard's documents.
_LONG_LIST_SPACING = 8
_FIRST_PIVOTS = 32
# Up to this many pivots, scoring them all is faster than ranking them first.
_FEW_PIVOTS = 256
_CELLS_PER_PRODUCT = 2**16
_NUMBER_BITS = 32
# Upper bound on the relative error of a floating-point sum over all long lists.
_ROUNDING = 1e-9


@dataclass
class TopK:
    """The running top-k documents, ordered by descending score and then ascending id."""

    k: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    doc_ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @property
    def threshold(self) -> int:
        """The minimum score a document needs to be a top-k candidate."""
        return self.scores[-1] if len(self.scores) == self.k else 1

    def offer(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Merge scored documents into the top k."""
        candidates = np.flatnonzero(scores >= self.threshold)
        if len(candidates):
            scores = np.concatenate([self.scores, scores[candidates]])
            doc_ids = np.concatenate([self.doc_ids, doc_ids[candidates]])
            top_indices = np.lexsort([doc_ids, -scores])[: self.k]
            self.scores, self.doc_ids = scores[top_indices], doc_ids[top_indices]


class ShardSearcher:
    """A shard's posting lists with precomputed impacts, the query-independent part of BM25.

    The impact is ``tf / (tf + k1 * (1 - b + b * length / mean_length))``.
    """

    def __init__(self, shard: pa.RecordBatch, k1: float, b: float, mean_length: float):
        self.terms = shard["terms"].flatten()
        doc_ids, lengths, sizes = (
            shard[name].flatten().to_numpy()
            for name in ("doc_ids", "lengths", "list_sizes")
        )
        postings, frequencies = (
            np.frombuffer(shard[name][0].as_buffer(), "<i4")
            for name in ("postings", "frequencies")
        )
        length_norm = k1 * (1 - b + b * lengths / mean_length)
        saturation = frequencies / (frequencies + length_norm[postings])
        impacts = np.ceil(IMPACT_SCALE * saturation).astype(np.int64)

        # Renumber documents so that each block is one column of a matrix with BLOCK_DOCS rows.
        n_blocks = -(-len(lengths) // BLOCK_DOCS)
        local_ids = (
            np.arange(n_blocks * BLOCK_DOCS).reshape(BLOCK_DOCS, n_blocks).T.ravel()
        )
        self._doc_ids = np.zeros(len(local_ids), np.int64)
        self._doc_ids[local_ids[: len(doc_ids)]] = doc_ids
        postings = local_ids[postings]
        starts = arrays.lengths_to_offsets(sizes)
        # Pack each list into a byte string so it is copied in bulk rather than posting by posting.
        packed = impacts << _NUMBER_BITS | postings
        data = packed.tobytes()
        offsets = (starts * packed.itemsize).tolist()
        self._lists = np.fromiter(
            (data[lo:hi] for lo, hi in pairwise(offsets)), object, len(sizes)
        )
        self._sizes = sizes.astype(np.intp)

        # Store long lists densely by local document id for constant-time lookups at pivots.
        long = np.flatnonzero(
            sizes >= max(len(lengths) / _LONG_LIST_SPACING, BLOCK_DOCS)
        )
        self._long_number = np.full(len(sizes), -1)
        self._long_number[long] = np.arange(len(long))
        entries = arrays.ranges(starts[long], sizes[long])
        self._long = np.zeros((len(local_ids), len(long)), np.int64)
        self._long[postings[entries], arrays.row_numbers(sizes[long])] = impacts[
            entries
        ]
        block_max = self._long.reshape(BLOCK_DOCS, n_blocks, len(long)).max(axis=0)
        self._block_max = block_max.T * (1 + _ROUNDING)

    def search(self, terms: np.ndarray, weights: np.ndarray, top_k: TopK) -> int:
        """Run one query, updating ``top_k``, and return the number of documents scored.

        ``terms`` are indices into :attr:`terms`, and ``weights`` sum to about ``WEIGHT_SCALE``.
        """
        return self.search_all(terms, weights, np.array([0, len(terms)]), [top_k])

    def search_all(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        top_ks: Sequence[TopK],
    ) -> int:
        """Like :meth:`search`, for ragged arrays with one query per entry of ``top_ks``."""
        # NumPy's fast path for sums needs the identical dtype object, which unpickled weights lack.
        weights = weights.view(np.int64)
        n_scored = 0
        batch_size = 1 + _CELLS_PER_PRODUCT // sum(self._block_max.shape)
        for start in range(0, len(top_ks), batch_size):
            indptr = offsets[start : start + batch_size + 1]
            span = slice(indptr[0], indptr[-1])
            batch = top_ks[start : start + batch_size]
            n_scored += self._search_together(
                terms[span], weights[span], indptr - indptr[0], batch
            )
        return n_scored

    def _search_together(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        top_ks: Sequence[TopK],
    ) -> int:
        long_ids = self._long_number[terms]
        queries = arrays.row_numbers(np.diff(offsets))
        long = np.flatnonzero(long_ids >= 0)
        short = np.flatnonzero(long_ids < 0)
        long_weights = np.zeros((len(top_ks), len(self._block_max)), np.int64)
        flat_indices = queries[long] * len(self._block_max) + long_ids[long]
        np.add.at(long_weights.ravel(), flat_indices, weights[long])
        block_bounds = np.ceil(long_weights.astype(float) @ self._block_max).astype(
            np.int64
        )

        terms = terms[short]
        weights = weights[short]
        n_scored = 0
        lists = self._lists[terms].tolist()
        sizes = self._sizes[terms]
        for query, (lo, hi) in enumerate(
            pairwise(short.searchsorted(offsets).tolist())
        ):
            short_scores = self._read_through(
                lists[lo:hi], weights[lo:hi], sizes[lo:hi]
            )
            bounds = (
                short_scores.reshape(BLOCK_DOCS, -1) + block_bounds[query]
            ).ravel()
            n_scored += self._score_pivots(
                short_scores, bounds, long_weights[query], top_ks[query]
            )
        return n_scored

    def _score_pivots(
        self,
        short_scores: np.ndarray,
        bounds: np.ndarray,
        long_weights: np.ndarray,
        top_k: TopK,
    ) -> int:
        (pending,), n_scored = (bounds >= top_k.threshold).nonzero(), 0
        while len(pending):
            n_pivots = len(pending)
            if n_pivots > max(_FEW_PIVOTS, 4 * n_scored):
                n_pivots = max(_FIRST_PIVOTS, 4 * n_scored)
                pending = pending[np.argpartition(-bounds[pending], n_pivots)]
            pivots = pending[:n_pivots]
            pending = pending[n_pivots:]
            scores = short_scores[pivots] + self._long.take(pivots, axis=0).dot(
                long_weights
            )
            top_k.offer(scores, self._doc_ids[pivots])
            pending = pending[bounds[pending] >= top_k.threshold]
            n_scored = n_scored + n_pivots
        return n_scored

    def _read_through(
        self, lists: list, weights: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Scan posting ``lists`` of the given ``sizes``; return each document's partial score."""
        packed = np.frombuffer(b"".join(lists), np.int64)
        contributions = packed >> _NUMBER_BITS
        contributions *= weights.repeat(sizes)
        scores = np.zeros(len(self._doc_ids), np.int64)
        np.add.at(scores, packed & (2**_NUMBER_BITS - 1), contributions)
        return scores
