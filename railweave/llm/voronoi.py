"""Voronoi partitioning of sets by Jaccard distance, for similarity joins within a single task.

Jaccard distance (one minus the similarity) is a metric. Let ``d = 1 - threshold``. If two sets are
within ``d`` of each other but have different nearest pivots, the triangle inequality puts each at
most ``2 * d`` farther from the other's pivot than from its own. Replicating the sets in that window
to the lower-numbered region therefore guarantees that every matching pair shares a region.

Unrelated texts are roughly equidistant from every pivot and would fall in every window. Sets far
from all pivots go to a separate outlier region instead, whose window is only ``d`` wide.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from railweave.llm import arrays

_PIVOTS_PER_STEP = 4
_ROUNDING_TOLERANCE = 1e-9


class JaccardSpace:
    """Non-empty sets indexed by row. Two match if their similarity is at least ``threshold``."""

    def __init__(self, sets: pa.ListArray, threshold: Fraction):
        elements = sets.flatten().dictionary_encode()
        self._elements = elements.indices.to_numpy()
        self._is_marked = np.zeros(len(elements.dictionary), bool)
        self._sizes = sets.value_lengths().to_numpy().astype(np.int64)
        self._offsets = arrays.lengths_to_offsets(self._sizes)
        self._threshold = threshold
        self._reach = float(1 - threshold)

    def compare(
        self, pivots: np.ndarray, members: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pivot-by-member match mask (in exact arithmetic) and distance matrix."""
        sizes = self._sizes[members]
        elements = self._elements[arrays.ranges(self._offsets[members], sizes)]
        starts = arrays.lengths_to_offsets(sizes)[:-1]
        overlap = np.zeros((len(pivots), len(members)), np.int64)
        for row, pivot in enumerate(pivots):
            pivot_elements = self._elements[
                self._offsets[pivot] : self._offsets[pivot + 1]
            ]
            self._is_marked[pivot_elements] = True
            overlap[row] = np.add.reduceat(
                self._is_marked.take(elements), starts, dtype=np.int64
            )
            self._is_marked[pivot_elements] = False
        union = self._sizes[pivots, None] + sizes - overlap
        is_match = (
            self._threshold.denominator * overlap >= self._threshold.numerator * union
        )
        return is_match, 1 - overlap / union

    def regions(self, pivot_distances: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return a region-by-member membership mask, windows included. Region 0 holds the outliers.

        Pivots close to an earlier centre are skipped, as the windows would cover both regions.
        """
        radius = 2 * self._reach
        centres: list[int] = []
        for pivot, row in enumerate(pivot_distances):
            if (row[centres] > radius).all():
                centres.append(pivot)
        distances = np.vstack([np.full(distances.shape[1], radius), distances[centres]])
        region = np.arange(len(distances))[:, None]
        window = (
            np.where(region == 0, self._reach, 2 * self._reach) + _ROUNDING_TOLERANCE
        )
        return (distances <= distances.min(axis=0) + window) & (
            region <= distances.argmin(axis=0)
        )

    def connect(self, labels: np.ndarray) -> np.ndarray:
        """Assign each connected component its minimum label, using recursive partitioning.

        Sets that share a label are already connected, so regions with a single label are skipped.
        """
        labels, pending = labels.copy(), [np.arange(len(labels))]
        while pending:
            members = pending.pop()
            unique, counts = np.unique(labels[members], return_counts=True)
            if len(unique) < 2:
                continue
            pivots = np.flatnonzero(labels[members] != unique[counts.argmax()])[
                :_PIVOTS_PER_STEP
            ]
            is_match, distances = self.compare(members[pivots], members)
            merge_labels(labels, members, is_match)
            pending += self._parts(members, pivots, distances)
        return labels

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the row indices and similarity of matching pairs. Pairs in a window may repeat."""
        pending = [np.arange(len(self._sizes))]
        while pending:
            members = pending.pop()
            pivots = np.arange(min(len(members), _PIVOTS_PER_STEP))
            is_match, distances = self.compare(members[pivots], members)
            pivot, member = np.nonzero(np.triu(is_match, 1))
            yield members[pivot], members[member], 1 - distances[pivot, member]
            pending += self._parts(members, pivots, distances)

    def _parts(
        self, members: np.ndarray, pivots: np.ndarray, distances: np.ndarray
    ) -> list[np.ndarray]:
        """Partition the members left to join once those at positions ``pivots`` are processed."""
        remaining = np.delete(members, pivots)
        regions = self.regions(
            distances[:, pivots], np.delete(distances, pivots, axis=1)
        )
        should_split = np.square(regions.sum(axis=1)).sum() < len(remaining) ** 2
        partitions = (
            [remaining[region] for region in regions] if should_split else [remaining]
        )
        return [partition for partition in partitions if len(partition) > 1]


def merge_labels(labels: np.ndarray, members: np.ndarray, is_match: np.ndarray) -> None:
    """Merge the components matched by each row of ``is_match`` in place, under their min label."""
    for row in is_match:
        matched_labels = labels[members[row]]
        labels[np.isin(labels, matched_labels)] = matched_labels.min()
