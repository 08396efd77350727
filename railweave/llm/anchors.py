"""Split texts into segments that can be sharded while keeping identical windows together.

A window is a fixed-length byte sequence. Its anchor is the minimum hash of the shorter k-grams
inside it (winnowing; Schleimer, Wilkerson and Aiken, 2003), so identical windows have the same
anchor regardless of position. A segment spans consecutive windows that share an anchor.
"""

import numpy as np
from xxhash import xxh3_64_intdigest

from railweave.llm import arrays
from railweave.llm.tasks import Columns
from railweave.llm.texts import Texts

SEGMENT_SCHEMA = "start int, end int, anchor long, digest long, recurs boolean"
_MAX_SEGMENT_WINDOWS = 4096
_BLOCK_WINDOWS = 2**15


def cut_pieces(window: int, anchor_length: int, texts: Texts) -> Columns:
    """Return the text ``id`` and the :data:`SEGMENT_SCHEMA` columns for each segment.

    Every window belongs to exactly one segment. A segment can contain duplicate windows only if
    its anchor ``recurs`` within it.
    """
    change_points, anchors, recurrences = _find_anchors(
        texts.data, window, anchor_length
    )
    first_windows = texts.offsets[:-1]
    window_ends = np.maximum(texts.offsets[1:] - window + 1, first_windows)
    boundaries = np.unique(np.concatenate([change_points, first_windows, window_ends]))
    row_idx = np.searchsorted(first_windows, boundaries[:-1], "right") - 1
    n_windows = np.diff(boundaries) * (boundaries[:-1] < window_ends[row_idx])

    n_segments = -(-n_windows // _MAX_SEGMENT_WINDOWS)
    run_idx = arrays.row_numbers(n_segments)
    starts = boundaries[run_idx] + _MAX_SEGMENT_WINDOWS * arrays.ranges(0, n_segments)
    stops = np.minimum(starts + _MAX_SEGMENT_WINDOWS, boundaries[run_idx + 1])
    ends = stops + window - 1
    row_idx = row_idx[run_idx]
    view = memoryview(texts.data)
    digests = [
        xxh3_64_intdigest(view[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return [
        texts.rows["id"].take(row_idx),
        starts - texts.offsets[row_idx],
        ends - texts.offsets[row_idx],
        anchors[np.searchsorted(change_points, starts, "right") - 1].view(np.int64),
        np.array(digests, np.uint64).view(np.int64),
        np.searchsorted(recurrences, stops)
        > np.searchsorted(recurrences, starts, "right"),
    ]


def _find_anchors(
    data: np.ndarray, window: int, anchor_length: int
) -> list[np.ndarray]:
    """Return the anchor change points, their anchors, and the windows where an anchor recurs."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    prefix_length = min(anchor_length, 8)
    max_offset = window - anchor_length
    last_anchor = None
    for start in range(0, len(data) - window + 1, _BLOCK_WINDOWS):
        block = data[start : start + _BLOCK_WINDOWS + window - 1]
        prefixes = (
            arrays.sliding_uint64(block)[: len(block) - prefix_length + 1]
            & arrays.LOW_BYTE_MASKS[prefix_length]
        )
        hashes = arrays.expand_windows(
            arrays.mix(prefixes), prefix_length, anchor_length, arrays.hash_pair
        )
        anchors = arrays.expand_windows(hashes, 1, max_offset + 1, np.minimum)
        is_new = np.append(last_anchor != anchors[0], anchors[1:] != anchors[:-1])
        change_points = np.flatnonzero(is_new)
        last_anchor = anchors[-1]
        recurrences = np.flatnonzero(~is_new & (hashes[max_offset:] == anchors))
        results.append(
            (start + change_points, anchors[change_points], start + recurrences)
        )
    return [np.concatenate(column) for column in zip(*results)]
