"""NumPy suffix array construction and search for a single shard of bytes."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from railweave.llm import arrays

# Two ranks and a position are packed into one 63-bit sort key.
MAX_BYTES = 2**21 - 1
_SYMBOL_BITS = 9
_LANE_LENGTH = 32
_STRIDE = 256


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order (Larsson and Sadakane, 2007).

    Uses prefix doubling. Suffixes are first grouped by their leading bytes. Each pass splits the
    groups by the rank of the suffix ``depth`` bytes ahead, which doubles the depth. Suffixes in
    singleton groups are already in their final position and are skipped in later passes.
    """
    n_bytes = len(data)
    if n_bytes > MAX_BYTES:
        raise ValueError(f"A shard holds at most {MAX_BYTES} bytes")
    bits = n_bytes.bit_length()
    depth = (63 - bits) // _SYMBOL_BITS
    # Symbol 0 and rank 0 are end-of-data sentinels.
    symbols = np.concatenate([data.astype(np.int64) + 1, np.zeros(depth, np.int64)])
    keys = np.zeros(n_bytes, np.int64)
    for step in range(depth):
        keys <<= _SYMBOL_BITS
        keys |= symbols[step : step + n_bytes]

    order = np.empty(n_bytes, np.int64)
    ranks = np.zeros(n_bytes + 1, np.int32)
    positions = suffixes = np.arange(n_bytes)
    while len(positions):
        keys = np.sort(keys << bits | suffixes)
        suffixes = keys & (2**bits - 1)
        keys = keys >> bits
        group_offsets = arrays.run_offsets(keys)
        group_sizes = np.diff(group_offsets)
        new_ranks = np.repeat(positions[group_offsets[:-1]] + 1, group_sizes)
        order[positions], ranks[suffixes] = suffixes, new_ranks
        tied_idx = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        positions = positions[tied_idx]
        suffixes = suffixes[tied_idx]
        keys = new_ranks[tied_idx] << bits | ranks[suffixes + depth]
        depth *= 2
    return order


def build_lcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor in ``order``.

    In text order the LCP drops by at most one per position, so each comparison resumes where the
    previous one stopped (Kasai et al., 2001). The scan is vectorised over many lanes of the text.
    """
    n_bytes = len(data)
    uint64_windows = arrays.sliding_uint64(data)
    blocks = sliding_window_view(
        np.concatenate([data, np.zeros(_STRIDE, np.uint8)]), _STRIDE
    )
    predecessors = np.full(n_bytes, n_bytes)
    predecessors[order[1:]] = order[:-1]
    lcp_by_position = np.zeros(n_bytes, np.int64)
    lcp = np.zeros(n_bytes // _LANE_LENGTH + 1, np.int64)
    for step in range(_LANE_LENGTH):
        current = np.arange(step, n_bytes, _LANE_LENGTH)
        previous = predecessors[step::_LANE_LENGTH]
        max_lcp = n_bytes - np.maximum(current, previous)
        lcp = (lcp[: len(current)] - 1).clip(0, max_lcp)
        diff_bits = uint64_windows[current + lcp] ^ uint64_windows[previous + lcp]
        lcp += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        lanes = np.flatnonzero(diff_bits == 0)
        while len(lanes := lanes[lcp[lanes] < max_lcp[lanes]]):
            mismatches = (
                blocks[current[lanes] + lcp[lanes]]
                != blocks[previous[lanes] + lcp[lanes]]
            )
            has_mismatch = mismatches.any(axis=1)
            lcp[lanes] += np.where(has_mismatch, mismatches.argmax(axis=1), _STRIDE)
            lanes = lanes[~has_mismatch]
        lcp = lcp_by_position[step::_LANE_LENGTH] = np.minimum(lcp, max_lcp)
    return lcp_by_position[order]


def windows(data: np.ndarray, length: int) -> np.ndarray:
    """Return a view of all sliding windows of ``length`` bytes as comparable byte strings."""
    return np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))


def binary_search(
    strings: np.ndarray, order: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return each target's first index in the sorted ``strings[order]``, or -1 if not found."""
    low = np.zeros(len(targets), np.int64)
    size = len(order)
    while size > 1:
        half = size // 2
        low += half * (strings[order[low + half - 1]] < targets)
        size -= half
    return np.where(strings[order[low]] == targets, low, -1)
