"""Ragged arrays and 64-bit hashes in NumPy, for the work inside tasks.

A ragged array is a flat array of values with ``offsets``: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``, as in Arrow.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of rows with the given lengths."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of many ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_numbers(lengths: np.ndarray) -> np.ndarray:
    """For each value of a ragged array, the row that it belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row of integers or booleans; 0 for an empty row."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the maximal runs of equal values."""
    is_edge = np.ones(len(values) + 1, bool)
    is_edge[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_edge)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def expand_windows(
    values: np.ndarray, width: int, wanted: int, combine: Callable
) -> np.ndarray:
    """From values of all runs of ``width`` positions to those of longer runs, by doubling."""
    while width < wanted:
        step = min(width, wanted - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two well-mixed hashes, minding their order."""
    return (left ^ (left >> 32)) * GOLDEN_RATIO_64 + right


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """At each position, the next eight bytes as one little-endian integer; zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all the bytes in each span."""
    eights = sliding_uint64(data)

    def hash_eight(at: np.ndarray, n_left: np.ndarray) -> np.ndarray:
        return mix(
            mix(eights[at] & LOW_BYTE_MASKS[np.minimum(n_left, 8)])
            + n_left.view(np.uint64)
        )

    hashes = hash_eight(starts, ends - starts)
    long = np.flatnonzero(ends - starts > 8)
    n_more = (ends[long] - starts[long] - 1) // 8
    at = np.repeat(starts[long], n_more) + 8 * ranges(1, n_more)
    hashes[long] += row_sums(
        hash_eight(at, np.repeat(ends[long], n_more) - at), lengths_to_offsets(n_more)
    )
    return hashes


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """A ragged array as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A ragged array as an Arrow column that holds each row's bytes."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def span_array(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """An Arrow column that holds the bytes of each span."""
    return binary_array(
        data[ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    )
