"""Word shingles as 64-bit hashes."""

from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from railweave.llm import arrays
from railweave.llm.tasks import Columns
from railweave.llm.texts import Texts, map_texts

SHINGLE_WORDS = 5
SIMILARITY = 0.8


def shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Replace the ``text`` column with ``shingles``, an array of its distinct shingle hashes."""

    def shingle_chunk(chunk: Texts) -> Columns:
        shingles, offsets = compute_shingle_sets(chunk, width)
        shingles_column = arrays.list_array(shingles.view(np.int64), offsets)
        return [*chunk.rows.drop_columns("text").columns, shingles_column]

    passthrough_schema = texts.drop("text").schema.toNullable().toDDL()
    return map_texts(
        texts, shingle_chunk, f"{passthrough_schema}, shingles array<long>"
    )


def compute_shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a ragged array, ignoring ASCII case."""
    words = texts.words()
    return distinct_per_row(
        *shingle_hashes(texts.hash_words(words), words.offsets, width)
    )


def shingle_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each sliding window of ``width`` word hashes in a ragged array.

    A row with fewer than ``width`` words produces one shingle, and an empty row produces none.
    """
    n_words = np.diff(offsets)
    # Zero-pad each row so that shingles do not cross row boundaries.
    starts = arrays.lengths_to_offsets(n_words + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[arrays.ranges(starts[:-1], n_words)] = word_hashes
    window_hashes = np.zeros(starts[-1], np.uint64)
    for step in range(width):
        window_hashes *= arrays.GOLDEN_RATIO_64
        window_hashes += padded[step : step + len(window_hashes)]
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    return arrays.mix(
        window_hashes[arrays.ranges(starts[:-1], n_shingles)]
    ), arrays.lengths_to_offsets(n_shingles)


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row of a ragged array."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_idx = np.flatnonzero(is_first[:-1])
    return values[unique_idx], np.searchsorted(unique_idx, offsets)
