"""Language-independent surface features of text."""

from itertools import pairwise

import numpy as np

from railweave.llm import arrays
from railweave.llm.shingles import distinct_per_row, shingle_hashes
from railweave.llm.texts import Texts

# Byte classes. Non-ASCII bytes mostly encode letters, so they are counted as lowercase letters.
_CLASSES = {
    "small": b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)),
    "capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "punctuation": b".,;:?'\"()-",
    "symbol": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "blank": b" \t",
    "line_break": b"\n",
}
_IS_IN_CLASS = np.array(
    [np.isin(range(256), list(members)) for members in _CLASSES.values()]
)
_IS_LETTER = _IS_IN_CLASS[0] | _IS_IN_CLASS[1]
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20
_SHORT_TEXT_WORDS = (5, 20, 50)


def extract_features(texts: Texts) -> np.ndarray:
    """Return one feature vector per full text. All values are finite, even for empty texts."""
    words = texts.words()
    n_bytes = np.diff(texts.offsets)
    n_words = np.diff(words.offsets)
    lengths = words.ends - words.starts
    hashes = texts.hash_words(words)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return arrays.row_sums(values, words.offsets) / np.maximum(n_words, 1)

    def compute_duplicate_ratio(width: int) -> np.ndarray:
        shingles, offsets = shingle_hashes(hashes, words.offsets, width)
        n_duplicates = np.diff(offsets) - np.diff(
            distinct_per_row(shingles, offsets)[1]
        )
        return n_duplicates / np.maximum(np.diff(offsets), 1)

    repeats_previous_word = hashes == np.roll(hashes, 1)
    repeats_previous_word[words.offsets[:-1][n_words > 0]] = False
    byte_counts = [
        np.bincount(texts.data[start:end], minlength=256)
        for start, end in pairwise(texts.offsets)
    ]
    ratio_features = [
        *(_IS_IN_CLASS @ np.transpose(byte_counts) / np.maximum(n_bytes, 1)),
        average_over_words(lengths <= _SHORT_WORD_BYTES),
        average_over_words(lengths >= _LONG_WORD_BYTES),
        average_over_words(~_IS_LETTER[texts.data[words.starts]]),
        average_over_words(repeats_previous_word),
        compute_duplicate_ratio(1),
        compute_duplicate_ratio(3),
    ]
    length_features = [
        np.log1p(average_over_words(lengths)),
        np.log1p(n_words),
        *(np.exp(-n_words / scale) for scale in _SHORT_TEXT_WORDS),
    ]
    return np.column_stack(
        [*ratio_features, *np.sqrt(ratio_features), *length_features]
    )
