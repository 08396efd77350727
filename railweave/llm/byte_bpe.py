"""Byte-level BPE encoding with a cache that avoids tokenizing the same word repeatedly."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from railweave.llm import arrays
from railweave.llm.texts import Texts, is_between, is_blank

MEMORY_BYTES = 64 * 2**20
_WORDS_PER_CALL = 1024
_PUNCTUATION = b'!"#$%&()*,-./:;?'
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IN_WIDE_BLANKS = bytes([0x80, 0x81, 0x9A, 0xA0, 0xC2])


class Encoder:
    """Caching encoder that matches the tokenizer's output on whole texts, without special tokens.

    Texts are split only where the byte-level pre-tokenizer always splits, so a text's token ids
    are the concatenated ids of its fragments. Fragments are cached, up to :data:`MEMORY_BYTES`.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Encode special-token strings in the input as plain text to prevent token injection.
        self._tokenizer.encode_special_tokens = True
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_raw_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and not self._tokenizer.normalizer
        )
        if (
            not is_raw_byte_level
            or pre_tokenizer.add_prefix_space
            or not pre_tokenizer.use_regex
        ):
            raise ValueError(
                "The tokenizer must be a byte-level BPE that leaves text as it is"
            )
        self._forget()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        boundaries = _find_safe_boundaries(texts)
        fragments = arrays.binary_array(texts.data, boundaries).dictionary_encode()
        cache_indices = self._look_up(fragments.dictionary)
        occurrences = fragments.indices.to_numpy()
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts)[occurrences]
        ids = self._ids[arrays.ranges(starts[occurrences], lengths)]
        return (
            ids,
            arrays.lengths_to_offsets(lengths)[
                np.searchsorted(boundaries, texts.offsets)
            ],
        )

    def _forget(self) -> None:
        self._fragments = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, "<u4")
        self._offsets = np.zeros(1, np.int64)

    def _look_up(self, unique_fragments: pa.Array) -> np.ndarray:
        """Return each fragment's cache index, tokenizing and caching any misses."""
        if (
            self._fragments.nbytes + self._ids.nbytes + self._offsets.nbytes
            > MEMORY_BYTES
        ):
            self._forget()
        matches = (
            pc.index_in(self._fragments, unique_fragments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_fragments), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._fragments) + np.arange(len(misses))
        self._learn(unique_fragments.take(misses))
        return cache_indices

    def _learn(self, fragments: pa.Array) -> None:
        words = [
            fragment.decode(errors="replace") for fragment in fragments.to_pylist()
        ]
        ids = [self._ids]
        lengths = [np.diff(self._offsets)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, "<u4"))
            lengths.append(np.bincount(encoded.word_ids, minlength=len(batch)))
        self._fragments = pa.concat_arrays([self._fragments, fragments])
        self._ids = np.concatenate(ids)
        self._offsets = arrays.lengths_to_offsets(np.concatenate(lengths))


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return a per-process encoder, so that all tasks on a worker share its cache."""
    return Encoder(definition)


def _find_safe_boundaries(texts: Texts) -> np.ndarray:
    """Find text boundaries, starts of whitespace runs, and punctuation after a lowercase letter."""
    data = texts.data
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_blank(data[1:]) & (data[:-1] > ord(" "))
    is_boundary[2:-1] &= (data[1:-1] < 0x80) | ~_is_in(data[:-2], _IN_WIDE_BLANKS)
    is_boundary[1:-1] |= is_between(data[:-1], "a", "z") & _is_in(
        data[1:], _PUNCTUATION
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _is_in(data: np.ndarray, values: bytes) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    for value in values:
        mask |= data == value
    return mask
