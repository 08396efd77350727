"""Token counts under a unigram language model (Kudo, 2018), without tokenizing word by word.

A word's token count is the length of its most probable (Viterbi) segmentation. The forward score of
a prefix does not depend on what follows it, so distinct words are inserted into a trie that caches
the scores: a shared prefix is scored once, and a word's count is stored at its terminal node.
"""

from array import array
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import inf, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from railweave.llm import arrays
from railweave.llm.tasks import Batches, Columns, map_batches
from railweave.llm.texts import iter_chunks, select_texts

WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
MAX_NODES = 20_000
_FALLBACK_PENALTY = 10.0
# Odd and larger than any code point, so edge keys are well distributed in a hash table.
_EDGES_PER_NODE = 1_114_117


@dataclass(frozen=True)
class UnigramModel:
    """Pieces and their log-probabilities. Out-of-vocabulary characters fall back to byte tokens."""

    pieces: Mapping[str, float]

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramModel":
        """Load a SentencePiece model, converting BPE ranks to log-probabilities with Zipf's law."""
        model = SentencePieceProcessor(model_file=str(path))
        is_special = model.is_control, model.is_unknown, model.is_byte, model.is_unused
        ids = [
            i
            for i in range(model.vocab_size())
            if not any(check(i) for check in is_special)
        ]
        scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
        if not all(score.is_integer() for score in scores.values()):
            return cls(scores)
        ranked = sorted(scores, key=scores.get, reverse=True)
        total = sum(1 / rank for rank in range(1, len(ranked) + 1))
        return cls({piece: -log(rank * total) for rank, piece in enumerate(ranked, 1)})

    @property
    def byte_score(self) -> float:
        """The log-probability of a byte token, which is below that of any piece."""
        return min(self.pieces.values(), default=0.0) - _FALLBACK_PENALTY


def count_tokens(
    docs: DataFrame, model: UnigramModel, max_nodes: int = MAX_NODES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``log_probability`` for each row.

    Text is pre-tokenized on ASCII whitespace and each word is prefixed with :data:`WORD_START`.
    Word length is unlimited. Ties between segmentations go to the one with the fewest tokens.
    Null, empty and blank texts have no tokens, and duplicate rows are preserved.
    Other columns are ignored, and empty input produces empty output.

    No shuffle is needed. Each task resets its trie at ``max_nodes``, which does not affect results.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def count_partition(batches: Batches) -> Iterator[Columns]:
        trie = ScoredTrie(broadcast_model.value, max_nodes)
        for batch in batches:
            n_words, words = _split_words(batch)
            # Sort so that words sharing a prefix are processed together, before the trie is reset.
            sort_order = pc.sort_indices(words.dictionary).to_numpy()
            distinct_words = words.dictionary.take(sort_order).to_numpy(
                zero_copy_only=False
            )
            results = (
                trie.insert(word.decode(errors="replace")) for word in distinct_words
            )
            word_stats = np.empty((len(distinct_words), 2))
            word_stats[sort_order] = np.fromiter(
                results, (float, 2), len(distinct_words)
            )
            doc_idx, word_idx = arrays.row_numbers(n_words), words.indices.to_numpy()
            totals = [
                np.bincount(doc_idx, stat[word_idx], len(n_words))
                for stat in word_stats.T
            ]
            yield [batch["doc_id"], n_words, *totals]

    schema = "doc_id long, n_words long, n_tokens long, log_probability double"
    return map_batches(select_texts(docs), count_partition, schema)


def _split_words(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return the word count of each text and a dictionary-encoded array of all words."""
    n_words, encoded = [], []
    for texts in iter_chunks([batch]):
        words = texts.words()
        n_words.append(np.diff(words.offsets))
        encoded.append(
            arrays.span_array(texts.data, words.starts, words.ends).dictionary_encode()
        )
    return (
        np.concatenate(n_words),
        pa.chunked_array(encoded).unify_dictionaries().combine_chunks(),
    )


class ScoredTrie:
    """A trie of pre-tokens whose nodes hold the best score and token count of their prefix."""

    def __init__(self, model: UnigramModel, max_nodes: int = MAX_NODES):
        # Index piece suffixes too, so the backward scan can stop once no longer piece can match.
        suffixes = {
            piece[i:]: -inf for piece in model.pieces for i in range(1, len(piece))
        }
        self._endings = {**suffixes, **model.pieces}
        self._byte_score = model.byte_score
        self._max_nodes = max_nodes
        self._clear()

    def __len__(self) -> int:
        """Return the number of cached prefixes."""
        return len(self._children)

    def insert(self, word: str) -> tuple[int, float]:
        """Insert a word, scoring only new prefixes; return its token count and log-probability."""
        if len(self._children) > self._max_nodes:
            self._clear()
        word = WORD_START + word
        node, path = 0, [0]
        for character in word:
            edge = node * _EDGES_PER_NODE + ord(character)
            node = self._children.get(edge)
            if node is None:
                node = self._children[edge] = self._add_node(word, path)
            path.append(node)
        return self._counts[node], self._scores[node]

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._scores, self._counts = array("d", [0.0]), array("q", [0])

    def _add_node(self, word: str, path: list[int]) -> int:
        """Add a node for the prefix that extends ``path``, scoring each candidate final piece."""
        scores = self._scores
        counts = self._counts
        end = len(path)
        best, count = -inf, 0
        if self._endings.get(word[end - 1], -inf) == -inf:
            n_bytes = len(word[end - 1].encode())
            best = scores[path[-1]] + n_bytes * self._byte_score
            count = counts[path[-1]] + n_bytes
        for start in range(end - 1, -1, -1):
            piece_score = self._endings.get(word[start:end])
            if piece_score is None:
                break
            prev_node = path[start]
            score = scores[prev_node] + piece_score
            if score > best or (score == best and counts[prev_node] + 1 < count):
                best, count = score, counts[prev_node] + 1
        scores.append(best)
        counts.append(count)
        return len(scores) - 1
