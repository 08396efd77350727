"""Detect passages copied verbatim into the paragraphs of other documents.

Each word n-gram has an anchor: the minimum hash of the half-length shingles it contains
(winnowing). Identical n-grams have the same anchor, and adjacent n-grams usually do too.
Consecutive n-grams with the same anchor form a segment, and segments are aggregated over the corpus.

If all segments with an anchor are identical, as they are inside a long copied passage, their n-grams
need no further comparison. The rest, found at passage boundaries, are compared n-gram by n-gram.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr

from railweave.llm import arrays
from railweave.llm.tasks import Columns
from railweave.llm.texts import Texts, join_annotations, map_texts
from railweave.sources.workspace import cleans_up, store, store_and_release

_SPAN_COLUMNS = ["doc_id", "start", "end"]
_SPAN_SCHEMA = "doc_id long, start int, end int, anchor long, digest long"


@cleans_up
def quoted_spans(texts: DataFrame, n_words: int) -> DataFrame:
    """Find the byte spans covering exactly the n-grams that also occur under a smaller ``doc_id``.

    Returns ``doc_id``, ``start`` and ``end``; spans may overlap. Each n-gram has ``n_words`` words.
    Matching ignores ASCII case and differences in the whitespace between words.
    """
    segments = store(map_texts(texts, partial(_split_segments, n_words), _SPAN_SCHEMA))
    candidates = _find_duplicate_candidates(segments, "anchor")
    unresolved = candidates.filter("varies").groupBy("doc_id")
    unresolved_texts = join_annotations(
        texts, unresolved.agg(collect_set("anchor").alias("anchors"))
    )
    ngrams = store_and_release(
        map_texts(unresolved_texts, partial(_list_ngrams, n_words), _SPAN_SCHEMA)
    )
    return (
        candidates.filter("NOT varies")
        .union(_find_duplicate_candidates(ngrams, "digest"))
        .select(*_SPAN_COLUMNS)
    )


def _find_duplicate_candidates(spans: DataFrame, key: str) -> DataFrame:
    """Return spans whose ``key`` occurs in multiple documents; ``varies`` flags differing digests.

    If all digests for a key match, the first document's spans are excluded and the rest are
    duplicates. Both sides of the join are materialised so that AQE can split skewed partitions.
    """
    key_stats = spans.groupBy(key).agg(
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
        expr("min(digest) <> max(digest) AS varies"),
    )
    shared_keys = store_and_release(key_stats.filter("first < last").drop("last"))
    candidates = spans.join(shared_keys, key).filter("varies OR doc_id > first")
    return store_and_release(candidates.select(*_SPAN_COLUMNS, "anchor", "varies"))


def _split_segments(n_words: int, texts: Texts) -> Columns:
    ngrams = _Ngrams(texts, n_words)
    boundaries = np.union1d(arrays.run_offsets(ngrams.anchors), ngrams.offsets)
    return ngrams.spans(
        boundaries[:-1], boundaries[1:] - 1, arrays.row_sums(ngrams.digests, boundaries)
    )


def _list_ngrams(n_words: int, texts: Texts) -> Columns:
    ngrams = _Ngrams(texts, n_words)
    selected_idx = np.flatnonzero(
        np.isin(ngrams.anchors, texts.rows["anchors"].flatten().to_numpy())
    )
    return ngrams.spans(selected_idx, selected_idx, ngrams.digests[selected_idx])


class _Ngrams:
    """The ``anchors`` and ``digests`` of all n-grams in a chunk; ``offsets`` delimits each text."""

    def __init__(self, texts: Texts, n_words: int):
        self._texts = texts
        self._words = texts.words()
        self._n_words = n_words
        ngram_counts = (np.diff(self._words.offsets) - n_words + 1).clip(0)
        self._first_words = arrays.ranges(self._words.offsets[:-1], ngram_counts)
        self.offsets = arrays.lengths_to_offsets(ngram_counts)

        shingle_width = (n_words + 1) // 2
        shingles = arrays.expand_windows(
            texts.hash_words(self._words), 1, shingle_width, arrays.hash_pair
        )
        anchors = arrays.expand_windows(
            shingles, 1, n_words - shingle_width + 1, np.minimum
        )
        digests = arrays.expand_windows(
            shingles, shingle_width, n_words, arrays.hash_pair
        )
        self.anchors = anchors[self._first_words].view(np.int64)
        self.digests = arrays.mix(digests[self._first_words])

    def spans(
        self, first_idx: np.ndarray, last_idx: np.ndarray, digests: np.ndarray
    ) -> Columns:
        """Return one span row for each inclusive range of n-grams within a single text."""
        row_idx = np.searchsorted(self.offsets, first_idx, "right") - 1
        text_starts = self._texts.offsets[row_idx]
        return [
            self._texts.rows["doc_id"].take(row_idx),
            self._words.starts[self._first_words[first_idx]] - text_starts,
            self._words.ends[self._first_words[last_idx] + self._n_words - 1]
            - text_starts,
            self.anchors[first_idx],
            digests.view(np.int64),
        ]
