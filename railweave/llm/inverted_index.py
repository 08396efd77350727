"""Term frequency counting and an inverted index stored as one row per shard."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, make_valid_utf8

from railweave.llm import arrays
from railweave.llm.tasks import Columns
from railweave.llm.texts import Texts, iter_chunks, map_texts, select_texts
from railweave.sources.workspace import store, store_and_release

SHARD_BYTES = 16 * 2**20
_TERM_SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"
_CHUNK_BYTES = 2**21
_SHARD_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, terms array<string>, list_sizes array<int>,"
    " postings binary, frequencies binary"
)


@dataclass(frozen=True)
class InvertedIndex:
    """Materialized ``shards`` and the corpus-wide statistics that make their scores comparable.

    A shard's documents are sorted by ascending length. For each of its ``terms``, ``postings``
    holds a sorted posting list of ``list_sizes`` document indices, and ``frequencies`` holds the
    matching term frequencies, both as 32-bit integers.
    """

    shards: DataFrame
    doc_frequencies: DataFrame
    n_docs: int
    mean_length: float

    @classmethod
    def of(cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> "InvertedIndex":
        """Index each row's full text within its partition, shuffling only term counts."""
        shards = store(
            map_texts(
                _sanitize_utf8(select_texts(docs)),
                _index_shard,
                _SHARD_SCHEMA,
                shard_bytes,
            )
        )
        posting_counts = shards.selectExpr(
            "inline(arrays_zip(terms, list_sizes)) AS (term, size)"
        )
        doc_frequencies = store_and_release(
            posting_counts.groupBy("term").agg(F.sum("size").alias("n_docs"))
        )
        lengths = shards.select(explode("lengths").alias("length"))
        n_docs, n_terms = lengths.agg(count("*"), F.sum("length")).first()
        return cls(
            shards, doc_frequencies, n_docs, n_terms / n_docs if n_terms else 1.0
        )


def count_terms(texts: DataFrame) -> DataFrame:
    """Explode the ``text`` column into one row per distinct ``term``, with its ``frequency``.

    Terms are lowercased runs of Unicode letters, marks and digits.
    """

    def count_chunk_terms(chunk: Texts) -> Columns:
        rows, term_ids, terms, frequencies = _count_chunk(chunk)
        return [
            *chunk.rows.drop_columns("text").take(rows).columns,
            terms.take(term_ids),
            frequencies,
        ]

    passthrough_schema = texts.drop("text").schema.toNullable().toDDL()
    return map_texts(
        _sanitize_utf8(texts),
        count_chunk_terms,
        f"{passthrough_schema}, term string, frequency int",
    )


def _sanitize_utf8(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text", make_valid_utf8("text"))


def _count_chunk(texts: Texts) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Count (row, term) pairs and return row indices, term ids, the vocabulary and frequencies."""
    words = texts.words()
    encoded_words = arrays.span_array(
        texts.data, words.starts, words.ends
    ).dictionary_encode()
    # Apply the regex once per distinct word. A word may contain any number of terms.
    lowercased = pc.utf8_lower(encoded_words.dictionary.cast(pa.string()))
    split = pc.split_pattern_regex(lowercased, _TERM_SEPARATOR_PATTERN)
    is_term = pc.not_equal(split.flatten(), "")
    terms = split.flatten().filter(is_term).dictionary_encode()
    offsets = arrays.lengths_to_offsets(is_term.to_numpy(zero_copy_only=False))[
        split.offsets.to_numpy()
    ]

    word_ids = encoded_words.indices.to_numpy()
    n_terms = np.diff(offsets)[word_ids]
    term_ids = terms.indices.to_numpy()[arrays.ranges(offsets[word_ids], n_terms)]
    rows = arrays.row_numbers(arrays.row_sums(n_terms, words.offsets))
    pairs = np.sort(rows << 32 | term_ids)
    runs = arrays.run_offsets(pairs)
    term_ids, rows = pairs[runs[:-1]].view("<i4").reshape(-1, 2).T
    return rows, term_ids, terms.dictionary, np.diff(runs).astype("<i4")


def _index_shard(texts: Texts) -> Columns:
    rows = []
    term_ids = []
    terms = []
    frequencies = []
    n_rows = n_term_ids = 0
    for chunk in iter_chunks([texts.rows], _CHUNK_BYTES):
        chunk_rows, chunk_term_ids, chunk_terms, chunk_frequencies = _count_chunk(chunk)
        rows.append(chunk_rows + n_rows)
        term_ids.append(chunk_term_ids + n_term_ids)
        terms.append(chunk_terms)
        frequencies.append(chunk_frequencies)
        n_rows = n_rows + len(chunk.rows)
        n_term_ids = n_term_ids + len(chunk_terms)
    merged = pa.concat_arrays(terms).dictionary_encode()
    rows = np.concatenate(rows)
    frequencies = np.concatenate(frequencies)
    term_ids = merged.indices.to_numpy()[np.concatenate(term_ids)]

    # Documents of similar length have similar term scores, so sorting keeps block-max bounds tight.
    lengths = np.bincount(rows, frequencies, n_rows).astype(np.int64)
    length_order = np.argsort(lengths)
    postings = np.argsort(length_order).astype("<i4")[rows]
    posting_order = np.argsort(term_ids.astype(np.int64) << 32 | postings)
    return [
        [texts.rows["doc_id"].to_numpy()[length_order]],
        [lengths[length_order]],
        arrays.list_array(merged.dictionary, np.array([0, len(merged.dictionary)])),
        [np.bincount(term_ids, minlength=len(merged.dictionary)).astype(np.int32)],
        [postings[posting_order].tobytes()],
        [frequencies[posting_order].tobytes()],
    ]
