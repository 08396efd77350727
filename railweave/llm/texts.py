"""Byte-level text utilities for tokenisation, chunking, and span extraction and removal."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    lit,
    struct,
    substring,
    transform,
)

from railweave.llm import arrays
from railweave.llm.tasks import Batches, Columns, map_batches

CHUNK_BYTES = 2**19
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def select_texts(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Select ``key`` and ``text``, dropping null keys and replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return docs.select(col(key).cast("long"), text).filter(isnotnull(key))


def join_annotations(
    docs: DataFrame, annotations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to ``annotations``, which must have at most one small row per ``doc_id``.

    Annotations grow with the corpus, so they are never broadcast. They are the build side of a
    shuffle hash join, which avoids sorting the texts.
    """
    annotations = annotations.withColumn("doc_id", col("doc_id").cast("long")).hint(
        "shuffle_hash"
    )
    return docs.join(annotations, docs["doc_id"] == annotations["doc_id"], how).drop(
        annotations["doc_id"]
    )


@dataclass(frozen=True)
class Words:
    """Byte spans that match :data:`WORD_PATTERN`; ``offsets`` delimits the words of each text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """A record batch with the bytes of its ``text`` column exposed as a ragged array."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> "Texts":
        """Create a zero-copy view of the texts in a batch."""
        column = rows["text"].cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(rows, data, offsets - offsets[0])

    def words(self) -> Words:
        """Split all texts on ASCII whitespace."""
        is_word_byte = ~is_blank(self.data)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return Words(starts, ends, np.searchsorted(starts, self.offsets))

    def hash_words(self, words: Words) -> np.ndarray:
        """Return a 64-bit hash of each word, ignoring ASCII case."""
        lowercased = self.data | is_between(self.data, "A", "Z").view(
            np.uint8
        ) * np.uint8(32)
        return arrays.hash_spans(lowercased, words.starts, words.ends)


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | is_between(data, "\t", "\r")


def iter_chunks(batches: Batches, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Split batches at row boundaries into even chunks of up to roughly ``chunk_bytes`` of text."""
    for batch in batches:
        offsets = Texts.of(batch).offsets
        split_points = np.linspace(
            0, offsets[-1], ceil(offsets[-1] / chunk_bytes), endpoint=False
        )
        for start, end in pairwise(
            np.unique([0, *np.searchsorted(offsets, split_points), len(batch)])
        ):
            yield Texts.of(batch[start:end])


def map_texts(
    rows: DataFrame,
    work: Callable[[Texts], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``work`` to all rows, one chunk of texts at a time."""
    return map_batches(
        rows, lambda batches: map(work, iter_chunks(batches, chunk_bytes)), schema
    )


def extract_spans(texts: DataFrame, spans: DataFrame, key: str = "doc_id") -> DataFrame:
    """Replace ``key``, ``start`` and ``end`` in ``spans`` with a ``text`` column of the span's bytes.

    Spans are grouped by key before the join, so a text is not shuffled once per span.
    """
    passthrough_columns = spans.drop(key, "start", "end").columns

    def extract_span(data: Column, span: Column) -> Column:
        span_bytes = substring(data, span["start"] + 1, span["end"] - span["start"])
        return struct(
            *[span[name].alias(name) for name in passthrough_columns],
            span_bytes.alias("text")
        )

    # Pass the text as a lambda argument to read it once per row; a column is read once per span.
    text_array = array(col("text").cast("binary"))
    extracted = transform(
        text_array,
        lambda data: transform("spans", lambda span: extract_span(data, span)),
    )
    return (
        texts.join(_collect_spans(spans, key), key)
        .dropDuplicates([key])
        .select(inline(extracted[0]))
    )


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the byte ``spans`` (``doc_id``, ``start``, ``end``) from texts. Spans may overlap.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (the merged spans, in order) and ``kept`` (the
    remaining bytes) for each row of ``texts``.
    """
    joined = join_annotations(
        texts, _collect_spans(spans["doc_id", "start", "end"], "doc_id"), "left"
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_texts(joined, _remove_chunk_spans, schema)


def _collect_spans(spans: DataFrame, key: str) -> DataFrame:
    return spans.groupBy(key).agg(
        collect_list(struct(*spans.drop(key).columns)).alias("spans")
    )


def _locate_spans(chunk: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk-relative start and end byte offsets of all spans in the ``spans`` column."""
    spans = chunk.rows["spans"].flatten()
    row_idx = arrays.row_numbers(
        chunk.rows["spans"].value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        np.minimum(
            chunk.offsets[row_idx] + spans.field(field_name).to_numpy(),
            chunk.offsets[row_idx + 1],
        )
        for field_name in ("start", "end")
    )
    return starts, ends


def _remove_chunk_spans(chunk: Texts) -> Columns:
    starts, ends = _locate_spans(chunk)
    starts, ends = np.sort(starts[starts < ends]), np.sort(ends[starts < ends])
    row_idx = np.searchsorted(chunk.offsets, starts, "right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (row_idx[1:] != row_idx[:-1])
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    row_idx = row_idx[is_boundary[:-1]]

    merged_spans = pa.StructArray.from_arrays(
        [starts - chunk.offsets[row_idx], ends - chunk.offsets[row_idx]],
        ["start", "end"],
    )
    span_offsets = np.searchsorted(starts, chunk.offsets)
    keep_mask = np.ones(len(chunk.data), bool)
    keep_mask[arrays.ranges(starts, ends - starts)] = False
    output_offsets = (
        chunk.offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
    )
    return [
        chunk.rows["doc_id"],
        np.diff(chunk.offsets),
        arrays.list_array(merged_spans, span_offsets),
        arrays.binary_array(chunk.data[keep_mask], output_offsets),
    ]
