"""Remove duplicate and near-duplicate passages using paragraph-level MinHash LSH.

Paragraphs with the same words share an id, a 64-bit content hash. Those that collide in a MinHash
band are candidates. Each is verified against its bucket's leader by exact Jaccard similarity, which
connects most of them without enumerating pairs. Buckets where a candidate fails verification fall
back to an exact similarity join, so no match between colliding paragraphs is missed.

A passage copied into the middle of a paragraph may not make that paragraph a near-duplicate. Such
passages are detected separately by :mod:`railweave.llm.quotations`.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import ceil, log

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, row_number, struct

from railweave.llm import arrays
from railweave.llm.metric_join import (
    RegionLimits,
    as_fraction,
    find_spanning_edges,
    label_connected_components,
)
from railweave.llm.quotations import quoted_spans
from railweave.llm.shingles import (
    SHINGLE_WORDS,
    SIMILARITY,
    shingle_hashes,
    shingle_sets,
)
from railweave.llm.tasks import Columns
from railweave.llm.texts import (
    Texts,
    extract_spans,
    map_texts,
    remove_spans,
    select_texts,
)
from railweave.operators.skew import join_endpoint_attributes, salted_join
from railweave.sources.workspace import cleans_up, store, store_and_release

MIN_PASSAGE_WORDS = 50
_PARAGRAPH_SCHEMA = "doc_id long, number int, start int, end int, n_words int, id long, bands array<long>"


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters: ``n_bands`` bands of ``n_rows`` MinHash values each."""

    n_bands: int
    n_rows: int

    @classmethod
    def tuned(
        cls, similarity: float, recall: float = 0.995, max_hashes: int = 48
    ) -> "Banding":
        """Return the most selective banding that achieves ``recall`` at exactly ``similarity``."""
        for n_rows in range(max_hashes, 0, -1):
            miss_prob = 1 - similarity**n_rows
            if miss_prob ** (max_hashes // n_rows) <= 1 - recall:
                return cls(
                    ceil(log(1 - recall) / log(miss_prob)) if miss_prob else 1, n_rows
                )
        raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}")

    def recall(self, similarity: float) -> float:
        """Return the probability that two paragraphs with the given similarity collide."""
        return 1 - (1 - similarity**self.n_rows) ** self.n_bands


def remove_repeated_passages(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    min_passage_words: int = MIN_PASSAGE_WORDS,
    banding: Banding | None = None,
    limits: RegionLimits = RegionLimits(),
    inside_paragraphs: bool = True,
) -> DataFrame:
    """Remove passages whose paragraphs are all duplicates or near-duplicates of earlier ones.

    A paragraph is a non-blank line. Two paragraphs match if their ASCII-lowercased shingles have a
    Jaccard similarity of at least ``similarity``. The first paragraph in each connected component,
    by ``doc_id`` and position, is kept. The rest are removed, with their trailing whitespace, where
    consecutive duplicates total at least ``min_passage_words`` words, so isolated headings and
    boilerplate phrases are preserved. With ``inside_paragraphs``, passages of that length that
    quote an earlier document verbatim are also removed.

    Returns ``doc_id``, ``n_bytes``, the ``removed`` byte ranges and the ``kept`` UTF-8 bytes for
    every row. Null and empty texts yield empty output, long texts are not truncated, and duplicate
    rows each get the result a single row would. Other columns are ignored, and empty input returns
    an empty result.
    """
    texts = select_texts(docs)
    banding = banding or Banding.tuned(similarity)
    duplicates = _find_duplicate_paragraphs(
        texts, shingle_words, as_fraction(similarity), banding, limits
    )
    duplicates = duplicates.repartition("doc_id").distinct()
    window = Window.partitionBy("doc_id").orderBy("number")
    runs = duplicates.withColumn("run", col("number") - row_number().over(window))
    passages = runs.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("n_words").alias("n_words"),
    )
    spans = passages.filter(col("n_words") >= min_passage_words).select(
        "doc_id", "start", "end"
    )
    if inside_paragraphs:
        spans = spans.union(quoted_spans(texts, min_passage_words))
    return remove_spans(texts, spans)


@cleans_up
def _find_duplicate_paragraphs(
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    banding: Banding,
    limits: RegionLimits,
) -> DataFrame:
    """Return all paragraphs except the first in each connected component."""
    signatures = store(
        map_texts(
            texts,
            partial(_compute_paragraph_signatures, width, banding),
            _PARAGRAPH_SCHEMA,
        )
    )
    paragraphs = signatures.drop("bands")
    candidates = _find_band_collisions(signatures)
    first_occurrences = paragraphs.groupBy("id").agg(
        F.min(struct("doc_id", "start", "end")).alias("first")
    )
    unique_paragraphs = store_and_release(first_occurrences)
    candidate_spans = unique_paragraphs.join(candidates, "id", "semi").select(
        "id", "first.*"
    )
    sets = store_and_release(shingle_sets(extract_spans(texts, candidate_spans), width))

    components = store(
        unique_paragraphs.join(
            label_connected_components(
                _verify_candidates(candidates, sets, threshold, limits)
            ),
            "id",
        )
    )
    canonical = components.groupBy("label").agg(F.min("first").alias("origin"))
    canonical = unique_paragraphs.join(
        salted_join(components["id", "label"], canonical, "label"), "id", "left"
    )
    canonical = canonical.selectExpr("id", "coalesce(origin, first) AS origin")
    with_canonical = salted_join(paragraphs, canonical, "id")
    duplicates = with_canonical.filter(
        "origin.doc_id <> doc_id OR origin.start <> start"
    )
    return store_and_release(
        duplicates.select("doc_id", "number", "start", "end", "n_words")
    )


def _find_band_collisions(signatures: DataFrame) -> DataFrame:
    """Return each colliding ``id`` and ``band`` with the bucket's smallest id as ``leader``."""
    entries = signatures.select("id", explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    collision_buckets = store_and_release(buckets.filter("leader <> last").drop("last"))
    return store_and_release(salted_join(entries, collision_buckets, "band").distinct())


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction, limits: RegionLimits
) -> DataFrame:
    """Return edges (``src``, ``dst``) with the same connectivity as each bucket's similar pairs."""
    non_leaders = candidates.filter("id <> leader")
    pairs = store(non_leaders.select("id", "leader").distinct())
    overlaps = join_endpoint_attributes(pairs, sets, "id", ["id", "leader"]).selectExpr(
        "id",
        "leader",
        "bigint(size(array_intersect(id_shingles, leader_shingles))) AS n_shared",
        "size(id_shingles) + size(leader_shingles) - n_shared AS n_united",
    )
    is_similar_expr = (
        f"{threshold.denominator} * n_shared >= {threshold.numerator} * n_united"
    )
    comparisons = store_and_release(
        overlaps.selectExpr("id", "leader", f"{is_similar_expr} AS is_similar")
    )

    labelled = non_leaders.join(comparisons, ["id", "leader"])
    labelled = store(
        labelled.selectExpr(
            "band AS region", "id", "if(is_similar, leader, id) AS label"
        )
    )
    buckets = labelled.groupBy("region").agg(
        expr("min(label) <> max(label) AS is_open")
    )
    unresolved = salted_join(
        labelled, buckets.filter("is_open"), "region", "semi"
    ).join(sets, "id")
    fallback_edges = find_spanning_edges(
        store_and_release(unresolved), threshold, limits
    )
    return fallback_edges.union(comparisons.filter("is_similar").select("id", "leader"))


def _compute_paragraph_signatures(
    width: int, banding: Banding, texts: Texts
) -> Columns:
    words = texts.words()
    line_starts = np.searchsorted(words.starts, np.flatnonzero(texts.data == ord("\n")))
    offsets = np.union1d(line_starts, words.offsets)
    first_word_idx = offsets[:-1]
    n_words = np.diff(offsets)
    n_paragraphs = np.diff(np.searchsorted(first_word_idx, words.offsets))
    doc_idx = arrays.row_numbers(n_paragraphs)
    starts = words.starts[first_word_idx]
    ends = np.minimum(
        np.append(starts, len(texts.data))[1:], texts.offsets[doc_idx + 1]
    )

    word_hashes = texts.hash_words(words)
    positional_hashes = arrays.mix(
        word_hashes + arrays.ranges(0, n_words).view(np.uint64)
    )
    bands = _hash_bands(*shingle_hashes(word_hashes, offsets, width), banding)
    return [
        texts.rows["doc_id"].take(doc_idx),
        arrays.ranges(0, n_paragraphs),
        starts - texts.offsets[doc_idx],
        ends - texts.offsets[doc_idx],
        n_words,
        arrays.row_sums(positional_hashes, offsets).view(np.int64),
        arrays.list_array(bands.ravel(), banding.n_bands * np.arange(len(offsets))),
    ]


def _hash_bands(
    shingles: np.ndarray, offsets: np.ndarray, banding: Banding
) -> np.ndarray:
    """Compute one hash per paragraph and band, using odd multipliers as MinHash permutations."""
    multipliers = arrays.mix(
        np.arange(1, banding.n_bands * banding.n_rows + 1, dtype=np.uint64)
    )
    bands = np.zeros((banding.n_bands, len(offsets) - 1), np.uint64)
    for hash_idx, multiplier in enumerate(multipliers | 1):
        band = hash_idx // banding.n_rows
        min_hashes = np.minimum.reduceat(shingles * multiplier, offsets[:-1])
        bands[band] = arrays.mix(bands[band] + min_hashes)
    return bands.T.view(np.int64)
