"""Near-duplicate detection using an exact metric-space join of document shingle sets.

Pivots cannot prune documents that share no shingles with any pivot, which is nearly all of a
corpus. The join in :mod:`railweave.llm.metric_join` therefore starts from regions that never split
a similar pair, built using the pigeonhole principle (Arasu, Ganti and Kaushik, 2006).

Shingles are hashed into more buckets than the maximum number of differences between two similar
sets. Each bucket's contents form a signature, and each difference changes at most one signature.
If every document keeps its rarest signatures, one more than its maximum number of differences,
similar documents still share one (prefix filtering). Signatures of frequent phrases are pruned
first, so they generate no candidate pairs.
"""

from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode

from railweave.llm import arrays
from railweave.llm.metric_join import (
    RegionLimits,
    as_fraction,
    find_spanning_edges,
    label_connected_components,
    find_similar_pairs,
)
from railweave.llm.shingles import (
    SHINGLE_WORDS,
    SIMILARITY,
    compute_shingle_sets,
    shingle_sets,
)
from railweave.llm.tasks import Columns
from railweave.llm.texts import Texts, join_annotations, map_texts, select_texts
from railweave.operators.skew import join_endpoint_attributes, salted_join
from railweave.sources.workspace import cleans_up, store, store_and_release

# Upper bound of each size class. All sets in a size class use the same buckets.
_CLASS_LIMITS = np.unique([0, *(int(1.5**power) for power in range(56))])
_BUCKETS_PER_DIFFERENCE = 1.15
_EXTRA_BUCKETS = 12
_SIGNATURE_SCHEMA = (
    "doc_id long, n_shingles long, size_class int, n_spare int, signatures array<long>"
)


@cleans_up
def find_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    limits: RegionLimits = RegionLimits(),
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its component's smallest id.

    A document's shingle set holds the distinct ``shingle_words``-word n-grams of its full text,
    with ASCII letters lowercased; a shorter text is a single shingle. Two documents are connected
    if the Jaccard similarity of their sets is at least ``similarity``. Null, empty and blank texts
    match nothing. Duplicate rows appear once. Other columns are ignored, and empty input produces
    empty output.
    """
    texts = select_texts(docs)
    threshold = as_fraction(similarity)
    doc_regions = _assign_initial_regions(texts, shingle_words, threshold)
    sets = _build_region_shingle_sets(texts, doc_regions, shingle_words)
    labels = label_connected_components(find_spanning_edges(sets, threshold, limits))
    min_ids = labels.groupBy("label").agg(F.min("id").alias("smallest"))
    components = salted_join(labels, min_ids, "label").withColumnRenamed("id", "doc_id")
    return doc_regions.join(components, "doc_id", "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(smallest, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Keep the row of ``docs`` with the smallest id in each component, preserving all columns."""
    canonical_docs = find_near_copies(docs, shingle_words, similarity).filter(
        "doc_id = component_id"
    )
    return join_annotations(docs, canonical_docs, "semi").dropDuplicates(["doc_id"])


@cleans_up
def join_similar(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    limits: RegionLimits = RegionLimits(),
) -> tuple[DataFrame, DataFrame]:
    """Return all matches, as defined by :func:`find_near_copies`, as equivalence classes and pairs.

    The first table has each ``doc_id`` with its ``n_shingles`` and ``class_id``, the smallest id
    with the same shingle set; a text without words is a singleton class. The second has ``src``,
    ``dst`` and ``similarity`` for every pair of similar classes. Exact duplicates therefore add no
    pairs, but a group of distinct, similar texts produces quadratically many.
    """
    texts = select_texts(docs)
    threshold = as_fraction(similarity)
    doc_regions = _assign_initial_regions(texts, shingle_words, threshold)
    sets = _build_region_shingle_sets(texts, doc_regions, shingle_words)
    digest_expr = "array(xxhash64(0, shingles), xxhash64(1, shingles)) AS digest"
    digests = store(sets.selectExpr("id AS doc_id", digest_expr).distinct())
    class_ids = store(digests.groupBy("digest").agg(F.min("doc_id").alias("class_id")))
    classes = doc_regions.join(
        salted_join(digests, class_ids, "digest"), "doc_id", "left"
    ).selectExpr("doc_id", "n_shingles", "coalesce(class_id, doc_id) AS class_id")
    unique_sets = sets.join(
        class_ids.selectExpr("class_id AS id"), "id", "semi"
    ).dropDuplicates(["id"])
    return classes, find_similar_pairs(
        store_and_release(unique_sets), threshold, limits
    )


def count_links(classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``n_links``, each document's match count, to the ``classes`` of :func:`join_similar`."""
    sizes = store(classes.groupBy("class_id").agg(count("*").alias("size")))
    intra_class = sizes.selectExpr("class_id", "size - 1 AS n_links")
    inter_class = join_endpoint_attributes(pairs, sizes, "class_id").selectExpr(
        "stack(2, src, dst_size, dst, src_size) AS (class_id, n_links)"
    )
    totals = (
        intra_class.union(inter_class)
        .groupBy("class_id")
        .agg(F.sum("n_links").alias("n_links"))
    )
    return salted_join(classes, totals, "class_id").select(*classes.columns, "n_links")


def _build_region_shingle_sets(
    texts: DataFrame, doc_regions: DataFrame, width: int
) -> DataFrame:
    """Materialize the shingle sets of documents that have a region, as input to the metric join."""
    members = join_annotations(texts, doc_regions.dropna())
    members = members.selectExpr("region", "doc_id AS id", "doc_id AS label", "text")
    return store_and_release(shingle_sets(members, width))


@cleans_up
def _assign_initial_regions(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``region`` (null if it has no candidates)."""
    doc_signatures = store(
        map_texts(
            texts, partial(_compute_signatures, width, threshold), _SIGNATURE_SCHEMA
        )
    )
    group_cols = ["doc_id", "size_class", "n_spare"]
    exploded = doc_signatures.select(
        *group_cols, explode("signatures").alias("signature")
    )
    signature_stats = exploded.groupBy("signature").agg(
        count("*").alias("n_users"), F.min("doc_id").alias("first_user")
    )
    matches = salted_join(
        exploded, store_and_release(signature_stats.filter("n_users > 1")), "signature"
    )
    matches = matches.groupBy(*group_cols, "n_users", "first_user").count()
    frequency_window = Window.partitionBy(*group_cols).orderBy(
        desc("n_users"), desc("first_user")
    )
    ranked = matches.withColumn("n_passed", F.sum("count").over(frequency_window))
    candidates = ranked.filter("n_passed > n_spare AND doc_id <> first_user")
    candidates = store_and_release(
        candidates.selectExpr("doc_id src", "first_user dst").distinct()
    )
    sizes = doc_signatures.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles")
    )
    return sizes.join(
        label_connected_components(candidates).toDF("doc_id", "region"),
        "doc_id",
        "left",
    )


def _compute_signatures(width: int, threshold: Fraction, texts: Texts) -> Columns:
    """Compute each document's signatures for every size class that may contain a smaller match.

    Up to ``n_spare`` signatures can be pruned. Documents with too few share a per-class wildcard.
    """
    shingles, offsets = compute_shingle_sets(texts, width)
    sizes, (numerator, denominator) = np.diff(offsets), threshold.as_integer_ratio()
    min_class = np.searchsorted(_CLASS_LIMITS, -(-sizes * numerator // denominator))
    n_classes = np.searchsorted(_CLASS_LIMITS, sizes) - min_class + 1
    doc_idx = arrays.row_numbers(n_classes)
    size_class = arrays.ranges(min_class, n_classes)
    size = sizes[doc_idx]
    class_limit = _CLASS_LIMITS[size_class]

    def max_differences(smaller_size: np.ndarray) -> np.ndarray:
        return smaller_size * (denominator - numerator) // numerator

    target_buckets = np.minimum(
        _BUCKETS_PER_DIFFERENCE * max_differences(class_limit), 2 * class_limit
    )
    n_buckets = target_buckets.astype(np.int64) + _EXTRA_BUCKETS
    bucket_offsets = arrays.lengths_to_offsets(n_buckets + 1)
    shingles = shingles[arrays.ranges(offsets[doc_idx], size)]
    bucket_idx = ((shingles >> 32).view(np.int64) * np.repeat(n_buckets, size)) >> 32
    bucket_idx += np.repeat(bucket_offsets[:-1], size)
    bucket_hashes = np.zeros(bucket_offsets[-1], np.uint64)
    is_used = np.zeros(bucket_offsets[-1], bool)
    np.add.at(bucket_hashes, bucket_idx, shingles)
    is_used[bucket_idx] = True

    n_spare = (
        arrays.row_sums(is_used, bucket_offsets)
        - max_differences(np.minimum(size, class_limit))
        - 1
    )
    is_used[bucket_offsets[1:] - 1] = (n_spare < 0) & (size > 0)
    bucket_hashes += np.repeat(
        size_class.astype(np.uint64) * arrays.GOLDEN_RATIO_64, n_buckets + 1
    )
    used_idx = np.flatnonzero(is_used)
    signatures = arrays.list_array(
        bucket_hashes[used_idx].view(np.int64),
        np.searchsorted(used_idx, bucket_offsets),
    )
    return [
        texts.rows["doc_id"].take(doc_idx),
        size,
        size_class,
        n_spare.clip(0),
        signatures,
    ]
