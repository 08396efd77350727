"""Tests for top-k search against exhaustive BM25 scoring."""

import re
from collections import Counter
from math import log

import numpy as np
import pytest

from railweave.llm import wand
from railweave.llm.inverted_index import InvertedIndex
from railweave.llm.search import search
from railweave.llm.wand import WEIGHT_SCALE, ShardSearcher, TopK
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose

TEXTS = [
    *EDGE_CASE_TEXTS,
    *[generate_prose(n % 380, 5 + n % 380 % 70) for n in range(400)],
]
TEXTS += [f"{generate_prose(7, 30_000)} z"]
ROWS = [
    *enumerate(TEXTS),
    (30, TEXTS[30]),
    *[(1000 - n, "tied words") for n in range(12)],
]


def count_terms(text):
    return Counter(re.findall(r"[^\W_]+", (text or "").lower()))


def expected_top_hits(query, k):
    docs = [(doc_id, count_terms(text)) for doc_id, text in ROWS]
    doc_freqs = Counter(term for _, terms in docs for term in terms)
    mean_length = sum(terms.total() for _, terms in docs) / len(docs)
    hits, query_terms = [], count_terms(query)
    for doc_id, terms in docs:
        length_norm, score = 1.2 * (0.25 + 0.75 * terms.total() / mean_length), 0
        for term in sorted(query_terms.keys() & terms.keys()):
            idf = log(1 + (len(docs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            score += (
                query_terms[term]
                * idf
                * 2.2
                * terms[term]
                / (terms[term] + length_norm)
            )
        hits += [(-score, doc_id)] * (score > 0)
    return [
        (doc_id, pytest.approx(-score, rel=1e-5)) for score, doc_id in sorted(hits)[:k]
    ]


@pytest.mark.parametrize(
    ("shard_bytes", "block_bytes"), [(2**24, 2**24), (9_000, 2_500)]
)
def test_hits_match_exhaustive_scoring(spark, shard_bytes, block_bytes):
    query_texts = [
        *EDGE_CASE_TEXTS,
        *TEXTS[20:32],
        "TIED!",
        "z",
        "ka ka lo",
        "unheard",
        TEXTS[-1],
    ]
    queries = documents(spark, [*enumerate(query_texts), (3, query_texts[3])])
    queries = queries.withColumnRenamed("doc_id", "query_id")
    index = InvertedIndex.of(documents(spark, ROWS), shard_bytes)
    actual = search(index, queries, 7, block_bytes=block_bytes)
    assert sorted(map(tuple, actual.collect())) == [
        (query_id, rank, *hit)
        for query_id, query in enumerate(query_texts)
        for rank, hit in enumerate(expected_top_hits(query, 7), 1)
    ]


def test_block_max_pruning_skips_most_documents(spark):
    docs = documents(
        spark, [(n, generate_prose(n, 20 + n % 200)) for n in range(3_000)]
    ).coalesce(1)
    index = InvertedIndex.of(docs)
    shard = ShardSearcher(
        index.shards.toArrow().to_batches()[0], 1.2, 0.75, index.mean_length
    )
    terms = np.array(
        [shard.terms.to_pylist().index(term) for term in ("ka", "lo", "mika")]
    )
    weights = np.array([1, 1, 6]) * (WEIGHT_SCALE // 8)
    pruned, exhaustive = TopK(5), TopK(3_000)
    assert (
        shard.search(terms, weights, pruned)
        < shard.search(terms, weights, exhaustive) / 10
    )
    assert list(pruned.doc_ids) == list(exhaustive.doc_ids[:5])


def test_batch_search_matches_individual_queries(spark, monkeypatch):
    monkeypatch.setattr(wand, "_CELLS_PER_PRODUCT", 500)
    docs = documents(
        spark, [(n, generate_prose(n, 20 + n % 50)) for n in range(803)]
    ).coalesce(1)
    index = InvertedIndex.of(docs)
    shard = ShardSearcher(
        index.shards.toArrow().to_batches()[0], 1.2, 0.75, index.mean_length
    )
    rng = np.random.default_rng(0)
    offsets = np.cumsum([0, *range(30)])
    terms = rng.integers(len(shard.terms), size=offsets[-1])
    weights = rng.integers(1, WEIGHT_SCALE // 30, size=offsets[-1])
    batch_results = [TopK(5) for _ in range(30)]
    shard.search_all(terms, weights, offsets, batch_results)
    for actual, start, end in zip(batch_results, offsets, offsets[1:]):
        shard.search(terms[start:end], weights[start:end], exhaustive := TopK(803))
        assert list(actual.doc_ids) == list(exhaustive.doc_ids[:5])
        assert list(actual.scores) == list(exhaustive.scores[:5])
