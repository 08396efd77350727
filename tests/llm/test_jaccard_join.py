"""Tests for the metric-space similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from railweave.llm import jaccard_join
from railweave.llm.metric_join import RegionLimits, find_spanning_edges
from railweave.llm.voronoi import JaccardSpace
from tests.brute_force import bfs_distances, build_adjacency
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.brute_force import find_components, make_shingles, find_similar_pairs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    as_texts,
    documents,
    replace_random_words,
    generate_prose,
    table,
)

small_sets = st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=40)
thresholds = st.sampled_from([0.3, 0.5, 0.7, 0.85, 1.0])


def make_jaccard_space(sets, threshold):
    return JaccardSpace(
        pa.array([list(items) for items in sets]), Fraction(str(threshold))
    )


def expected_rows(rows, width, threshold):
    sets = {doc_id: make_shingles(text, width) for doc_id, text in rows}
    return [
        (key, len(sets[key]), component)
        for key, component in find_components(sets, threshold).items()
    ]


@given(small_sets, thresholds)
def test_every_similar_pair_shares_a_region(sets, threshold):
    space = make_jaccard_space(sets, threshold)
    indices = np.arange(len(sets))
    is_similar, distances = space.compare(indices, indices)
    regions = space.regions(distances[:5, :5], distances[:5])
    assert (regions.T @ regions)[is_similar].all()


@given(small_sets, thresholds)
def test_local_components_match_brute_force(sets, threshold):
    labels = make_jaccard_space(sets, threshold).connect(np.arange(len(sets)))
    assert dict(enumerate(labels)) == find_components(dict(enumerate(sets)), threshold)


@given(small_sets, thresholds)
def test_local_similar_pairs_match_brute_force(sets, threshold):
    batches = make_jaccard_space(sets, threshold).pairs()
    actual = {
        (left, right): score for batch in batches for left, right, score in zip(*batch)
    }
    expected = find_similar_pairs(dict(enumerate(sets)), threshold)
    assert actual == pytest.approx(
        {pair: float(score) for pair, score in expected.items()}
    )


@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(10, 70)), min_size=2), thresholds
)
def test_similar_documents_share_a_signature_after_pruning(spans, threshold):
    sets = [set(range(*span)) for span in spans]
    exact_threshold = Fraction(str(threshold))
    texts = as_texts([" ".join(map(str, items)) for items in sets])
    ids, _, classes, prunable_counts, signatures = jaccard_join._compute_signatures(
        1, exact_threshold, texts
    )
    retained = [set() for _ in sets]
    for doc_id, _, n_prunable, doc_signatures in zip(
        ids.to_pylist(), classes, prunable_counts, signatures.to_pylist()
    ):
        retained[doc_id].update(sorted(doc_signatures)[n_prunable:])
    for left, right in combinations(range(len(sets)), 2):
        if len(sets[left] & sets[right]) >= exact_threshold * len(
            sets[left] | sets[right]
        ):
            assert retained[left] & retained[right]


def test_components_handle_edge_cases_and_threshold_boundary(spark):
    numbered_words = [f"w{n}" for n in range(23)]
    long_text = generate_prose(1, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            " ".join(words)
            for words in (numbered_words, numbered_words[:20], numbered_words[4:])
        ],
        *[replace_random_words(generate_prose(n % 9), n % 5, n) for n in range(50)],
        *[f"{generate_prose(77, 60)} {generate_prose(100 + n, 30)}" for n in range(10)],
        long_text,
        replace_random_words(long_text, 300, 1).upper().replace("É", "é"),
        long_text[: len(long_text) // 2] + generate_prose(2, 30_000),
    ]
    rows = [*enumerate(texts, -3), (20, texts[23])]
    expected = expected_rows(rows, 4, 0.85)
    assert [component for _, _, component in expected[8:11]] == [5, 5, 7]
    assert_same_rows(
        jaccard_join.find_near_copies(documents(spark, rows), 4, 0.85), expected
    )


def test_partitioning_large_cluster_and_chain_preserves_components(spark):
    chain = generate_prose(5, 400).split()
    texts = [replace_random_words(generate_prose(3), n % 6, n) for n in range(150)]
    rows = list(
        enumerate(texts + [" ".join(chain[n : n + 90]) for n in range(0, 300, 6)])
    )
    actual = jaccard_join.find_near_copies(
        documents(spark, rows), limits=RegionLimits(24, 10**6, 4)
    )
    assert_same_rows(actual, expected_rows(rows, 5, 0.8))


def test_spanning_edges_from_single_region_are_sparse_and_preserve_components(spark):
    sets = {
        n: set(range(n % 3 * 100, n % 3 * 100 + 30)) | {1000 + n} for n in range(120)
    }
    sets |= {
        200 + n: set(range(500 + 3 * n + n // 9, 530 + 3 * n + n // 9))
        for n in range(40)
    }
    rows = [(0, key, key, list(shingles)) for key, shingles in sets.items()]
    columns = dict.fromkeys(["region", "id", "label"], pa.int64())
    members = table(spark, rows, **columns, shingles=pa.list_(pa.int64()))
    edges = to_tuples(find_spanning_edges(members, Fraction(4, 5), RegionLimits(32)))
    graph = build_adjacency([*edges, *[(key,) for key in sets]])
    assert {key: min(bfs_distances(graph, key)) for key in sets} == find_components(
        sets, 0.8
    )
    assert len(edges) < 2 * len(sets)


def test_classes_pairs_and_link_counts_match_brute_force(spark, small_thresholds):
    chain = generate_prose(5, 300).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *[replace_random_words(generate_prose(3), n % 4, n) for n in range(80)],
        *[" ".join(chain[n : n + 90]) for n in range(0, 200, 4)],
    ]
    rows = [*enumerate(texts, -3), (20, texts[23])]
    sets = {doc_id: make_shingles(text, 5) for doc_id, text in rows}
    edges = find_similar_pairs(sets, 0.8)
    degrees = Counter(doc_id for pair in edges for doc_id in pair)
    class_ids = {
        key: min(x for x in sets if x == key or edges.get((x, key)) == 1)
        for key in sets
    }

    docs = documents(spark, rows)
    limits = RegionLimits(24, 10**6, 4)
    classes, pairs = jaccard_join.join_similar(docs, limits=limits)
    class_pairs = {
        (class_ids[left], class_ids[right], float(score))
        for (left, right), score in edges.items()
    }
    assert_same_rows(
        pairs, [(src, dst, score) for src, dst, score in class_pairs if src < dst]
    )
    expected = [(key, len(sets[key]), class_ids[key], degrees[key]) for key in sets]
    assert_same_rows(jaccard_join.count_links(classes, pairs), expected)


def test_empty_input_returns_no_classes_or_pairs(spark):
    classes, pairs = jaccard_join.join_similar(documents(spark, []))
    assert pairs.isEmpty() and jaccard_join.count_links(classes, pairs).isEmpty()


@pytest.mark.parametrize("similarity", [0, 1.5])
def test_rejects_out_of_range_threshold(spark, similarity):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join.find_near_copies(documents(spark, []), similarity=similarity)
