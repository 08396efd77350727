"""Tests for the quality ranker on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from railweave.llm import quality
from railweave.llm.text_features import extract_features
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    as_texts,
    documents,
    junk,
    generate_prose,
    table,
)

ROWS = [
    (n, junk(n) if n % 5 == 0 else generate_prose(n, 60 + n % 90)) for n in range(300)
]


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32()).selectExpr(
        "*", "'x' AS text"
    )


@pytest.fixture(scope="module")
def ranker(spark):
    labels = [(n, int(n % 5 > 0)) for n in range(150)] + [
        (3, 1),
        (200, None),
        (None, 0),
        (999, 0),
    ]
    return quality.fit_ranker(documents(spark, ROWS), make_labels_df(spark, labels), 50)


def test_pairwise_loss_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(40_000, 3))
    first_wins = rng.random(40_000) < 1 / (1 + np.exp(-differences @ true_weights))
    winner_minus_loser = np.where(first_wins[:, None], differences, -differences)
    assert quality._minimise_logistic_loss(winner_minus_loser, 1.0) == pytest.approx(
        true_weights, abs=0.06
    )


def test_features_are_independent_of_batching():
    texts = [text or "" for text in [*EDGE_CASE_TEXTS, generate_prose(1), junk(2)]]
    unbatched = np.vstack([extract_features(as_texts([text])) for text in texts])
    assert (
        np.isfinite(unbatched).all()
        and (extract_features(as_texts(texts)) == unbatched).all()
    )


def test_drops_unseen_low_quality_text_and_keeps_prose(spark, ranker):
    text_with_junk_suffix = (
        f"{generate_prose(1, 2_000)} {'### '.join(generate_prose(2, 60_000).split())}"
    )
    docs = documents(spark, [*ROWS[150:], (1000, text_with_junk_suffix)])
    filtered = quality.drop_low_quality(docs, ranker)
    assert filtered.columns == docs.columns
    assert sorted(row.doc_id for row in filtered.collect()) == [
        n for n in range(150, 300) if n % 5
    ]


@pytest.mark.parametrize("share", [0, 0.5, 1])
def test_score_threshold_matches_requested_quantile(spark, ranker, share):
    rows = [*ROWS, *enumerate(EDGE_CASE_TEXTS, 300), ROWS[1]]
    scored = quality.score_documents(documents(spark, rows), ranker, share).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    n_rejected = sum(1 - row.predicted for row in scored)
    assert len(scored) == len(rows) and 0 <= share * len(rows) - n_rejected < 8
    scores = {row.doc_id: row.score for row in scored}
    assert scores[300] == scores[301] and len(set(scored)) == len(scores)


def test_keeps_all_documents_when_labels_have_one_class(spark):
    docs = documents(spark, ROWS[:20])
    untrained = quality.fit_ranker(docs, make_labels_df(spark, [(1, 1)]))
    assert quality.drop_low_quality(docs, untrained).count() == 20
