"""Document quality classifier trained on pairwise preferences.

Uses a Bradley-Terry model: each document has a raw score (its strength) that is linear in its text
features, and the probability of preferring one document to another is the sigmoid of their score
difference. Documents labelled 1 are preferred to those labelled 0. Preferences define a ranking but
no decision threshold, so the threshold is set at a quantile of the raw scores of all documents.
"""

from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, exp, floor, lit, xxhash64

from railweave.llm.text_features import extract_features
from railweave.llm.texts import Texts, join_annotations, map_texts, select_texts
from railweave.sources.workspace import store

PASS_SCORE = 0.3
MAX_ROWS_PER_LABEL = 20_000
_PAIRS_PER_ROW = 4
_RIDGE = 1.0
_CALIBRATION_RIDGE = 1e-3
_MAX_NEWTON_STEPS = 50
# Raw scores are clipped and binned, which limits their histogram to 40,001 rows.
_STEPS_PER_UNIT = 100
_MAX_RAW_SCORE = 200


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model on centred features, calibrated to the log-odds of label 1.

    The default instance is untrained: it gives every text the same raw score and predicts label 1.
    """

    centre: np.ndarray | float = 0.0
    weights: np.ndarray | float = 0.0
    odds_slope: float = 0.0
    odds_intercept: float = np.inf

    def strengths(self, features: np.ndarray) -> np.ndarray:
        """Return the clipped raw score for each row of features."""
        raw_scores = ((features - self.centre) * self.weights).sum(axis=1)
        return raw_scores.clip(-_MAX_RAW_SCORE, _MAX_RAW_SCORE)

    def chance_of_poor(self, raw_scores: np.ndarray) -> np.ndarray:
        """Return the probability of label 0 for each raw score."""
        return _logistic(-(self.odds_slope * raw_scores + self.odds_intercept))


def fit_ranker(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_label: int = MAX_ROWS_PER_LABEL,
    seed: int = 42,
) -> Ranker:
    """Train a ranker on the ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    Samples at most ``max_rows_per_label`` documents per label by hash. Null labels are ignored and
    duplicate labels count once. Returns an untrained ranker unless both classes are present.
    """
    texts = select_texts(docs)
    matched_labels = (
        labels.select("doc_id", "quality").distinct().join(texts, "doc_id", "semi")
    )
    sample_key = xxhash64(lit(seed), "doc_id")
    negatives, positives = (
        matched_labels.filter(col("quality") == label)
        .orderBy(sample_key)
        .limit(max_rows_per_label)
        for label in (0, 1)
    )
    features_df = map_texts(
        texts.join(broadcast(store(negatives.union(positives))), "doc_id"),
        lambda chunk: [
            chunk.rows["doc_id"],
            chunk.rows["quality"],
            list(extract_features(chunk)),
        ],
        "doc_id long, quality int, features array<double>",
    )
    sample = features_df.dropDuplicates(["doc_id", "quality"]).toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    is_positive = sample["quality"].to_numpy() == 1
    if is_positive.all() or not is_positive.any():
        return Ranker()
    return _fit_pairwise(np.stack(sample["features"].to_numpy()), is_positive, seed)


def score_documents(
    docs: DataFrame,
    ranker: Ranker,
    rejection_rate: float | None = None,
    pass_score: float = PASS_SCORE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` label (1 if it passes).

    The score increases with the raw score and equals ``pass_score`` at the ``rejection_rate``
    quantile of all rows. The rate defaults to the ranker's expected fraction of low-quality
    documents. Rows tied at the quantile pass. Texts are scored in full, nulls are treated as empty,
    and duplicate rows get the same score. Other columns are ignored. Empty input returns no rows.
    """

    def score_chunk(chunk: Texts) -> list:
        return [chunk.rows["doc_id"], ranker.strengths(extract_features(chunk))]

    raw_scores = store(
        map_texts(select_texts(docs), score_chunk, "doc_id long, strength double")
    )
    score_bin = floor(col("strength") * _STEPS_PER_UNIT + 0.5).alias("step")
    histogram = raw_scores.groupBy(score_bin).count().toArrow().sort_by("step")
    bin_centres = histogram["step"].to_numpy() / _STEPS_PER_UNIT
    counts = histogram["count"].to_numpy()
    if rejection_rate is None:
        rejection_rate = (
            counts @ ranker.chance_of_poor(bin_centres) / max(counts.sum(), 1)
        )
    n_rejected_bins = np.searchsorted(
        counts.cumsum(), rejection_rate * counts.sum() + 0.5
    )
    threshold = (
        np.append(bin_centres, _MAX_RAW_SCORE + 1)[n_rejected_bins]
        - 0.5 / _STEPS_PER_UNIT
    )

    log_odds = col("strength") - float(threshold) + log(pass_score / (1 - pass_score))
    scored = raw_scores.select("doc_id", (1 / (1 + exp(-log_odds))).alias("score"))
    return scored.withColumn("predicted", (col("score") >= pass_score).cast("int"))


def drop_low_quality(
    docs: DataFrame, ranker: Ranker, rejection_rate: float | None = None
) -> DataFrame:
    """Filter ``docs`` to the rows that pass :func:`score_documents`, preserving all columns."""
    passing = score_documents(docs, ranker, rejection_rate).filter("predicted = 1")
    return join_annotations(docs, passing, "semi")


def _fit_pairwise(features: np.ndarray, is_positive: np.ndarray, seed: int) -> Ranker:
    """Fit and calibrate a ranker on random pairs, sampling the rows of each class evenly."""
    centre = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    rng = np.random.default_rng(seed)
    n_pairs = _PAIRS_PER_ROW * len(features)
    positive_idx, negative_idx = (
        rng.permutation(np.resize(np.flatnonzero(mask), n_pairs))
        for mask in (is_positive, ~is_positive)
    )
    differences = (features[positive_idx] - features[negative_idx]) / scale
    weights = _minimise_logistic_loss(differences, _RIDGE) / scale

    raw_scores = Ranker(centre, weights).strengths(features)
    signs = np.where(is_positive, 1.0, -1.0)
    calibration = _minimise_logistic_loss(
        np.column_stack([signs * raw_scores, signs]), _CALIBRATION_RIDGE
    )
    return Ranker(centre, weights, *calibration)


def _minimise_logistic_loss(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Fit ridge logistic regression with all-positive targets by Newton's method with backtracking."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(differences @ weights)).sum()
            + ridge * (weights @ weights) / 2
        )

    weights = np.zeros(differences.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        residuals = _logistic(-(differences @ weights))
        neg_gradient = differences.T @ residuals - ridge * weights
        hessian = (differences.T * (residuals * (1 - residuals))) @ differences
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), neg_gradient)
        if step @ neg_gradient < 1e-8:
            break
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
    return weights


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
