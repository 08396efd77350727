"""Holdout and cross-validated evaluation of the forest."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, isnotnull, isnull, lit

from railweave.models.forest import ForestSettings, fit_forest, predict
from railweave.models.scores import regression_scores
from railweave.models.splits import with_folds, with_split
from railweave.session import run_concurrently
from railweave.sources.workspace import store


@dataclass(frozen=True)
class Holdout:
    """A model fitted on the training set, predictions for all stations, and the test scores."""

    model: PipelineModel
    predictions: DataFrame
    scores: DataFrame


@dataclass(frozen=True)
class CrossValidation:
    """Out-of-fold predictions, each fold's ``fold_r2``, and their ``mean_r2`` and ``std_r2``."""

    predictions: DataFrame
    fold_scores: DataFrame
    summary: DataFrame


def evaluate_holdout(
    stations: DataFrame,
    label: str,
    prediction: str,
    settings: ForestSettings = ForestSettings(),
    test_fraction: float = 0.25,
) -> Holdout:
    """Fit on a random subset of the labelled stations and predict every station without refitting.

    ``split`` is ``train``, ``test``, or ``unlabelled`` where the label is null.
    """
    labelled = with_split(
        stations.filter(isnotnull(label)), test_fraction, settings.seed
    )
    unlabelled = stations.filter(isnull(label)).withColumn("split", lit("unlabelled"))
    model = fit_forest(labelled.filter("split = 'train'"), label, settings)
    predictions = store(predict(model, labelled.unionByName(unlabelled), prediction))
    scores = predictions.filter("split = 'test'").agg(
        *regression_scores(label, prediction)
    )
    return Holdout(model, predictions, scores)


def cross_validate(
    stations: DataFrame,
    label: str,
    prediction: str,
    settings: ForestSettings = ForestSettings(),
    n_folds: int = 5,
) -> CrossValidation:
    """Predict each fold with a forest fitted on the remaining folds. Folds run concurrently."""
    folds_df = with_folds(stations, n_folds, settings.seed)
    folds = [row.fold for row in folds_df.select("fold").distinct().collect()]

    def predict_fold(fold: int) -> DataFrame:
        model = fit_forest(folds_df.filter(col("fold") != fold), label, settings)
        return store(predict(model, folds_df.filter(col("fold") == fold), prediction))

    results = run_concurrently(
        stations.sparkSession, *[partial(predict_fold, fold) for fold in folds]
    )
    predictions = reduce(
        DataFrame.union, results or [folds_df.withColumn(prediction, lit(0.0))]
    )
    by_fold = predictions.groupBy("fold").agg(*regression_scores(label, prediction))
    fold_scores = store(by_fold.selectExpr("fold", "r2 AS fold_r2"))
    summary = fold_scores.selectExpr(
        "avg(fold_r2) AS mean_r2", "stddev_pop(fold_r2) AS std_r2"
    )
    return CrossValidation(predictions, fold_scores, summary)


def with_summary_metrics(df: DataFrame, metrics: Row) -> DataFrame:
    """Add each field of ``metrics`` as a constant double column."""
    return df.withColumns(
        {name: lit(value).cast("double") for name, value in metrics.asDict().items()}
    )
