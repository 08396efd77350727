"""Traffic modelling jobs on a synthetic target, and the end-to-end station analysis pipeline."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc

from railweave.models import validation
from railweave.models.forest import ForestSettings, feature_importances, fit_forest
from railweave.models.proxy import with_traffic_proxy
from railweave.models.splits import with_folds, with_split
from railweave.network import FEATURES, DirectedNetwork
from railweave.operators.statistics import combine_summaries
from railweave.plans.directed import write_map_layers, write_ranking_report
from railweave.session import run_concurrently
from railweave.sources.csv_files import read_csv, write_csv
from railweave.sources.tables import read_stops, write_table
from railweave.sources.workspace import resolve_output_folder

logger = logging.getLogger(__name__)

TARGET = "passenger_traffic_proxy"
PREDICTION = "predicted_traffic"
_HOLDOUT_METRICS = ("r2", "mae", "rmse")


def traffic_proxy(spark: SparkSession, source: str) -> DataFrame:
    """Compute the synthetic traffic target from scaled degree, PageRank, lines and seeded noise."""
    scaled_cols = ("degree_scaled", "pagerank_scaled", "lines_scaled")
    return _build_labelled_features(spark, source).select(
        "station_key", *scaled_cols, "base_traffic", "noise", TARGET
    )


def holdout_split(
    spark: SparkSession, source: str, test_share: float = 0.25, seed: int = 42
) -> DataFrame:
    """Split stations deterministically into training and test sets of exact size."""
    stations = DirectedNetwork(read_stops(spark, source)).stations
    return with_split(stations.select("station_key"), test_share, seed)


def kfold_assignment(
    spark: SparkSession, source: str, n_folds: int = 5, seed: int = 42
) -> DataFrame:
    """Assign stations deterministically to balanced cross-validation folds."""
    stations = DirectedNetwork(read_stops(spark, source)).stations
    return with_folds(stations.select("station_key"), n_folds, seed)


def forest_holdout(
    spark: SparkSession, source: str, forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Train a random forest on 75% of stations, predict for all, and evaluate on the holdout."""
    holdout = validation.evaluate_holdout(
        _build_labelled_features(spark, source), TARGET, PREDICTION, forest
    )
    df = holdout.predictions.select(
        "station_key", "split", "base_traffic", TARGET, PREDICTION
    )
    return validation.with_summary_metrics(
        df, holdout.scores.select(*_HOLDOUT_METRICS).first()
    )


def forest_cross_validation(
    spark: SparkSession, source: str, forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Run five-fold cross-validation and report per-fold R2, its mean and standard deviation."""
    cv_result = validation.cross_validate(
        _build_labelled_features(spark, source), TARGET, PREDICTION, forest
    )
    scored = cv_result.predictions.join(broadcast(cv_result.fold_scores), "fold")
    df = scored.select(
        "station_key", "fold", "base_traffic", TARGET, PREDICTION, "fold_r2"
    )
    return validation.with_summary_metrics(df, cv_result.summary.first())


def feature_importance(
    spark: SparkSession, source: str, forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Train a random forest and return the importance of each graph feature."""
    train_df = with_split(
        _build_labelled_features(spark, source), seed=forest.seed
    ).filter("split = 'train'")
    return feature_importances(spark, fit_forest(train_df, TARGET, forest))


def station_analysis_job(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Run the full pipeline, from raw stops to traffic predictions for every station.

    Writes ``ranking_report``, ``map_points``, ``map_segments``, ``model_scores``,
    ``feature_importance`` and the CSV folder ``predictions``, sorted by descending predicted
    traffic. Returns the predictions.
    """
    network = DirectedNetwork(read_stops(spark, source))
    folder = resolve_output_folder(spark, out_dir)
    labelled = with_traffic_proxy(network.metrics).select(
        *network.metrics.columns, TARGET
    )
    cv_input = labelled.drop("station_name")
    holdout, cv_result, _, _ = run_concurrently(
        spark,
        lambda: validation.evaluate_holdout(labelled, TARGET, PREDICTION, forest),
        lambda: validation.cross_validate(cv_input, TARGET, PREDICTION, forest),
        lambda: write_ranking_report(network, folder),
        lambda: write_map_layers(network.graph, network.ranked, folder),
    )
    scores = combine_summaries(
        holdout.scores.select(*_HOLDOUT_METRICS), cv_result.summary
    )
    logger.info(
        "Model scores: %s", write_table(scores, folder, "model_scores").first().asDict()
    )
    write_table(feature_importances(spark, holdout.model), folder, "feature_importance")

    result = holdout.predictions[
        "station_key", "station_name", *FEATURES, TARGET, PREDICTION
    ]
    location = write_csv(
        result.orderBy(desc(PREDICTION), "station_key"), folder, "predictions"
    )
    return read_csv(spark, location, result.schema)


def _build_labelled_features(spark: SparkSession, source: str) -> DataFrame:
    return with_traffic_proxy(DirectedNetwork(read_stops(spark, source)).features)
