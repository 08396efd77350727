"""Ridership jobs: station and line aggregates, proxy evaluation, and model training and scoring."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, lit

from railweave.models import validation
from railweave.models.forest import ForestSettings, SavedForest, fit_forest, predict
from railweave.models.proxy import with_traffic_proxy
from railweave.models.scores import regression_scores
from railweave.models.splits import with_split
from railweave.network import FEATURES, DirectedNetwork
from railweave.operators import changes
from railweave.operators.ridership import (
    allocate_ridership_to_lines,
    aggregate_station_ridership,
)
from railweave.sources.filesystem import join_path
from railweave.sources.tables import fingerprint, read_stops, read_table, write_table
from railweave.sources.workspace import resolve_output_folder, store

LABEL = "mean_passengers"
PREDICTION = "predicted_passengers"


def station_ridership(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate gate reports into one label per station and flag stations not in the network."""
    stations = DirectedNetwork(read_stops(spark, source)).stations
    network_keys = stations.selectExpr("station_key", "true AS in_network")
    ridership = aggregate_station_ridership(
        read_table(spark, source, "passenger_counts")
    )
    return ridership.join(network_keys, "station_key", "left").fillna(
        False, ["in_network"]
    )


def line_ridership(spark: SparkSession, source: str) -> DataFrame:
    """Allocate each station's ridership to its lines and report counter coverage per line."""
    ridership = aggregate_station_ridership(
        read_table(spark, source, "passenger_counts")
    )
    return allocate_ridership_to_lines(
        ridership, DirectedNetwork(read_stops(spark, source)).calls
    )


def proxy_against_counts(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate the noise-free traffic proxy against observed passenger counts."""
    proxy = with_traffic_proxy(DirectedNetwork(read_stops(spark, source)).metrics)
    ridership = aggregate_station_ridership(
        read_table(spark, source, "passenger_counts")
    )
    return proxy.join(ridership, "station_key").agg(
        count("*").alias("n_stations"), *regression_scores(LABEL, "base_traffic")
    )


def ridership_forest(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train a random forest on passenger counts and predict ridership for every station.

    Saves the model under ``models`` and writes ``ridership_estimates``.
    """
    context = _TrainingContext(
        spark, source, resolve_output_folder(spark, out_dir), forest
    )
    holdout = validation.evaluate_holdout(context.stations(), LABEL, PREDICTION, forest)
    context.saved.save(holdout.model)
    df = holdout.predictions.select("station_key", LABEL, "split", PREDICTION)
    df = validation.with_summary_metrics(
        df, holdout.scores.selectExpr("r2 AS test_r2").first()
    )
    return write_table(df, context.folder, "ridership_estimates")


def score_updated_network(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Score the network with the saved ridership model after applying the change feed.

    Reuses the model that :func:`ridership_forest` saved in ``out_dir`` for the same input and
    settings, or trains one if none exists. Writes ``updated_estimates``.
    """
    context = _TrainingContext(
        spark, source, resolve_output_folder(spark, out_dir), forest
    )
    edits = changes.parse_updates(read_table(spark, source, "stop_updates"))
    model = context.saved_model()

    base = store(changes.base_register(context.network.raw_stops))
    features = DirectedNetwork(
        changes.overlay_updates(base, edits), changes.REGISTER_ORDER
    ).features
    existing_keys = context.network.stations.selectExpr(
        "station_key", "false AS is_new"
    )
    scored = predict(model, features, PREDICTION).join(
        existing_keys, "station_key", "left"
    )
    is_new = coalesce("is_new", lit(True)).alias("is_new")
    estimates = scored.select("station_key", *FEATURES, is_new, PREDICTION)
    return write_table(estimates, context.folder, "updated_estimates")


class _TrainingContext:
    """Training inputs for the ridership model and the storage location derived from them."""

    def __init__(
        self, spark: SparkSession, source: str, folder: str, settings: ForestSettings
    ):
        self.folder = folder
        self.settings = settings
        self.network = DirectedNetwork(read_stops(spark, source))
        self.reports = read_table(spark, source, "passenger_counts")
        model_dir = join_path(
            folder, "models", fingerprint(self.network.raw_stops, self.reports)
        )
        self.saved = SavedForest(spark, model_dir, settings)

    def stations(self, how: str = "left") -> DataFrame:
        """Join station features to ridership labels; pass ``inner`` to drop unlabelled stations."""
        labels = aggregate_station_ridership(self.reports).select("station_key", LABEL)
        return store(self.network.features.join(labels, "station_key", how))

    def saved_model(self) -> PipelineModel:
        """Load the saved model, training and saving it first if it does not exist."""
        if not self.saved.exists():
            labelled = with_split(self.stations("inner"), seed=self.settings.seed)
            self.saved.save(
                fit_forest(labelled.filter("split = 'train'"), LABEL, self.settings)
            )
        return self.saved.load()
