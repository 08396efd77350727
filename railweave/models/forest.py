"""An MLlib random forest on graph features, fitted on one row per training station.

MLlib bins features by quantile, which would put all hubs in one bin with ordinary interchanges.
Features are therefore first discretized into log-scale levels. When MLlib's bootstrap counts would
use too much memory, :mod:`railweave.models.grouped_forest` fits the trees without storing them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import isqrt, log
from zlib import crc32

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, expr

from railweave.models.grouped_forest import fit_on_aggregates
from railweave.network import FEATURES
from railweave.operators.skew import salted_join
from railweave.session import estimate_partitions
from railweave.sources.filesystem import join_path, is_complete, mark_complete
from railweave.sources.workspace import store_and_count

# MLlib stores one integer per row and tree: the row's count in that tree's bootstrap sample.
_BYTES_PER_DRAW = 4
MAX_DRAW_BYTES = 256 * 2**20
# Broadcast predictions for up to this many level combinations to avoid shuffling the stations.
MAX_BROADCAST_PREDICTIONS = 200_000
# MLlib samples maxBins squared rows to find split thresholds, which must fit in a 32-bit integer.
_MAX_BINS = isqrt(2**31 - 1)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Every split considers all features."""

    n_trees: int = 400
    max_depth: int = 6
    n_levels: int = 128
    seed: int = 42
    features: Sequence[str] = FEATURES


class SavedForest:
    """Storage for a fitted forest under ``folder``, keyed by its settings."""

    def __init__(self, spark: SparkSession, folder: str, settings: ForestSettings):
        self._spark = spark
        self._location = join_path(
            folder, f"forest-{crc32(repr(settings).encode()):08x}"
        )

    def exists(self) -> bool:
        """Return whether a fully written model exists."""
        return is_complete(self._spark, self._location)

    def save(self, model: PipelineModel) -> None:
        """Save the model unless a fully written one already exists."""
        if not self.exists():
            model.write().overwrite().save(self._location)
            mark_complete(self._spark, self._location)

    def load(self) -> PipelineModel:
        """Load the saved model."""
        return PipelineModel.load(self._location)


def fit_forest(
    stations: DataFrame, label: str, settings: ForestSettings = ForestSettings()
) -> PipelineModel:
    """Fit a forest to ``label`` on non-negative features, clipping predictions to the label range.

    Every tree gets its own bootstrap sample, even with very few stations. Trees with an empty
    sample are excluded from the mean.
    """
    stats = stations.agg(
        count("*").alias("n_stations"),
        array(F.min(label), F.max(label)).cast("array<double>").alias(label),
        *[
            expr(f"array(min(nullif({x}, 0)), max({x})) AS {x}")
            for x in settings.features
        ],
    ).first()
    min_label, max_label = stats[label]
    if min_label is None:
        raise ValueError(
            "The forest needs at least two stations: one to train on and one to test"
        )

    levels = [f"{name}_level" for name in settings.features]
    bin_exprs = [
        _log_bin_sql(name, *stats[name], settings.n_levels)
        for name in settings.features
    ]
    discretizer = SQLTransformer(
        statement=f"SELECT *, {', '.join(bin_exprs)} FROM __THIS__"
    )
    assembler = VectorAssembler(inputCols=levels, outputCol="features")
    # Shift labels to start at 1, so that only trees with an empty bootstrap sample predict 0.
    # Single precision masks summation-order differences, which makes the forest reproducible.
    shifted_label = (col(label) - min_label + 1).cast("float").alias("label")
    train = discretizer.transform(stations).select(
        "station_key", *levels, shifted_label
    )
    n_bytes = stats.n_stations * settings.n_trees * _BYTES_PER_DRAW
    regressor = RandomForestRegressor(
        predictionCol="forest_mean",
        numTrees=settings.n_trees,
        maxDepth=settings.max_depth,
        maxBins=min(max(4 * settings.n_levels, isqrt(stats.n_stations) + 1), _MAX_BINS),
        featureSubsetStrategy="all",
        seed=settings.seed,
    )
    if n_bytes > MAX_DRAW_BYTES:
        forest = fit_on_aggregates(regressor, train, levels)
    else:
        shuffled = train.repartition(
            estimate_partitions(train.sparkSession, n_bytes), "station_key"
        )
        forest = regressor.fit(
            assembler.transform(shuffled.sortWithinPartitions("station_key"))
        )

    n_nonempty = settings.n_trees - forest.toDebugString.count("):\n    Predict: 0.0\n")
    mean_sql = (
        f"forest_mean * {settings.n_trees} / {max(n_nonempty, 1)} - 1 + {min_label!r}D"
    )
    clipped_sql = f"least(greatest({mean_sql}, {min_label!r}D), {max_label!r}D)"
    clipper = SQLTransformer(
        statement=f"SELECT *, {clipped_sql} AS prediction FROM __THIS__"
    )
    return PipelineModel([discretizer, assembler, forest, clipper])


def predict(model: PipelineModel, stations: DataFrame, output_col: str) -> DataFrame:
    """Add the model's prediction to the materialized ``stations`` as ``output_col``.

    Predictions match ``model.transform``, but each distinct level combination is scored only once.
    """
    discretizer, assembler, *_ = model.stages
    levels = assembler.getInputCols()
    binned = discretizer.transform(stations)
    scored = PipelineModel(model.stages[1:]).transform(
        binned.select(*levels).distinct()
    )
    scored, n_rows = store_and_count(
        scored.select(*levels, col("prediction").alias(output_col))
    )
    if n_rows <= MAX_BROADCAST_PREDICTIONS:
        return binned.join(broadcast(scored), levels).select(
            *stations.columns, output_col
        )
    return salted_join(binned, scored, levels).select(*stations.columns, output_col)


def feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return the impurity-based feature importances, ranked in descending order."""
    _, assembler, forest, _ = model.stages
    features = [name.removesuffix("_level") for name in assembler.getInputCols()]
    importances = zip(features, forest.featureImportances.toArray().tolist())
    ranked = sorted(importances, key=lambda pair: (-pair[1], pair[0]))
    rows = [
        f"('{name}', {value!r}D, {rank}L)"
        for rank, (name, value) in enumerate(ranked, 1)
    ]
    return spark.sql(
        f"VALUES {', '.join(rows)} AS importances(feature, importance, place)"
    )


def _log_bin_sql(
    name: str, min_positive: float | None, max_value: float, n_levels: int
) -> str:
    """Build SQL that bins a feature's positive values on a log scale. Zero gets its own bin."""
    if min_positive is None:
        return f"0 AS {name}_level"
    step = log(max(max_value / min_positive, 2)) / n_levels
    level = f"floor(ln({name} / {min_positive!r}D) / {step!r}D + 0.5)"
    return f"if({name} > 0, {level}, -1) AS {name}_level"
