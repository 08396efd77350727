"""Tests for the random forest trained on aggregates, compared with MLlib trees."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor

from railweave.models import forest, grouped_forest
from railweave.models.forest import (
    ForestSettings,
    SavedForest,
    feature_importances,
    fit_forest,
)
from railweave.models.validation import evaluate_holdout
from tests.comparison import assert_same_rows, to_tuples
from tests.test_models import make_synthetic_stations


@pytest.fixture
def from_sums(monkeypatch):
    monkeypatch.setattr(forest, "MAX_DRAW_BYTES", 0)
    monkeypatch.setattr(
        RandomForestRegressor, "fit", lambda *_: pytest.fail("draws were kept")
    )


def test_tree_matches_mllib_on_same_bootstrap_sample(spark):
    train_df = spark.range(900).selectExpr(
        "string(id) AS station_key",
        "id % 7 AS a",
        "id % 5 AS b",
        "float(1 + a * a * (b + 1) + pmod(hash(id), 9)) AS label",
    )
    regressor = RandomForestRegressor(numTrees=2, maxDepth=3, seed=42)
    actual = grouped_forest.fit_on_aggregates(regressor, train_df, ["a", "b"]).trees[1]

    train_pdf = train_df.selectExpr(
        "*", "xxhash64(42L, 'bootstrap', station_key) AS ticket"
    ).toPandas()
    sample_counts = grouped_forest._bootstrap_counts(train_pdf.ticket.to_numpy(), 2)[
        :, 1
    ]
    assert (sample_counts.mean(), sample_counts.var()) == pytest.approx((1, 1), abs=0.2)
    sample_df = spark.createDataFrame(
        train_pdf.loc[train_pdf.index.repeat(sample_counts)]
    )
    sample_df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        sample_df
    )
    expected = DecisionTreeRegressor(maxDepth=3, predictionCol="expected").fit(
        sample_df
    )
    predictions = np.array(
        actual.transform(expected.transform(sample_df))[
            "prediction", "expected"
        ].collect()
    )
    assert predictions[:, 0] == pytest.approx(predictions[:, 1])
    importances = [tree.featureImportances.toArray() for tree in (actual, expected)]
    assert importances[0] == pytest.approx(importances[1])


def test_forest_learns_known_function_and_survives_save_and_load(
    spark, from_sums, tmp_path
):
    stations = make_synthetic_stations(spark, 2_000)
    holdout = evaluate_holdout(stations, "riders", "guess")
    assert holdout.model.stages[2].getNumTrees == 400
    assert holdout.scores.first().r2 > 0.97
    features, importances, _ = zip(*feature_importances(spark, holdout.model).collect())
    assert (features[:2], importances[3:]) == (("degree", "pagerank"), (0, 0))

    saved = SavedForest(spark, str(tmp_path), ForestSettings())
    saved.save(holdout.model)
    reloaded_df = saved.load().transform(stations).select("station_key", "prediction")
    assert_same_rows(
        holdout.predictions.select("station_key", "guess"), to_tuples(reloaded_df)
    )


def test_forest_ignores_partitioning_and_empty_bootstrap_samples(spark, from_sums):
    stations = make_synthetic_stations(spark, 2)
    predictions = (
        fit_forest(stations, "riders").transform(stations).orderBy("riders").collect()
    )
    repartitioned = (
        fit_forest(stations.repartition(3), "riders")
        .transform(stations)
        .orderBy("riders")
        .collect()
    )
    label_range = predictions[1].riders - predictions[0].riders
    errors = [(row.prediction - row.riders) / label_range for row in predictions]
    assert predictions == repartitioned and errors == pytest.approx(
        [0.27, -0.27], abs=0.06
    )
