"""Tests for random forest holdout accuracy and the jobs that use the model."""

from collections import Counter
from math import ceil

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import RandomForestRegressor

from railweave.models.forest import ForestSettings, feature_importances, fit_forest
from railweave.models.splits import with_folds, with_split
from railweave.models.validation import evaluate_holdout
from railweave.network import FEATURES
from railweave.plans import ridership, traffic
from railweave.plans.directed_sql import STATION_METRICS
from railweave.plans.streams_sql import STREAM_STATION_DEGREES
from tests.brute_force import make_mixed_topology_routes
from tests.comparison import assert_matches_sql, assert_same_rows, to_tuples
from tests.tables import (
    START_TIME,
    make_stops_from_routes,
    add_dirty_rows,
    write_tables,
)

SMALL_FOREST = ForestSettings(n_trees=20)


def make_synthetic_stations(spark, n_stations):
    """Build stations labelled by heavy-tailed degree and PageRank; ``num_lines`` is constant."""
    return spark.range(n_stations).selectExpr(
        "string(id) AS station_key",
        "bigint(60 / (1 + id % 50)) AS degree",
        "id % 3 AS in_degree",
        "0L AS out_degree",
        "0.01D / (1 + pmod(hash(id), 40)) AS pagerank",
        "1L AS num_lines",
        "500 + 100 * degree + 200000 * pagerank AS riders",
    )


def r2(y_true, y_pred):
    return 1 - np.mean((y_true - y_pred) ** 2) / np.var(y_true)


def test_splits_are_exact_and_ignore_partitioning(spark):
    stations = make_synthetic_stations(spark, 103).select("station_key")
    split = with_split(stations)
    folds = with_folds(stations)
    assert dict(split.groupBy("split").count().collect()) == {"test": 26, "train": 77}
    assert sorted(n for _, n in folds.groupBy("fold").count().collect()) == [
        20,
        20,
        21,
        21,
        21,
    ]
    assert_same_rows(with_split(stations.repartition(7)), to_tuples(split))
    assert with_folds(stations.limit(1)).isEmpty()


def test_default_forest_learns_known_function(spark):
    stations = make_synthetic_stations(spark, 2_000)
    holdout = evaluate_holdout(stations, "riders", "guess")
    scores = holdout.scores.first()
    test_df = holdout.predictions.where("split = 'test'")
    assert holdout.model.stages[2].getNumTrees == 400
    assert scores.r2 > 0.97
    for metric in ("r2", "mae", "rmse"):
        evaluator = RegressionEvaluator(
            labelCol="riders", predictionCol="guess", metricName=metric
        )
        assert scores[metric] == pytest.approx(evaluator.evaluate(test_df))

    expected_df = holdout.model.transform(stations).select("station_key", "prediction")
    assert_same_rows(
        holdout.predictions.select("station_key", "guess"), to_tuples(expected_df)
    )
    features, importances, ranks = zip(
        *feature_importances(spark, holdout.model).collect()
    )
    assert features == ("degree", "pagerank", "in_degree", "num_lines", "out_degree")
    assert (sum(importances), importances[3:], ranks) == (
        pytest.approx(1),
        (0, 0),
        (1, 2, 3, 4, 5),
    )


def test_holdout_requires_at_least_two_stations(spark):
    holdout = evaluate_holdout(
        make_synthetic_stations(spark, 2), "riders", "guess", SMALL_FOREST
    )
    rows = {row.split: row for row in holdout.predictions.collect()}
    assert rows["test"].guess == rows["train"].guess == rows["train"].riders
    assert holdout.scores.first().r2 is None
    with pytest.raises(ValueError, match="at least two stations"):
        evaluate_holdout(
            make_synthetic_stations(spark, 1), "riders", "guess", SMALL_FOREST
        )


def test_training_data_has_one_row_per_station(spark, monkeypatch):
    original_fit = RandomForestRegressor.fit
    row_counts = []

    def counting_fit(regressor, df):
        row_counts.append(df.count())
        return original_fit(regressor, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", counting_fit)
    settings = ForestSettings(n_trees=3, features=["in_degree"])
    fit_forest(make_synthetic_stations(spark, 5_000), "riders", settings)
    assert row_counts == [5_000]


def test_trees_differ_on_small_data_and_empty_samples_are_ignored(spark):
    forest = fit_forest(
        make_synthetic_stations(spark, 12), "riders", SMALL_FOREST
    ).stages[2]
    assert len({tree.toDebugString.partition("\n")[2] for tree in forest.trees}) == 20

    stations = make_synthetic_stations(spark, 2)
    predictions = (
        fit_forest(stations, "riders").transform(stations).orderBy("riders").collect()
    )
    label_range = predictions[1].riders - predictions[0].riders
    # With two stations, 27% of the non-empty bootstrap samples omit a given station.
    errors = [(row.prediction - row.riders) / label_range for row in predictions]
    assert errors == pytest.approx([0.27, -0.27], abs=0.06)


def test_default_forests_are_accurate_on_sample_network(spark, larger_tables):
    pdf = traffic.forest_holdout(spark, larger_tables).toPandas()
    assert (pdf.predicted_traffic - pdf.base_traffic).abs().median() < 1200
    estimates = ridership.ridership_forest(spark, larger_tables).toPandas()
    assert estimates.mean_passengers.count() >= 500 and estimates.test_r2[0] > 0.5


def test_splits_are_independent_of_names_degrees_and_noise(spark, larger_tables):
    stations = traffic.traffic_proxy(spark, larger_tables)
    for job in (traffic.holdout_split, traffic.kfold_assignment):
        stations = stations.join(job(spark, larger_tables), "station_key")
    pdf = stations.toPandas().sort_values("station_key")
    for column in ("station_key", "degree_scaled", "noise"):
        for _, half in pdf.groupby(pdf[column].rank(method="first", pct=True) > 0.5):
            assert 0.19 <= (half.split == "test").mean() <= 0.31
            assert half.fold.value_counts(normalize=True).between(0.14, 0.26).all()


def test_forest_holdout(spark, odd_tables):
    pdf = traffic.forest_holdout(spark, odd_tables, SMALL_FOREST).toPandas()
    test_pdf = pdf[pdf.split == "test"]
    assert len(test_pdf) == ceil(len(pdf) / 4)
    assert pdf.r2.unique() == pytest.approx(
        [r2(test_pdf[traffic.TARGET], test_pdf.predicted_traffic)]
    )
    assert (pdf.predicted_traffic - pdf.base_traffic).abs().median() < 1200


def test_forest_cross_validation(spark, sample_tables):
    pdf = traffic.forest_cross_validation(spark, sample_tables, SMALL_FOREST).toPandas()
    scores = [
        r2(fold[traffic.TARGET], fold.predicted_traffic)
        for _, fold in pdf.groupby("fold")
    ]
    assert list(pdf.groupby("fold").fold_r2.first()) == pytest.approx(scores)
    assert (pdf.mean_r2[0], pdf.std_r2[0]) == pytest.approx(
        (np.mean(scores), np.std(scores))
    )
    assert len(scores) == 5 and pdf.mean_r2[0] > 0.965


def test_feature_importance(spark, odd_tables):
    pdf = traffic.feature_importance(spark, odd_tables, SMALL_FOREST).toPandas()
    assert sorted(pdf.feature) == sorted(FEATURES)
    assert pdf.importance.is_monotonic_decreasing
    assert pdf.importance.sum() == pytest.approx(1)


@pytest.mark.parametrize(
    "routes",
    [
        make_mixed_topology_routes(),
        [
            [f"{s} {town}" for s in route]
            for town in range(8)
            for route in make_mixed_topology_routes(town)
        ],
    ],
    ids=["one town", "eight towns"],
)
def test_ridership_forest_learns_that_interchanges_are_busy(spark, tmp_path, routes):
    n_lines = Counter(station for route in routes for station in set(route))
    reports = [
        (name, START_TIME.date(), 1_000 * count, START_TIME)
        for name, count in n_lines.items()
    ]
    hub = max(n_lines, key=n_lines.get)
    reports += [
        (hub, START_TIME.date(), -1, START_TIME),
        ("no such station", START_TIME.date(), 9, START_TIME),
    ]
    source = write_tables(
        tmp_path,
        stops=add_dirty_rows(make_stops_from_routes(routes)),
        passenger_counts=[
            (report_id, *report) for report_id, report in enumerate(reports)
        ],
    )
    assert (
        ridership.ridership_forest(spark, source, forest=SMALL_FOREST).first().test_r2
        > 0.9
    )


def test_station_analysis_job(spark, odd_tables, tmp_path):
    result = traffic.station_analysis_job(
        spark, odd_tables, str(tmp_path), SMALL_FOREST
    )
    features = result.select("station_key", "station_name", *FEATURES)
    assert_matches_sql(features, STATION_METRICS, odd_tables)
    pdf = result.toPandas()
    assert pdf.predicted_traffic.is_monotonic_decreasing
    assert r2(pdf[traffic.TARGET], pdf.predicted_traffic) > 0

    tables = [
        "feature_importance",
        "map_points",
        "map_segments",
        "model_scores",
        "ranking_report",
    ]
    outputs = {name: spark.read.parquet(str(tmp_path / name)) for name in tables}
    assert not any(table.isEmpty() for table in outputs.values())
    assert outputs["model_scores"].columns == ["r2", "mae", "rmse", "mean_r2", "std_r2"]


def test_saved_ridership_model_scores_updated_network(
    spark, odd_tables, tmp_path, monkeypatch
):
    base_pdf = ridership.ridership_forest(
        spark, odd_tables, str(tmp_path), SMALL_FOREST
    ).toPandas()
    labels = base_pdf.mean_passengers
    assert list(base_pdf.split == "unlabelled") == list(labels.isna())
    assert sum(base_pdf.split == "test") == ceil(labels.count() / 4)

    monkeypatch.setattr(
        ridership, "fit_forest", lambda *_: pytest.fail("the model was refitted")
    )
    scored_df = ridership.score_updated_network(
        spark, odd_tables, str(tmp_path), SMALL_FOREST
    )
    degrees = scored_df.drop("pagerank", "is_new", "predicted_passengers")
    assert_matches_sql(degrees, STREAM_STATION_DEGREES, odd_tables)
    scored_pdf = scored_df.toPandas()
    assert list(scored_pdf.is_new) == list(
        ~scored_pdf.station_key.isin(base_pdf.station_key)
    )
    assert scored_pdf.predicted_passengers.between(labels.min(), labels.max()).all()
