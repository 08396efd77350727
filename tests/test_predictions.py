"""Tests for batch prediction over many stations."""

from pyspark.sql.functions import sha2

from railweave.models import forest
from railweave.sources.workspace import store
from tests.comparison import assert_same_rows, to_tuples
from tests.sessions import measure_shuffle_bytes
from tests.test_models import SMALL_FOREST, make_synthetic_stations


def test_predict_avoids_shuffling_stations(spark, no_broadcasts, monkeypatch):
    stations = make_synthetic_stations(spark, 5_000)
    stations = store(stations.withColumn("note", sha2("station_key", 512)))
    model = forest.fit_forest(stations, "riders", SMALL_FOREST)
    expected = to_tuples(
        model.transform(stations).select(*stations.columns, "prediction")
    )

    def check_predictions():
        assert_same_rows(forest.predict(model, stations, "guess"), expected)

    assert measure_shuffle_bytes(spark, check_predictions) < 10 * 5_000
    monkeypatch.setattr(forest, "MAX_BROADCAST_PREDICTIONS", 10)
    check_predictions()
