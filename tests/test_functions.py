"""Test column expressions on synthetic edge-case values."""

from datetime import date
from math import pi

import pytest
from pyspark.sql.functions import col, explode, lit

from railweave.functions import text
from railweave.functions.geo import BoundingBox, Grid, great_circle_km
from railweave.functions.hashing import normal_draw, stable_id, uniform_draw
from railweave.functions.parsing import significant, to_date, to_number
from tests.tables import INVALID_NUMBERS, EDGE_CASE_NAMES


@pytest.fixture
def apply(spark):
    def evaluate(function, values):
        df = spark.range(1).select(explode(lit(list(values))).alias("value"))
        return dict(df.select("value", function("value")).collect())

    return evaluate


def test_number_parsing(apply):
    valid = {
        "07": 7.0,
        " 3.2 ": 3.2,
        "+77.1": 77.1,
        "1.2e+01": 12.0,
        "-.5": -0.5,
        "5.": 5.0,
    }
    invalid = dict.fromkeys([*INVALID_NUMBERS, ".", "e5", "0x1p3", "-1e999", "\u0663"])
    assert apply(to_number, valid | invalid) == valid | invalid


def test_date_parsing(apply):
    invalid = [
        "29-02-2001",
        "1-2-1999",
        "2020-01-01",
        "01-01-0000",
        "01-13-2020",
        "01-01-2020 ",
        None,
    ]
    cases = {"29-02-2000": date(2000, 2, 29), **dict.fromkeys(invalid)}
    assert apply(to_date, cases) == cases


def test_station_label_normalization(apply):
    cases = {
        " Birch  [Change: a,b] Road[x]side ": "Birch Roadside",
        "Birch\u00a0\u2003\tRoad (terminus)": "Birch Road (terminus)",
        "Birch [unclosed": "Birch [unclosed",
        "Birch [two\nlines]": "Birch [two lines]",
        "Birch [a [b] c]": "Birch c]",
        "[only a note]": "",
    }
    assert apply(text.station_label, cases) == cases


def test_station_keys_use_unicode_lowercasing(apply):
    names = ["CAF\u00c9", "CAFE\u0301", "\u039f\u0394\u039f\u03a3", "\u0130ZMIR"]
    assert apply(text.station_key, names) == {name: name.lower() for name in names}


def test_station_keys_ignore_case_notes_and_whitespace(apply):
    names = [name for name in EDGE_CASE_NAMES if "[" not in name]
    original_keys = apply(text.station_key, names)
    variant_keys = apply(
        text.station_key, [f"  {name.upper()} [note]" for name in names]
    )
    assert list(variant_keys.values()) == list(original_keys.values())


def test_base_keys_and_announced_lines(apply):
    base_key_cases = {
        "elm (north) park (x": "elm park (x",
        "elm [change: a": "elm",
        "change: a": "",
    }
    assert apply(text.base_key, base_key_cases) == base_key_cases
    note_cases = {
        "E [ CHANGE:Red,, blue  Line] [change: red] [Exit: A]": ["red", "blue line"],
        "E": [],
    }
    assert apply(text.announced_lines, note_cases) == note_cases


def test_significant_digits_remove_floating_point_noise(apply):
    rounded = apply(
        lambda name: significant(col(name)), [0.1 + 0.2, 0.3, 0.300000000002]
    )
    assert list(rounded.values()) == [0.3, 0.3, 0.300000000002]


def test_stable_id_is_deterministic(apply):
    assert apply(stable_id, ["alder"]) == {"alder": 740995078714510852}


def test_draws_have_expected_moments_and_are_uncorrelated(spark):
    keys_df = spark.range(20_000).selectExpr("string(id) AS key")
    draws_df = keys_df.select(
        normal_draw("key", 42).alias("z"), uniform_draw("key", 42, "x").alias("u")
    )
    moments_df = draws_df.selectExpr(
        "avg(z)", "stddev(z)", "kurtosis(z) / 4", "avg(u)", "corr(z, u)"
    )
    assert moments_df.first() == pytest.approx((0, 1, 0, 0.5, 0), abs=0.03)


def test_great_circle_distance(spark):
    points_df = spark.sql(
        "VALUES (0D, 90D), (0D, 180D), (0D, 0D), (NULL, 0D) AS ends(lat, lon)"
    )
    distances = [
        km
        for km, in points_df.select(great_circle_km("0", "0", "lat", "lon")).collect()
    ]
    assert distances == pytest.approx([6371 * pi / 2, 6371 * pi, 0, None])


def test_grid_finds_all_pairs_within_radius_at_high_latitude(spark):
    grid = Grid.reaching(500, BoundingBox(69, 71, -1, 1))
    pairs_df = spark.range(50_000).selectExpr(
        "69.1 + 1.8 * rand(1) AS lat",
        "rand(2) - 0.5 AS lon",
        "lat + (rand(3) - 0.5) / 100 AS lat2",
        "lon + (rand(4) - 0.5) / 30 AS lon2",
    )
    nearby_df = pairs_df.filter(great_circle_km("lat", "lon", "lat2", "lon2") <= 0.5)
    candidates_df = nearby_df.withColumn("cell", grid.cells_in_reach())
    assert (
        candidates_df.filter(col("cell") == grid.cell("lat2", "lon2")).count()
        == nearby_df.count()
        > 0
    )
