"""Tests for the holdout split when there are more stations than hash buckets."""

from math import ceil

import pytest

from railweave.functions.hashing import seeded_hash
from railweave.models.splits import with_split
from tests.sessions import measure_shuffle_bytes


@pytest.mark.parametrize("share", [0, 0.00001, 0.25, 1])
def test_lowest_hashes_are_held_out_without_global_sort(spark, share):
    stations = spark.range(20_001).selectExpr(
        "sha2(string(nullif(id, 0)), 256) AS station_key"
    )
    sorted_rows = stations.orderBy(seeded_hash("station_key", 42, "holdout")).collect()
    splits = {}
    assert (
        measure_shuffle_bytes(
            spark, lambda: splits.update(with_split(stations, share).collect())
        )
        < 4e5
    )
    n_held_out = ceil(20_001 * share)
    expected = ["test"] * n_held_out + ["train"] * (20_001 - n_held_out)
    assert [splits[key] for (key,) in sorted_rows] == expected
