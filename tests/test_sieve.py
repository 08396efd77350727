"""The Bloom filter must have no false negatives, even when saturated."""

import pytest
from railweave.sources.versioned import VersionedTable
from tests.comparison import assert_same_rows, to_tuples
from tests.sessions import measure_shuffle_bytes


def test_large_lookup_avoids_shuffling_unmatched_rows(spark, tmp_path, no_broadcasts):
    table = VersionedTable(
        spark, str(tmp_path), ["id"], "id BIGINT, note STRING", ["id"]
    )
    table.merge(spark.range(200_000).selectExpr("id", "md5(string(id)) AS note"), 0)
    table.merge(
        spark.range(900, 5_000).selectExpr("id", "'new' AS note"), 1, spark.range(10)
    )
    expected = to_tuples(table.read().filter("id < 1000"))

    def check_lookup():
        assert_same_rows(table.lookup(spark.range(1_000)), expected)

    assert measure_shuffle_bytes(spark, check_lookup) < 200_000
