"""Tests for the NumPy hashing used by the spring layout."""

import numpy as np
import pytest

from railweave.functions.hashing import xxhash64


def test_numpy_xxhash64_matches_spark(spark):
    df = spark.range(-50, 50).selectExpr(
        "id", "xxhash64(id) AS x", "xxhash64(id, x) AS both"
    )
    ids, id_hashes, expected = np.array(df.collect()).T
    assert list(xxhash64(ids, id_hashes)) == list(expected)
