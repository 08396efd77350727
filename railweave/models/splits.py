"""Random splits of exact size that depend only on the seed and on the set of stations."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, struct, when

from railweave.functions.hashing import seeded_hash
from railweave.operators.ordering import number_rows
from railweave.sources.workspace import store

# Dropping this many low bits maps a 60-bit hash to one of 4,096 buckets.
_BITS_WITHIN_BUCKET = 48


def with_split(
    stations: DataFrame, test_fraction: float = 0.25, seed: int = 42
) -> DataFrame:
    """Add ``split``: ``test`` for ``test_fraction`` of the stations (rounded up), else ``train``.

    The stations with the lowest hashes form the test set. The cutoff is found from per-bucket
    counts, so the input (one row per station) is materialized without a shuffle or global sort.
    """
    hashed = store(
        stations.withColumn("_ticket", seeded_hash("station_key", seed, "holdout"))
    )
    bucket = coalesce(shiftright("_ticket", _BITS_WITHIN_BUCKET), lit(-1))
    bucket_sizes = dict(hashed.groupBy(bucket).count().collect())
    n_remaining = ceil(sum(bucket_sizes.values()) * test_fraction)
    is_test = lit(n_remaining > 0)
    sort_cols = ["_ticket", "station_key"]
    for bucket_id, size in sorted(bucket_sizes.items()):
        if 0 < n_remaining <= size:
            selected = (
                hashed.filter(bucket == bucket_id)
                .orderBy(*sort_cols)
                .limit(n_remaining)
            )
            cutoff = selected.agg(F.max(struct(*sort_cols))).first()[0]
            bound = [
                lit(cutoff[x]).cast(hashed.schema[x].dataType).alias(x)
                for x in sort_cols
            ]
            is_test = struct(*sort_cols) <= struct(*bound)
        n_remaining -= size
    return hashed.withColumn("split", when(is_test, "test").otherwise("train")).drop(
        "_ticket"
    )


def with_folds(stations: DataFrame, n_folds: int = 5, seed: int = 42) -> DataFrame:
    """Add a zero-based ``fold``. Sizes differ by at most one; a single station yields no rows."""
    shuffled, n_stations = _shuffle(stations, seed, "folds")
    assigned = shuffled.withColumn("fold", col("_turn") % n_folds).drop("_turn")
    return assigned.filter(lit(n_stations >= 2))


def _shuffle(stations: DataFrame, seed: int, salt: str) -> tuple[DataFrame, int]:
    hashed = stations.withColumn("_ticket", seeded_hash("station_key", seed, salt))
    shuffled, n_stations = number_rows(hashed, ["_ticket", "station_key"], "_turn")
    return shuffled.drop("_ticket"), n_stations
