"""Salted joins for skewed data, where one hub, line or component has a large share of the rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, desc, explode, expr, xxhash64

from railweave.session import get_shuffle_partitions

HOT_KEY_ROWS = 10_000
_SAMPLES_PER_HOT_KEY = 50
_SALT = "_salt"


@dataclass(frozen=True)
class Salting:
    """The number of salt buckets for each hot key, by key hash; other keys are not split."""

    keys: tuple[str, ...]
    parts: dict[int, int]

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        hot_rows: int | None = None,
        n_rows: int | None = None,
        n_tasks: int | None = None,
    ) -> "Salting":
        """Sample ``df`` to detect keys with roughly ``hot_rows`` rows or more.

        Sampling is skipped if ``n_rows`` is given and below that threshold. At most ``n_tasks``
        keys can exceed a task's even share of the rows, which bounds what is collected to the
        driver. The sample only affects partitioning and never changes a result.
        """
        hot_rows = hot_rows or HOT_KEY_ROWS
        if n_rows is not None and n_rows < hot_rows:
            return cls(tuple(keys), {})
        n_tasks = n_tasks or get_shuffle_partitions(df.sparkSession)
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_rows)
        key_counts = (
            df.select(*keys).sample(fraction, seed=0).groupBy(xxhash64(*keys)).count()
        )
        hot_keys = key_counts.filter(f"count >= {hot_rows * fraction}")
        top_keys = hot_keys.orderBy(desc("count")).limit(n_tasks).collect()
        # Spread hot rows evenly over tasks, with a minimum bucket size to limit replication cost.
        bucket_size = max(
            sum(size for _, size in top_keys) / n_tasks, hot_rows * fraction / 4
        )
        bucket_counts = {
            key: ceil(size / bucket_size)
            for key, size in top_keys
            if size > bucket_size
        }
        return cls(tuple(keys), bucket_counts)

    @property
    def join_keys(self) -> list[str]:
        """The join key columns, including the salt column if any key is salted."""
        return [*self.keys, _SALT] if self.parts else list(self.keys)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign hot-key rows to salt buckets by row hash, so task retries are deterministic."""
        if not self.parts:
            return df
        return df.withColumn(_SALT, expr(f"pmod(hash(*), {self._n_parts()})"))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each hot-key row to all of that key's salt buckets."""
        if not self.parts:
            return df
        return df.withColumn(
            _SALT, expr(f"explode(sequence(0, {self._n_parts()} - 1))")
        )

    def join(
        self, skewed_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the measured table to a lookup with few rows per key (inner, left, semi or anti)."""
        return (
            self.scatter(skewed_df)
            .join(self.replicate(lookup_df), self.join_keys, how)
            .drop(_SALT)
        )

    def _n_parts(self) -> str:
        key_hash = f"xxhash64({', '.join(self.keys)})"
        hot_hashes = ", ".join(f"{hot_key}L" for hot_key in self.parts)
        map_entries = ", ".join(
            f"{hot_key}L, {n_buckets}" for hot_key, n_buckets in self.parts.items()
        )
        return f"if({key_hash} IN ({hot_hashes}), map({map_entries})[{key_hash}], 1)"


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot_rows: int | None = None,
) -> DataFrame:
    """Join ``skewed_df`` to ``lookup_df``, which has few rows per key, salting any hot keys.

    ``skewed_df`` is read twice, so it should be a materialized table or a plain scan. The join keys
    must have the same types on both sides.
    """
    keys = [on] if isinstance(on, str) else on
    return Salting.measure(skewed_df, keys, hot_rows).join(skewed_df, lookup_df, how)


def find_hot_endpoint_keys(
    pairs: DataFrame, endpoint_cols: Sequence[str] = ("src", "dst")
) -> dict[int, int]:
    """Return the salt bucket counts (:attr:`Salting.parts`) for hot keys in ``endpoint_cols``."""
    return Salting.measure(
        pairs.select(explode(array(*endpoint_cols)).alias("key")), ["key"]
    ).parts


def join_endpoint_attributes(
    pairs: DataFrame,
    attributes: DataFrame,
    key: str,
    endpoint_cols: Sequence[str] = ("src", "dst"),
    how: str = "inner",
    hot: dict[int, int] | None = None,
) -> DataFrame:
    """Join ``attributes`` to the endpoints of each pair, as ``<endpoint>_<attribute>`` columns.

    ``hot`` is an optional precomputed result of :func:`find_hot_endpoint_keys`.
    """
    attribute_cols = [name for name in attributes.columns if name != key]
    hot = find_hot_endpoint_keys(pairs, endpoint_cols) if hot is None else hot
    for endpoint in endpoint_cols:
        prefixed_cols = [f"{name} AS {endpoint}_{name}" for name in attribute_cols]
        endpoint_attributes = attributes.selectExpr(
            f"{key} AS {endpoint}", *prefixed_cols
        )
        pairs = Salting((endpoint,), hot).join(pairs, endpoint_attributes, how)
    return pairs
