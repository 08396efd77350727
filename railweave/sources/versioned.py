"""A versioned, keyed table that supports upserts and deletes on plain Parquet folders.

Each version is a new folder containing only the changed rows, and is committed once Spark writes
its success marker. Nothing is rewritten in place: an interrupted job leaves the previous version
readable, and retries are idempotent.
"""

import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit, max_by, struct, xxhash64
from pyspark.sql.types import StructType

from railweave.operators.sieve import Sieve
from railweave.sources.filesystem import (
    ManagedFolder,
    join_path,
    exists,
    is_complete,
    list_folder,
)
from railweave.sources.workspace import cleans_up, store, store_and_count

CHANGES_PER_SNAPSHOT = 16
ROWS_PER_PAGE = 2_000
# Lookups with more keys than this hit most pages anyway, so they use a full scan with a prefilter.
MAX_SKIPPING_KEYS = 512
_PREVIEW_ROWS = 4 * MAX_SKIPPING_KEYS
_FOLDER_NAME = re.compile(r"(\d+)-(changes|snapshot)")


class VersionedTable:
    """A table at ``location`` whose rows are uniquely identified by non-null ``keys``.

    Files are sorted by a hash of ``lookup_keys``, all or some of the keys, so that :meth:`lookup`
    can skip most Parquet pages. If ``keep_versions`` is set, folders not needed by that many recent
    versions are deleted, provided this instance wrote them; :meth:`obsolete_folders` lists the rest.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        schema: StructType | str,
        lookup_keys: Sequence[str] = (),
        keep_versions: int | None = None,
    ):
        self._spark = spark
        self._location = location
        self._keys = list(keys)
        self._lookup_keys = list(lookup_keys)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._values = [name for name in self._schema.names if name not in keys]
        self._keep_versions = keep_versions
        self._written: dict[str, ManagedFolder] = {}

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        history = self._history()
        return history[-1][0] if history else None

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest version, or the latest one at or before ``as_of``."""
        return self._read(as_of, lambda df: df)

    def lookup(self, keys_df: DataFrame, as_of: int | None = None) -> DataFrame:
        """Like :meth:`read`, filtered to the lookup keys in the materialized ``keys_df``."""
        keys = keys_df.select(*self._lookup_keys).distinct()
        key_hashes = self._slots(keys_df)
        if len(key_hashes) > MAX_SKIPPING_KEYS:
            candidates = self._read_few(
                as_of, Sieve.of(keys_df, self._lookup_keys).candidates
            )
        else:
            # Unlike an IN list, OR conditions are checked individually against page statistics.
            predicate = " OR ".join(
                ["_slot IS NULL", *(f"_slot = {h}L" for (h,) in key_hashes)]
            )
            candidates = self._read_few(as_of, lambda df: df.filter(predicate))
        return candidates.join(keys, self._lookup_keys, "left_semi").select(
            *self._schema.names
        )

    def obsolete_folders(self, keep_versions: int = 1) -> list[str]:
        """List the folders that are not needed to read the latest ``keep_versions`` versions."""
        latest = self.latest_version()
        needed = [] if latest is None else self._history(latest - keep_versions + 1)
        return [
            self._folder(*entry)
            for entry in self._entries()
            if needed and entry < needed[0]
        ]

    def merge(
        self, upserts: DataFrame, version: int, deletes: DataFrame | None = None
    ) -> bool:
        """Commit changes as ``version``, or return False if the table is already at or past it.

        Keys must be unique across ``upserts`` and ``deletes``; the latter needs only key columns.
        """
        history = self._history()
        if history and history[-1][0] >= version:
            return False
        upserts = upserts.select(*self._schema.names)
        if not history:
            self._write(upserts, version, "snapshot")
            return True

        changes = upserts.withColumn("_deleted", lit(False))
        if deletes is not None:
            tombstones = deletes.selectExpr(*self._keys, "true AS _deleted")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write(changes, version, "changes")
        if len(history) >= CHANGES_PER_SNAPSHOT:
            self._write(self.read(), version, "snapshot")
        return True

    def replace(self, df: DataFrame) -> None:
        """Commit ``df`` as a full snapshot in the next version."""
        latest = self.latest_version()
        version = 0 if latest is None else latest + 1
        self._write(df.select(*self._schema.names), version, "snapshot")

    @cleans_up
    def sync(self, df: DataFrame) -> None:
        """Commit any upserts and deletes needed to make the table match ``df``."""
        latest = self.latest_version()
        if latest is None:
            self.replace(df)
            return
        target = self.read()
        source = store(df.select(*self._schema.names))
        upserts, n_upserts = store_and_count(source.subtract(target))
        deletes, n_deletes = store_and_count(
            target[self._keys].join(source, self._keys, "left_anti")
        )
        if n_upserts or n_deletes:
            self.merge(upserts, latest + 1, deletes)

    def _read(
        self, as_of: int | None, prefilter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        history = self._history(as_of)
        if not history:
            nulls = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return self._spark.range(1).select(*nulls).limit(0)
        file_schema = (
            StructType([*self._schema]).add("_deleted", "boolean").add("_slot", "long")
        )
        reader = self._spark.read.schema(file_schema)
        snapshot = prefilter(reader.parquet(self._folder(*history[0])))[
            self._schema.names
        ]
        if len(history) == 1:
            return snapshot

        change_logs = [
            reader.parquet(self._folder(version, kind)).withColumn(
                "_version", lit(version)
            )
            for version, kind in history[1:]
        ]
        changes = prefilter(reduce(DataFrame.union, change_logs))
        latest_row = max_by(struct("_deleted", *self._values), "_version").alias("_row")
        latest_changes = (
            changes.groupBy(*self._keys).agg(latest_row).select(*self._keys, "_row.*")
        )
        unchanged = snapshot.join(changes.select(*self._keys), self._keys, "left_anti")
        merged = unchanged.unionByName(
            latest_changes.filter("NOT _deleted").drop("_deleted")
        )
        return merged.select(*self._schema.names)

    def _read_few(
        self, as_of: int | None, prefilter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Like :meth:`_read` with one scan per folder; use when ``prefilter`` is very selective."""
        history = self._history(as_of)
        if len(history) < 2:
            return self._read(as_of, prefilter)
        file_schema = (
            StructType([*self._schema]).add("_deleted", "boolean").add("_slot", "long")
        )
        reader = self._spark.read.schema(file_schema)
        versions = [
            reader.parquet(self._folder(version, kind)).withColumn(
                "_version", lit(version)
            )
            for version, kind in history
        ]
        latest_row = max_by(struct("_deleted", *self._values), "_version").alias("_row")
        merged = (
            prefilter(reduce(DataFrame.union, versions))
            .groupBy(*self._keys)
            .agg(latest_row)
        )
        return (
            merged.select(*self._keys, "_row.*")
            .filter("_deleted IS NOT TRUE")
            .drop("_deleted")
        )

    def _slots(self, keys_df: DataFrame) -> list[Row]:
        """Collect distinct lookup key hashes; over ``MAX_SKIPPING_KEYS`` they may be truncated."""
        key_hashes = keys_df.select(xxhash64(*self._lookup_keys))
        # The first rows are enough unless keys are heavily duplicated, which avoids a shuffle.
        preview = key_hashes.take(_PREVIEW_ROWS)
        if len(preview) < _PREVIEW_ROWS or len(set(preview)) > MAX_SKIPPING_KEYS:
            return sorted(set(preview))
        return key_hashes.distinct().take(MAX_SKIPPING_KEYS + 1)

    def _history(self, as_of: int | None = None) -> list[tuple[int, str]]:
        """List the latest committed snapshot and the changes after it, oldest first."""
        history = []
        for version, kind in reversed(self._entries()):
            is_in_range = as_of is None or version <= as_of
            if is_in_range and is_complete(self._spark, self._folder(version, kind)):
                history.insert(0, (version, kind))
                if kind == "snapshot":
                    break
        return history

    def _entries(self) -> list[tuple[int, str]]:
        matches = map(_FOLDER_NAME.fullmatch, list_folder(self._spark, self._location))
        return sorted((int(match[1]), match[2]) for match in matches if match)

    def _folder(self, version: int, kind: str) -> str:
        return join_path(self._location, f"{version:010d}-{kind}")

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        folder = self._folder(version, kind)
        if self._keep_versions and not exists(self._spark, folder):
            self._written[folder] = ManagedFolder(self._spark, folder, is_lasting=True)
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        if self._lookup_keys:
            options["parquet.page.row.count.limit"] = ROWS_PER_PAGE
            df = df.withColumn("_slot", xxhash64(*self._lookup_keys))
            df = (
                df.sort("_slot")
                if kind == "snapshot"
                else df.sortWithinPartitions("_slot")
            )
        df.write.options(**options).mode("overwrite").parquet(folder)
        if self._keep_versions:
            for obsolete in self._written.keys() & self.obsolete_folders(
                self._keep_versions
            ):
                self._written.pop(obsolete).remove()
