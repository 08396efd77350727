"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage, survives executor loss and gives the optimizer accurate size
statistics. It is read back in the caller's session, regardless of the config used to compute it.
"""

import logging
import tempfile
from collections.abc import Callable
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from railweave.session import get_parent_session, rebind_to_session, derive_session
from railweave.sources.filesystem import ManagedFolder, join_path

logger = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# Only the writer knows a scratch table's path, so no _SUCCESS marker is needed.
_NO_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
_temp_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "temporary", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_folder = ManagedFolder(
        spark, join_path(tempfile.gettempdir(), f"railweave-{uuid4().hex}")
    )
    sc.setCheckpointDir(temp_folder.location)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Return a new shared scratch folder, removed on application exit or by :func:`cleans_up`."""
    folder = ManagedFolder(
        spark, join_path(get_shared_folder(spark), f"railweave-{uuid4().hex}")
    )
    if (to_remove := _temp_folders.get()) is not None:
        to_remove.append(folder)
    return folder


def cleans_up(function: Callable) -> Callable:
    """Decorate a function to materialize its results, then delete its intermediate tables."""

    @wraps(function)
    def wrapper(*args, **kwargs) -> DataFrame | tuple[DataFrame, ...] | None:
        folders: list[ManagedFolder] = []
        context = copy_context()
        context.run(_temp_folders.set, folders)
        try:
            result = context.run(function, *args, **kwargs)
            if isinstance(result, tuple):
                return tuple(map(store, result))
            return None if result is None else store(result)
        finally:
            for folder in folders:
                folder.remove()

    return wrapper


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise the path of a new scratch folder."""
    if out_dir:
        return str(out_dir)
    location = scratch_folder(spark).location
    logger.info(
        "No output folder given; %s holds the results until Spark ends", location
    )
    return location


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to Parquet and return a DataFrame that is cheap to read repeatedly."""
    return _write_and_read(rows, scratch_folder(rows.sparkSession))


def store_and_release(rows: DataFrame) -> DataFrame:
    """Like :func:`store`, but delete the shuffle files for ``rows`` as soon as the write finishes.

    Spark otherwise keeps them until garbage collection, so large shuffles would accumulate on disk.
    """
    return store(
        rebind_to_session(derive_session(rows.sparkSession, _RELEASE_SHUFFLES), rows)
    )


def store_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same job."""
    materialized, metrics = RollingStore().save(rows, n_rows="count(1)")
    return materialized, metrics["n_rows"]


class RollingStore:
    """Checkpoints for iterative jobs: each replaces the previous one to keep disk usage bounded."""

    def __init__(self) -> None:
        self._latest: ManagedFolder | None = None

    def save(self, rows: DataFrame, **metrics: str) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize ``rows`` and evaluate the named SQL aggregates during the write."""
        observation = Observation()
        if metrics:
            metric_exprs = [expr(sql).alias(name) for name, sql in metrics.items()]
            rows = rows.observe(observation, *metric_exprs)
        folder = scratch_folder(rows.sparkSession)
        materialized = _write_and_read(rows, folder)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return materialized, observation.get if metrics else {}


def _write_and_read(rows: DataFrame, folder: ManagedFolder) -> DataFrame:
    rows.write.options(**_NO_MARKER).mode("append").parquet(folder.location)
    return (
        get_parent_session(rows.sparkSession)
        .read.schema(rows.schema)
        .parquet(folder.location)
    )
