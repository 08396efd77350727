"""Spark session helpers: creation, partition sizing, concurrent actions and config isolation."""

import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from math import ceil
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

NARROW_ROW_BYTES = 64
MIN_TASK_BYTES = 2_500_000
MAX_TASK_BYTES = 128 * 2**20

_parent_sessions: WeakKeyDictionary[SparkSession, SparkSession] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Settings not specified here come from ``spark-submit``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        # Recording the Python call site of every column expression doubles planning time.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Jobs exceed the default codegen cache size of 100 classes; evicted ones are recompiled.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    builder = SparkSession.builder.appName("railweave").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def estimate_partitions(spark: SparkSession, n_bytes: int) -> int:
    """Estimate the partition count for ``n_bytes``: one per core, subject to task size limits."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(n_bytes / MIN_TASK_BYTES)
    )
    return max(1, parallelism, ceil(n_bytes / MAX_TASK_BYTES))


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent actions concurrently so that short stages do not leave cores idle."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def derive_session(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    """Clone ``spark`` and apply ``settings`` without modifying the original session."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in settings.items():
        session.conf.set(name, value)
    _parent_sessions[session] = get_parent_session(spark)
    return session


def get_parent_session(spark: SparkSession) -> SparkSession:
    """Return the root session of a :func:`derive_session` clone, or ``spark`` if it is not one."""
    return _parent_sessions.get(spark, spark)


def rebind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to another session in this application, to run with that session's config."""
    view_name = f"moving_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the package's parent folder to ``PYTHONPATH`` so that local workers can import it.

    Remote workers need the package installed or shipped with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    root = str(Path(__file__).resolve().parents[1])
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, root]))
