"""Shared fixtures for the Spark session and input tables."""

import os
from dataclasses import replace
from pathlib import Path

import pytest

from railweave import session as sizing
from railweave.graph import components
from railweave.graph.structure import Graph
from railweave.operators import lines, ordering, skew
from railweave.session import build_session
from railweave.sources import deliveries
from tests.sessions import scoped_settings
from tests.tables import make_dirty_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Build a session tuned for tiny inputs, where compilation and allocation overhead dominate."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the path to the smallest generated sample network."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_tables() -> str:
    """Return the path to a generated sample large enough to measure model accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    """Write a small network with assorted dirty data, skewed towards one line and one hub."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_dirty_tables())


@pytest.fixture
def small_thresholds(monkeypatch):
    """Lower the size and skew thresholds so that tiny inputs trigger splitting and salting."""
    monkeypatch.setattr(sizing, "MIN_TASK_BYTES", 8_000)
    monkeypatch.setattr(ordering, "MIN_BLOCK_ROWS", 4)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 6)
    monkeypatch.setattr(components, "IDS_PER_RANGE", 16)
    monkeypatch.setattr(lines, "HOT_SECTION_LINES", 3)
    monkeypatch.setattr(deliveries, "LINES_PER_CHUNK", 3)


@pytest.fixture(scope="session")
def lattice(spark) -> Graph:
    """Build a ring of 8,000 vertices, each linked to the next 20; large enough for four tasks."""
    edges = spark.range(160_000).selectExpr(
        "id DIV 20 AS src", "(src + 1 + id % 20) % 8000 AS dst"
    )
    graph = Graph.of_edges(edges)
    return replace(graph, vertices=graph.vertices.selectExpr("id", "40L AS n_links"))


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that query plans match those for large tables."""
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield
