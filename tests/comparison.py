"""Helpers for comparing results against DuckDB and plain Python reference implementations."""

from collections.abc import Callable, Iterable
from datetime import datetime
from importlib import import_module
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def get_reference_sql(job: Callable) -> str | None:
    """Return the job's reference query from its companion ``_sql`` module, if defined."""
    return getattr(import_module(f"{job.__module__}_sql"), job.__name__.upper(), None)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples, with timestamps as naive UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return [
        tuple(map(_plain, row)) for row in zip(*(c.to_pylist() for c in table.columns))
    ]


def assert_same_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, with a relative tolerance of 1e-9 for floats."""
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_is_same, row, other)
        ), f"{row} != {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that a DataFrame has the same columns and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, to_tuples(expected))


def _plain(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _is_same(value, other) -> bool:
    if isinstance(value, float) and other is not None:
        return isclose(value, other, rel_tol=1e-9, abs_tol=1e-12)
    return value == other


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.7g}" if isinstance(value, float) else str(value)
        for value in row
    ]
