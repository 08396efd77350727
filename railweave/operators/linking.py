"""Derive hops, edges, links and degrees from the ordered stops of each line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count, expr, size, sort_array

from railweave.operators.ordering import OrderedGroups

DEGREES = ("degree", "in_degree", "out_degree")
EDGE_SCHEMA = "src STRING, dst STRING, weight BIGINT"


def order_stops_by_line(
    stops: DataFrame, input_order: Sequence[str] = ("row_ord",)
) -> OrderedGroups:
    """Order each line's stops by distance (nulls last), then by ``input_order``."""
    with_sort_key = stops.withColumn(
        "sort_km", expr("coalesce(dist_km, double('inf'))")
    )
    return OrderedGroups.of(with_sort_key, ["line_name"], ["sort_km"], ties=input_order)


def departures(lines: OrderedGroups, *extra_cols: str) -> DataFrame:
    """Pair each stop (``src``) with the next on its line (``dst``, null for the last stop).

    Every station has a departure, so a graph built from them needs no second pass to find its
    isolated stations. ``extra_cols`` are passed through from the source stop.
    """
    return lines.with_next("station_key", "dist_km").rows.selectExpr(
        "line_name",
        *extra_cols,
        "station_key AS src",
        "next_station_key AS dst",
        "next_dist_km - dist_km AS gap_km",
    )


def hops(lines: OrderedGroups, *extra_cols: str) -> DataFrame:
    """Return the departures with a non-null ``dst``."""
    return departures(lines, *extra_cols).filter("dst IS NOT NULL")


def drop_self_loops(pairs: DataFrame) -> DataFrame:
    """Keep only the hops or edges between two distinct stations."""
    return pairs.filter("src <> dst")


def weighted_edges(line_hops: DataFrame) -> DataFrame:
    """Build one edge per ordered pair of distinct stations, weighted by hop count."""
    return (
        drop_self_loops(line_hops).groupBy("src", "dst").agg(count("*").alias("weight"))
    )


def undirected(line_hops: DataFrame) -> DataFrame:
    """Convert each line's hops to links with ``a < b``. Drops self-loops but keeps duplicates."""
    endpoints = ["least(src, dst) AS a", "greatest(src, dst) AS b"]
    return drop_self_loops(line_hops).selectExpr(*endpoints, "line_name")


def links_with_line_arrays(line_hops: DataFrame) -> DataFrame:
    """Return one row per link with a sorted ``lines`` array, for export."""
    lines = collect_set("line_name")
    links = undirected(line_hops).groupBy("a", "b")
    return links.agg(
        sort_array(lines).alias("lines"), size(lines).cast("long").alias("num_lines")
    )


def degrees(edges: DataFrame, weight: str = "1") -> DataFrame:
    """Compute the in-degree, out-degree and total degree of each station in ``edges``.

    ``weight`` is a SQL expression giving each row's contribution. A row with a null ``dst``
    contributes zero, but its ``src`` still appears in the result.
    """
    weight_sql = f"if(dst IS NULL, 0, bigint({weight}))"
    endpoints = edges.selectExpr(
        f"inline(array(struct(src AS station_key, 0L AS arriving, {weight_sql} AS leaving),"
        f" struct(coalesce(dst, src) AS station_key, {weight_sql} AS arriving, 0L AS leaving)))"
    )
    return endpoints.groupBy("station_key").agg(
        expr("sum(arriving) + sum(leaving) AS degree"),
        expr("sum(arriving) AS in_degree"),
        expr("sum(leaving) AS out_degree"),
    )
