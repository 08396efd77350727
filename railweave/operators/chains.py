"""Represent each line as a linked list of hops, so a stop update affects only adjacent hops.

A line's hops cover all distances: the first starts at minus infinity and has a null ``src``, and
the last ends at infinity and has a null ``dst``. Distances are divided into nested cells, and each
hop is indexed by the smallest cell containing both endpoints, as in an interval tree. Looking up
the hops around a distance only reads the few in its enclosing cells, regardless of line length.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, expr, struct

from railweave.operators.changes import STOP_KEY
from railweave.operators.cleaning import filter_valid_stops
from railweave.operators.ordering import OrderedGroups
from railweave.sources.workspace import store

CELL_KEY = ("line_name", "cell")
HOP_KEY = (*CELL_KEY, "stop_no")
HOP_SCHEMA = """line_name STRING, cell BIGINT, stop_no DOUBLE, dist_km DOUBLE, src STRING,
    next_stop_no DOUBLE, next_dist_km DOUBLE, dst STRING"""
_STOP = ("stop_no", "dist_km", "station_key")
_START, _END = "double('-inf')", "double('inf')"
# Leaf cells are about a millimetre long, and cell length grows by a factor of 16 per level.
_STEPS_PER_KM = 2**20
_STEP_BITS = 48
_LEVEL_BITS = 4


def build_hops(register: DataFrame) -> DataFrame:
    """Build the hops for all lines in a materialized register."""
    return _link_consecutive_stops(
        _select_stops(register).union(store(_line_starts(register)))
    )


def find_affected_cells(rows: DataFrame) -> DataFrame:
    """Return the :data:`CELL_KEY` of each hop that may touch or span any given register row."""
    shifts = f"explode(sequence(0, {_STEP_BITS}, {_LEVEL_BITS})) AS shift"
    cell_levels = filter_valid_stops(rows).selectExpr(
        "line_name", f"{_leaf_cell_sql('dist_km')} AS step", shifts
    )
    return cell_levels.selectExpr("line_name", "shiftright(step, shift) AS cell")


def rechain(hops: DataFrame, edited: DataFrame) -> DataFrame:
    """Rebuild ``hops`` using the new register rows of the ``edited`` stops.

    ``hops`` must include every hop in the cells enclosing those stops, before and after the update.
    These form segments ending at unchanged stops, whose outgoing hops lie outside the segments and
    are unaffected.
    """
    stack_expr = (
        "stack(2, stop_no, dist_km, src, true, next_stop_no, next_dist_km, dst, false)"
    )
    endpoints = hops.select("line_name", expr(stack_expr).alias(*_STOP, "departs"))
    unchanged = endpoints.filter("stop_no IS NOT NULL").join(
        edited, list(STOP_KEY), "left_anti"
    )
    updated = _select_stops(edited)
    new_lines = _line_starts(
        updated.select("line_name").subtract(hops[["line_name"]].distinct())
    )
    stops = unchanged.union(updated).union(new_lines).groupBy("line_name", *_STOP)
    return _link_consecutive_stops(
        store(stops.agg(bool_or("departs").alias("departs")))
    )


def changed_hops(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ``old`` and ``new`` hop for each changed :data:`HOP_KEY`; either may be null."""
    values = struct(*old.drop(*HOP_KEY).columns)
    old = old.select(*HOP_KEY, values.alias("old"))
    new = new.select(*HOP_KEY, values.alias("new"))
    return old.join(new, list(HOP_KEY), "full").filter("old IS DISTINCT FROM new")


def _select_stops(register: DataFrame) -> DataFrame:
    return filter_valid_stops(register).selectExpr(
        "line_name", *_STOP, "true AS departs"
    )


def _line_starts(stops: DataFrame) -> DataFrame:
    sentinel = [
        f"{_START} AS stop_no",
        f"{_START} AS dist_km",
        "string(NULL) AS station_key",
    ]
    return (
        stops.select("line_name")
        .distinct()
        .selectExpr("*", *sentinel, "true AS departs")
    )


def _link_consecutive_stops(stops: DataFrame) -> DataFrame:
    """Build a hop from each stop flagged ``departs`` to the next input stop on its line."""
    lines = OrderedGroups.of(stops, ["line_name"], ["dist_km"], ties=["stop_no"])
    linked = (
        lines.with_next(*_STOP)
        .rows.filter("departs")
        .fillna(float("inf"), ["next_dist_km"])
    )
    start = _leaf_cell_sql("dist_km")
    end = _leaf_cell_sql("next_dist_km")
    level = (
        f"if({start} = {end}, 0, ceil(length(bin({start} ^ {end})) / {_LEVEL_BITS}))"
    )
    return linked.selectExpr(
        "line_name",
        f"shiftright({start}, int({level}) * {_LEVEL_BITS}) AS cell",
        "stop_no",
        "dist_km",
        "station_key AS src",
        "next_stop_no",
        "next_dist_km",
        "next_station_key AS dst",
    )


def _leaf_cell_sql(km: str) -> str:
    """Return SQL for a distance's leaf cell id. A leading bit keeps ids unique across levels."""
    bound = 2 ** (_STEP_BITS - 1)
    return f"(floor(least(greatest({km} * {_STEPS_PER_KM}, {-bound}), {bound - 1})) + {3 * bound})"
