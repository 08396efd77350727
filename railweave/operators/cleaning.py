"""Parse the stop register's string columns and apply each graph type's validation rules."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat_ws, inline, isnotnull, struct, when

from railweave.functions.geo import SERVICE_AREA_BBOX, BoundingBox
from railweave.functions.parsing import to_number
from railweave.functions.text import is_present, station_key

STOP_FIELDS = (
    "stop_no",
    "station_name",
    "dist_km",
    "line_name",
    "opened",
    "layout",
    "lat",
    "lon",
)
NUMERIC_FIELDS = ("stop_no", "dist_km", "lat", "lon")


@dataclass(frozen=True)
class ValidationRules:
    """The required fields and optional bounding box that define a valid stop."""

    required: tuple[str, ...]
    box: BoundingBox | None = None


DIRECTED_RULES = ValidationRules(
    ("stop_no", "station_name", "dist_km", "line_name", "lat", "lon")
)
MAP_RULES = ValidationRules(
    ("stop_no", "station_name", "line_name", "lat", "lon"), SERVICE_AREA_BBOX
)
MULTIGRAPH_RULES = ValidationRules(("station_name", "dist_km", "line_name"))


def coerce_numeric(df: DataFrame, fields: Sequence[str] = NUMERIC_FIELDS) -> DataFrame:
    """Cast any ``fields`` present in ``df`` to numbers; unparseable values become null."""
    fields = [name for name in fields if name in df.columns]
    numeric_struct = struct(*[to_number(name).alias(f"_{name}") for name in fields])
    # A generator blocks predicate pushdown, which would repeat the parsing in each later filter.
    parsed = df.select("*", inline(array(numeric_struct)))
    return parsed.selectExpr(
        *[
            f"_{name} AS {name}" if name in fields else f"`{name}`"
            for name in df.columns
        ]
    )


def is_complete(fields: Sequence[str]) -> Column:
    """Check that a typed row has a value in all ``fields``."""
    checks = [
        isnotnull(name) if name in NUMERIC_FIELDS else is_present(name)
        for name in fields
    ]
    return reduce(and_, checks)


def satisfies_rules(rules: ValidationRules) -> Column:
    """Check whether a typed row would pass :func:`filter_valid_stops`."""
    has_fields = is_complete(rules.required)
    return has_fields & rules.box.contains() if rules.box else has_fields


def filter_valid_stops(
    raw_stops: DataFrame, rules: ValidationRules = DIRECTED_RULES
) -> DataFrame:
    """Return the typed rows that satisfy ``rules``, with ``station_key`` added."""
    valid_stops = coerce_numeric(raw_stops).filter(is_complete(rules.required))
    if rules.box:
        valid_stops = valid_stops.filter(rules.box.contains())
    return valid_stops.withColumn("station_key", station_key("station_name"))


def find_rejected_stops(
    raw_stops: DataFrame, box: BoundingBox = SERVICE_AREA_BBOX
) -> DataFrame:
    """Return raw rows rejected by any graph, with failure reasons and per-graph inclusion flags."""
    typed = coerce_numeric(raw_stops.withColumn("raw", struct(*raw_stops.columns)))
    violations = {name: ~is_complete([name]) for name in DIRECTED_RULES.required}
    violations["outside_box"] = is_complete(["lat", "lon"]) & ~box.contains()
    problems = concat_ws(
        ",", *[when(failed, name) for name, failed in violations.items()]
    )
    return typed.select(
        "raw.*",
        problems.alias("problems"),
        is_complete(DIRECTED_RULES.required).alias("in_directed"),
        (is_complete(MAP_RULES.required) & box.contains()).alias("in_undirected"),
        is_complete(MULTIGRAPH_RULES.required).alias("in_multigraph"),
    ).filter("problems <> ''")
