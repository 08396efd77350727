"""Merge stops into stations and track each station's aliases (raw name spellings)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_set,
    count,
    count_distinct,
    min_by,
    size,
    sort_array,
    struct,
)

from railweave.functions.hashing import stable_id
from railweave.functions.text import is_present, lower_case, station_key, station_label
from railweave.operators.skew import salted_join
from railweave.sources.workspace import store


def build_name_keys(raw_stops: DataFrame) -> DataFrame:
    """Return each distinct raw name with its label, station key and row count."""
    by_name = raw_stops.filter(is_present("station_name")).groupBy("station_name")
    labelled = by_name.agg(
        count("*").alias("n_rows"), station_label("station_name").alias("label")
    )
    return labelled.select(
        "station_name", "label", lower_case("label").alias("station_key"), "n_rows"
    )


def merge_stations(
    stops: DataFrame, order_cols: Sequence[str] = ("row_ord",)
) -> DataFrame:
    """Return one row per station with its first raw name, centroid, and line and stop counts."""
    return stops.groupBy("station_key").agg(
        *_name_and_centroid_aggs(order_cols),
        count_distinct("line_name").alias("num_lines"),
        count("*").alias("n_stops"),
    )


def merge_stations_with_lines(
    stops: DataFrame, order_cols: Sequence[str] = ("row_ord",)
) -> DataFrame:
    """Like :func:`merge_stations`, with each station's sorted ``lines`` as an array.

    A hub's array grows with the network, so use this only for exports. All other code uses the
    counts or :func:`calls`.
    """
    lines = collect_set("line_name")
    return stops.groupBy("station_key").agg(
        *_name_and_centroid_aggs(order_cols),
        sort_array(lines).alias("lines"),
        size(lines).cast("long").alias("num_lines"),
        count("*").alias("n_stops"),
    )


def calls(stops: DataFrame) -> DataFrame:
    """Return the distinct (station, line) pairs."""
    return stops.select("station_key", "line_name").distinct()


def spellings(stops: DataFrame) -> DataFrame:
    """Return the distinct raw names with their station keys, computed once per name."""
    aliases = stops.select("station_name").distinct()
    return aliases.withColumn("station_key", station_key("station_name"))


def get_canonical_names(aliases: DataFrame) -> DataFrame:
    """Return the lexicographically smallest alias for each ``station_key``."""
    return aliases.groupBy("station_key").agg(
        F.min("station_name").alias("station_name")
    )


def add_station_id_and_alias_count(aliases: DataFrame) -> DataFrame:
    """Add the station's stable id and alias count to each alias.

    Raises ``ValueError`` if two stations hash to the same id.
    """
    counts = aliases.groupBy("station_key").agg(count("*").alias("n_spellings"))
    vertices = store(counts.withColumn("vertex_id", stable_id("station_key")))
    if collision := vertices.groupBy("vertex_id").count().filter("count > 1").first():
        raise ValueError(
            f"Id {collision[0]} belongs to {collision[1]} stations instead of one"
        )
    enriched = salted_join(aliases, vertices, "station_key")
    return enriched.select("station_name", "station_key", "vertex_id", "n_spellings")


def first_name_agg(order_cols: Sequence[str]) -> Column:
    """Return an aggregate expression for the first raw name in input order (``order_cols``)."""
    return min_by("station_name", struct(*order_cols)).alias("station_name")


def _name_and_centroid_aggs(order_cols: Sequence[str]) -> list[Column]:
    return [
        first_name_agg(order_cols),
        avg("lat").alias("lat"),
        avg("lon").alias("lon"),
    ]
