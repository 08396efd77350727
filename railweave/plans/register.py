"""Jobs that clean the stop register and merge stops into stations."""

from pyspark.sql import DataFrame, SparkSession

from railweave.functions.geo import SERVICE_AREA_BBOX, BoundingBox
from railweave.network import DirectedNetwork, MapNetwork, MultiNetwork
from railweave.operators import cleaning, stations
from railweave.sources.tables import read_stops, write_table
from railweave.sources.workspace import resolve_output_folder


def coerce_numeric(spark: SparkSession, source: str) -> DataFrame:
    """Cast the register's numeric fields, setting invalid values to null and keeping all rows."""
    return cleaning.coerce_numeric(read_stops(spark, source))


def clean_stops(spark: SparkSession, source: str) -> DataFrame:
    """Filter to stops with a station name, a line name and four valid numeric fields."""
    return DirectedNetwork(read_stops(spark, source)).stops.select(
        "row_ord", *cleaning.STOP_FIELDS
    )


def within_bounds(
    spark: SparkSession, source: str, box: BoundingBox = SERVICE_AREA_BBOX
) -> DataFrame:
    """Filter to valid map stops inside the bounding box; ``dist_km`` may be null."""
    return MapNetwork(read_stops(spark, source), box).stops.select(
        "row_ord", *cleaning.STOP_FIELDS
    )


def rejected_stops(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    box: BoundingBox = SERVICE_AREA_BBOX,
) -> DataFrame:
    """Quarantine stops rejected by any graph variant, with reasons. Writes ``rejected_stops``."""
    rejected = cleaning.find_rejected_stops(read_stops(spark, source), box)
    quarantined = write_table(
        rejected, resolve_output_folder(spark, out_dir), "rejected_stops"
    )
    return quarantined.select(
        "row_ord", "problems", "in_directed", "in_undirected", "in_multigraph"
    )


def combine_stop_exports(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Combine CSV stop exports from different tools into one typed table, keeping all rows.

    Writes ``combined_stops``, which other jobs take as input.
    """
    typed_stops = cleaning.coerce_numeric(read_stops(spark, source))
    combined = typed_stops.select(
        "row_ord",
        *cleaning.STOP_FIELDS,
        cleaning.is_complete(cleaning.MULTIGRAPH_RULES.required).alias("in_multigraph"),
        cleaning.is_complete(cleaning.DIRECTED_RULES.required).alias("in_directed"),
    )
    return write_table(
        combined, resolve_output_folder(spark, out_dir), "combined_stops"
    )


def station_keys(spark: SparkSession, source: str) -> DataFrame:
    """Map each raw name to its display label and the normalized key shared by its aliases."""
    return stations.build_name_keys(read_stops(spark, source))


def station_aliases(spark: SparkSession, source: str) -> DataFrame:
    """Return every station alias in the multigraph with its stable station id."""
    return stations.add_station_id_and_alias_count(
        MultiNetwork(read_stops(spark, source)).spellings
    )


def resolve_stations(spark: SparkSession, source: str) -> DataFrame:
    """Merge stops into stations, each with its first-seen name, centroid and list of lines."""
    return stations.merge_stations_with_lines(
        DirectedNetwork(read_stops(spark, source)).stops
    )
