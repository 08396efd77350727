"""Per-line statistics and pairwise overlap between lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, max_by, min_by, struct

from railweave.operators.ordering import OrderedGroups
from railweave.operators.skew import join_endpoint_attributes, salted_join
from railweave.sources.workspace import store

# A section's pair count is quadratic in its lines, so it needs a much lower hot-key threshold.
HOT_SECTION_LINES = 200


def count_stations(stops: DataFrame) -> DataFrame:
    """Count the distinct raw station names and distinct stations on each line."""
    return stops.groupBy("line_name").agg(
        count_distinct("station_name").alias("n_names"),
        count_distinct("station_key").alias("n_stations"),
    )


def profile_lines(lines: OrderedGroups, calls: DataFrame) -> DataFrame:
    """Compute each line's size, terminal stations, length, longest gap and interchange count."""
    sort_key = struct(*lines.order)
    routes = lines.with_next("dist_km").rows.groupBy("line_name")
    routes = routes.agg(
        count("*").alias("n_stops"),
        min_by("station_key", sort_key).alias("first_key"),
        max_by("station_key", sort_key).alias("last_key"),
        expr("max(dist_km) - min(dist_km) AS length_km"),
        expr("max(next_dist_km - dist_km) AS max_gap_km"),
    )
    station_stats = salted_join(
        calls, calls.groupBy("station_key").count(), "station_key"
    )
    station_stats = station_stats.groupBy("line_name").agg(
        count("*").alias("n_stations"), expr("count_if(count > 1) AS n_interchanges")
    )
    return routes.join(station_stats, "line_name").selectExpr(
        "line_name",
        "n_stops",
        "n_stations",
        "first_key",
        "last_key",
        "first_key = last_key AND n_stations > 1 AS is_ring",
        "length_km",
        "max_gap_km",
        "n_interchanges",
    )


def shared_track(line_links: DataFrame) -> DataFrame:
    """Return each pair of lines that share a link, with the Jaccard similarity of their links.

    Links used by the same set of lines are first grouped into one section, so the self-join forms
    a pair once per section rather than once per link, and only for lines that overlap.
    """
    fingerprints = line_links.groupBy("a", "b").agg(
        count("*").alias("n_lines"),
        expr("bit_xor(xxhash64(1, line_name)) AS digest_1"),
        expr("bit_xor(xxhash64(2, line_name)) AS digest_2"),
    )
    grouped = fingerprints.filter("n_lines > 1").groupBy(
        "n_lines", "digest_1", "digest_2"
    )
    sections = grouped.agg(
        expr("min(struct(a, b)) AS link"), count("*").alias("n_links")
    )
    section_lines = store(
        salted_join(line_links, sections.select("link.*", "n_links"), ["a", "b"])
    )

    section_pairs = salted_join(
        section_lines.withColumnRenamed("line_name", "line_a"),
        section_lines.selectExpr("a", "b", "line_name AS line_b"),
        ["a", "b"],
        hot_rows=HOT_SECTION_LINES,
    )
    pairs = section_pairs.filter("line_a < line_b").groupBy("line_a", "line_b")
    pairs = store(pairs.agg(F.sum("n_links").alias("n_shared")))
    link_counts = line_links.groupBy("line_name").count()
    return join_endpoint_attributes(
        pairs, link_counts, "line_name", ("line_a", "line_b")
    ).selectExpr(
        "line_a",
        "line_b",
        "line_a_count AS links_a",
        "line_b_count AS links_b",
        "n_shared",
        "n_shared / (links_a + links_b - n_shared) AS overlap",
    )
