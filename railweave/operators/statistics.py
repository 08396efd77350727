"""Network-level statistics: size, distributions and growth."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    nullif,
    percentile_approx,
    struct,
    trim,
)

from railweave.functions.parsing import to_date
from railweave.functions.text import lower_case
from railweave.operators import linking
from railweave.operators.cleaning import (
    ValidationRules,
    coerce_numeric,
    satisfies_rules,
)
from railweave.operators.ordering import OrderedGroups
from railweave.sources.workspace import store

_SIZE_METRICS = ("stops", "stations", "spellings", "lines", "edges", "isolated")


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine one-row summaries with different columns into one row, without a join."""
    unioned = summaries[0]
    for summary in summaries[1:]:
        unioned = unioned.unionByName(summary, allowMissingColumns=True)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def compute_network_size(
    raw_stops: DataFrame, graphs: Mapping[str, tuple[ValidationRules, DataFrame]]
) -> DataFrame:
    """Compute exact stop, station, alias, line, edge and isolated station counts per ``graph``.

    ``graphs`` maps each graph name to its validation rules and the ``degree`` of all its stations.
    Stops, aliases and lines are counted for all graphs in a single scan of ``raw_stops``.
    """
    stacked_names = expr("stack(2, 'spelling', station_name, 'line', line_name)").alias(
        "kind", "text"
    )
    valid_flags = [
        satisfies_rules(rules).alias(name) for name, (rules, _) in graphs.items()
    ]
    stops = coerce_numeric(raw_stops).select("station_name", "line_name", *valid_flags)
    count_aggs = [count_if(name).alias(name) for name in graphs]
    name_counts = (
        stops.select(stacked_names, *graphs).groupBy("kind", "text").agg(*count_aggs)
    )
    stop_aggs, summaries, graph_structs = [], [], []
    for name, (_, degrees) in graphs.items():
        stop_aggs += [
            f"coalesce(sum({name}) FILTER (WHERE kind = 'line'), 0) AS {name}_stops",
            f"count_if(kind = 'spelling' AND {name} > 0) AS {name}_spellings",
            f"count_if(kind = 'line' AND {name} > 0) AS {name}_lines",
        ]
        summary = degrees.selectExpr(
            f"count(*) AS {name}_stations",
            f"coalesce(sum(degree) DIV 2, 0) AS {name}_edges",
            f"count_if(degree = 0) AS {name}_isolated",
        )
        summaries.append(summary)
        metric_cols = [
            col(f"{name}_{metric}").alias(f"n_{metric}") for metric in _SIZE_METRICS
        ]
        graph_structs.append(struct(lit(name).alias("graph"), *metric_cols))
    return combine_summaries(name_counts.selectExpr(*stop_aggs), *summaries).select(
        inline(array(*graph_structs))
    )


def estimate_network_size(lines: OrderedGroups, log2_registers: int = 14) -> DataFrame:
    """Estimate distinct aliases, stations, lines and edges with HyperLogLog sketches.

    The default 2**14 registers give a relative error of about 1%.
    """
    is_edge = "station_key <> next_station_key"
    measures = {
        "spellings": "xxhash64(station_name)",
        "stations": "xxhash64(station_key)",
        "lines": "xxhash64(line_name)",
        "edges": f"if({is_edge}, xxhash64(station_key, next_station_key), NULL)",
    }
    estimates = [
        f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {log2_registers})) AS {name}"
        for name, hash_expr in measures.items()
    ]
    summary = lines.with_next("station_key").rows.selectExpr(*estimates)
    return summary.unpivot([], list(measures), "measure", "estimate")


def estimate_spacing_quantiles(
    lines: OrderedGroups,
    percentiles: Sequence[int] = (10, 50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate station spacing percentiles per layout, with a rank error of at most 1/accuracy."""
    hops = linking.drop_self_loops(linking.hops(lines, "layout"))
    layout = coalesce(nullif(lower_case(trim("layout")), lit("")), lit("unknown"))
    by_layout = hops.withColumn("layout", layout).groupBy("layout")
    by_layout = by_layout.agg(
        count("*").alias("n_hops"),
        percentile_approx("gap_km", [pct / 100 for pct in percentiles], accuracy).alias(
            "gaps"
        ),
    )
    percentile_map = map_from_arrays(
        lit(list(percentiles)).cast("array<bigint>"), "gaps"
    )
    exploded = by_layout.select("*", explode(percentile_map).alias("pct", "gap_km"))
    return exploded.select("layout", "pct", "n_hops", "gap_km")


def compute_distribution(stations: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute a histogram of each count measure, with the share of stations at or above each value.

    The windows run over distinct values only, of which there are at most sqrt(2 * sum(measure)).
    """
    values = stations.unpivot([], list(measures), "measure", "value")
    histogram = values.groupBy("measure", "value").agg(count("*").alias("n_stations"))
    window = Window.partitionBy("measure")
    n_at_least = F.sum("n_stations").over(window.orderBy(desc("value")))
    return histogram.withColumn(
        "share_at_least", n_at_least / F.sum("n_stations").over(window)
    )


def compute_growth_by_year(stops: DataFrame) -> DataFrame:
    """Count new and cumulative stations, lines and interchanges for each year a stop opened."""
    year = F.year(to_date("opened")).cast("long").alias("opened_year")
    openings = store(stops.select("station_key", "line_name", year).distinct()).dropna()
    first_year = F.min("opened_year").alias("opened_year")
    first_openings = openings.groupBy("station_key", "line_name").agg(first_year)
    # Aggregate to one row per station and year to keep window partitions small, even for hubs.
    yearly_counts = first_openings.groupBy("station_key", "opened_year").count()
    running_total = F.sum("count").over(
        Window.partitionBy("station_key").orderBy("opened_year")
    )
    station_events = yearly_counts.withColumn("n_lines", running_total).selectExpr(
        "opened_year",
        "n_lines = count AS stations",
        "false AS lines",
        "n_lines >= 2 AND n_lines - count < 2 AS interchanges",
    )
    line_events = openings.groupBy("line_name").agg(first_year)
    events = station_events.union(
        line_events.selectExpr("opened_year", "false", "true", "false")
    )
    events = events.union(openings.selectExpr("opened_year", "false", "false", "false"))

    metrics = ("stations", "lines", "interchanges")
    growth = events.groupBy("opened_year").agg(
        *[count_if(m).alias(f"new_{m}") for m in metrics]
    )
    # An unpartitioned window is safe here: there is only one row per calendar year.
    window = Window.orderBy("opened_year")
    return growth.withColumns(
        {f"total_{m}": F.sum(f"new_{m}").over(window) for m in metrics}
    )
