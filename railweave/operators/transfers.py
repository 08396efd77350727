"""Find each station's nearest station on other lines with an exact nearest-neighbour join.

Most stations are resolved within their own map tile. The rest are joined to all stations on a
spatial grid. A naive grid join would produce every pair within a dense cell. Two optimizations
avoid that:

* If cells are dense, the search starts with a small radius, and only unmatched stations are
  retried with the next larger one.
* Colocated stations, such as those sharing a fallback coordinate, form a group (``pile``) ranked by
  key (``turn``). Ties are broken by smallest key, so later members of a group are probed only while
  they could improve a station's best match.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, greatest, lit

from railweave.functions.geo import BoundingBox, Grid, great_circle_km, km_to_metres
from railweave.operators.nearby import (
    QUERY_POINT_COLUMNS,
    RESOLVED_SCHEMA,
    settle_transfers,
)
from railweave.operators.ordering import OrderedGroups
from railweave.operators.ranking import argmax_sql
from railweave.operators.sieve import Sieve, sift
from railweave.operators.skew import salted_join
from railweave.operators.tiles import Tiles
from railweave.sources.workspace import cleans_up, store, store_and_count

# A grid is too dense if its largest cell, or the average station's cell, exceeds these counts.
MAX_CELL_LOAD = 256
MEAN_CELL_LOAD = 12
LONG_LINE_STATIONS = 64
_COLOCATION_METRES = 0.125
_MIN_TILE_METRES = 10
_RADIUS_GROWTH = 3
_DEPTH_GROWTH = 4


@cleans_up
def nearest_transfers(
    stations: DataFrame, calls: DataFrame, box: BoundingBox, max_metres: int = 500
) -> DataFrame:
    """Find each station's nearest ``other_key`` within ``max_metres`` that shares no line with it.

    Distances are compared in whole ``metres``, and ties are broken by smallest key.
    """
    points = _place(stations, calls, box)
    resolved, unresolved = _search_tiles(points, box, max_metres)
    unresolved, n_unresolved = store_and_count(unresolved)
    if not n_unresolved:
        return resolved

    singletons, colocated = map(_add_other_prefix, _group_colocated_stations(points))
    candidates = singletons.unionByName(
        colocated.filter(f"other_turn <= {_DEPTH_GROWTH}")
    )
    margin_metres = 1 + 1000 * (colocated.agg(F.max("other_spread_km")).first()[0] or 0)
    results = [resolved]
    for radius in _choose_search_radii(candidates, box, max_metres):
        grid = Grid.reaching(radius + margin_metres, box)
        queries = unresolved.withColumn("cell", grid.cells_in_reach())
        targets = candidates.withColumn("cell", grid.cell("other_lat", "other_lon"))
        pairs = salted_join(queries, sift(targets, queries, ["cell"]), "cell")
        best_matches = _search_colocated_groups(
            pairs.drop("cell"), colocated, calls, radius
        )
        results.append(best_matches.select("key", "best.other_key", "best.metres"))
        if radius == max_metres:
            break
        unresolved, n_unresolved = store_and_count(
            unresolved.join(best_matches, "key", "left_anti")
        )
        if not n_unresolved:
            break
    return reduce(DataFrame.union, results)


def _search_tiles(
    points: DataFrame, box: BoundingBox, max_metres: int
) -> tuple[DataFrame, DataFrame]:
    """Return the transfers resolved within a single tile, and the stations still unresolved."""
    tiles = Tiles.of(
        points.drop("is_long", "pile"), Grid.reaching(_MIN_TILE_METRES / 2, box)
    )
    resolve_transfers = partial(settle_transfers, box, max_metres, tiles.degrees)
    results = store(tiles.search(resolve_transfers, RESOLVED_SCHEMA))
    resolved = results.filter("metres IS NOT NULL").drop(*QUERY_POINT_COLUMNS)
    unmatched = results.filter("metres IS NULL").select("key", *QUERY_POINT_COLUMNS)
    unresolved = unmatched.union(tiles.crowded.select(*unmatched.columns))
    return resolved.withColumnRenamed("key", "station_key"), unresolved


def _place(stations: DataFrame, calls: DataFrame, box: BoundingBox) -> DataFrame:
    """Add each station's colocation group key (``pile``) and a summary of its lines.

    A station's ``main_line`` is its line with the most stations. Stations with a long main line are
    grouped separately, so that other stations on that line can skip the whole group at once.
    """
    calls_with_size = salted_join(
        calls, calls.groupBy("line_name").count(), "line_name"
    )
    line_summaries = calls_with_size.groupBy("station_key").agg(
        count("*").alias("n_lines"),
        expr("bit_or(shiftleft(1L, hash(line_name))) AS line_bits"),
        expr(f"{argmax_sql('count', 'line_name')} AS main_line"),
        expr(f"max(count) > {LONG_LINE_STATIONS} AS is_long"),
    )
    points = stations.select("station_key", "lat", "lon").join(
        line_summaries, "station_key"
    )
    points = store(points.withColumnRenamed("station_key", "key"))
    cell = Grid.reaching(_COLOCATION_METRES, box).cell()
    group_key = concat_ws(" ", cell.y, cell.x, expr("if(is_long, main_line, '')"))
    return points.withColumn("pile", group_key)


def _group_colocated_stations(stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add each station's rank (``turn``) in its colocation group, and the group's size and spread.

    The first DataFrame returned holds only singletons; the second, materialized, holds the rest.
    """
    duplicate_filter = Sieve.of_repeats(stations, ["pile"])
    singletons = duplicate_filter.others(stations).selectExpr(
        "*", "1L turn", "1L pile_size", "0D spread_km"
    )
    candidates = store(duplicate_filter.candidates(stations))
    group_stats = candidates.groupBy("pile").agg(
        count("*").alias("pile_size"),
        great_circle_km("min(lat)", "min(lon)", "max(lat)", "max(lon)").alias(
            "spread_km"
        ),
    )
    ranked = OrderedGroups.of(candidates, ["pile"], ["key"]).with_position("turn").rows
    return singletons, store(salted_join(ranked, group_stats, "pile"))


def _add_other_prefix(stations: DataFrame) -> DataFrame:
    return stations.selectExpr(
        *[f"{name} AS other_{name}" for name in stations.columns]
    )


def _choose_search_radii(
    candidates: DataFrame, box: BoundingBox, max_metres: int
) -> list[int]:
    """Return increasing radii up to ``max_metres``, starting small enough to avoid dense cells."""
    mean_load = "sum(pow(count, 2)) / sum(count)"
    is_dense = f"max(count) > {MAX_CELL_LOAD} OR {mean_load} > {MEAN_CELL_LOAD}"
    radii = [max_metres]
    while radii[0] > 0:
        cell_counts = candidates.groupBy(
            Grid.reaching(radii[0], box).cell("other_lat", "other_lon")
        ).count()
        if not cell_counts.selectExpr(is_dense).first()[0]:
            break
        radii.insert(0, radii[0] // _RADIUS_GROWTH)
    return radii


def _search_colocated_groups(
    pairs: DataFrame, colocated: DataFrame, calls: DataFrame, radius: int
) -> DataFrame:
    """Find the ``best`` transfer within ``radius`` for each ``key``.

    ``pairs`` covers only the first members of each colocation group; the rest are probed as needed.
    """
    km = great_circle_km("lat", "lon", "other_lat", "other_lon")
    distances = {
        "metres": km_to_metres(km),
        "pile_metres": km_to_metres(
            greatest(km - col("other_spread_km") * 1.001, lit(0))
        ),
    }
    is_same_long_line = "other_is_long AND other_main_line = main_line"
    is_eligible_group = f"pile_metres <= {radius} AND NOT ({is_same_long_line})"
    best_matches, depth = None, _DEPTH_GROWTH
    while True:
        has_more_members = f"(other_turn = {depth} AND other_pile_size > {depth})"
        is_candidate = f"(metres <= {radius} AND other_main_line <> main_line)"
        pairs = pairs.withColumns(distances).filter(is_eligible_group)
        pairs, n_pairs = store_and_count(
            pairs.filter(f"{is_candidate} OR {has_more_members}")
        )
        if not n_pairs and best_matches is not None:
            return best_matches
        matches = _drop_same_line_pairs(pairs.filter(is_candidate), calls)
        matches = matches.selectExpr("key", "struct(metres, other_key) AS best")
        matches = matches if best_matches is None else matches.union(best_matches)
        best_matches = store(matches.groupBy("key").agg(F.min("best").alias("best")))

        could_improve = (
            "best IS NULL OR struct(pile_metres AS metres, other_key) < best"
        )
        probes = (
            pairs.filter(has_more_members)
            .join(best_matches, "key", "left")
            .filter(could_improve)
        )
        query_cols = [name for name in pairs.columns if not name.startswith("other_")]
        start_rank = depth + 1
        depth = depth * _DEPTH_GROWTH
        next_ranks = (
            f"explode(sequence({start_rank}L, least({depth}L, other_pile_size)))"
        )
        probes, n_probes = store_and_count(
            probes.selectExpr(*query_cols, "other_pile", f"{next_ranks} AS other_turn")
        )
        if not n_probes:
            return best_matches
        pairs = salted_join(probes, colocated, ["other_pile", "other_turn"])


def _drop_same_line_pairs(pairs: DataFrame, calls: DataFrame) -> DataFrame:
    """Drop pairs that share a line; only pairs whose line bitmasks overlap need an exact check."""
    overlapping_pairs = pairs.filter("line_bits & other_line_bits <> 0").selectExpr(
        "key",
        "other_key",
        "if(n_lines <= other_n_lines, key, other_key) AS station_key",
        "if(n_lines <= other_n_lines, other_key, key) AS busier",
    )
    endpoints = overlapping_pairs.selectExpr(
        "explode(array(key, other_key)) AS station_key"
    )
    calls = store(sift(calls, endpoints, ["station_key"]))
    busier_calls = calls.selectExpr("station_key AS busier", "line_name")
    pair_lines = salted_join(overlapping_pairs, calls, "station_key")
    same_line_pairs = pair_lines.join(busier_calls, ["busier", "line_name"])
    return pairs.join(same_line_pairs, ["key", "other_key"], "left_anti")
