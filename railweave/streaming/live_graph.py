"""Update edges and degrees from the change feed, relinking only the neighbours of changed stops."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from railweave.operators import chains, changes, linking
from railweave.session import run_concurrently
from railweave.sources.filesystem import join_path
from railweave.sources.versioned import VersionedTable
from railweave.sources.workspace import cleans_up, store
from railweave.streaming.feeds import open_live_table

_COUNT_COLUMNS = (*linking.DEGREES, "num_lines")
_EDGE_KEY = ("src", "dst")
_STATION_LINE_KEY = ("src", "line_name")
_STATION_LINE_SCHEMA = "src STRING, line_name STRING, weight BIGINT"
_DEGREE_SCHEMA = ", ".join(
    ["station_key STRING", *[f"{name} BIGINT" for name in _COUNT_COLUMNS]]
)


class LiveGraph:
    """Maintains the ``register``, ``hops``, ``edges``, ``calls`` and ``degrees`` tables in a folder.

    ``calls`` holds the stop count per station and line. Each batch uses key lookups to read only
    the rows it may change.

    Version 0 is built from ``raw_stops``, and batch ``n`` advances version ``n`` to ``n + 1``. A
    batch reads only its starting version, so it is safe to retry after a failure at any point.
    """

    def __init__(self, raw_stops: DataFrame, folder: str):
        spark = raw_stops.sparkSession
        base = changes.base_register(raw_stops)

        def open_table(
            name: str, keys: Sequence[str], schema: str, *lookup_keys: str
        ) -> VersionedTable:
            return open_live_table(
                spark, join_path(folder, name), keys, schema, lookup_keys or keys
            )

        self.register = open_table("register", changes.STOP_KEY, base.schema.toDDL())
        self.hops = open_table(
            "hops", chains.HOP_KEY, chains.HOP_SCHEMA, *chains.CELL_KEY
        )
        self.edges = open_table("edges", _EDGE_KEY, linking.EDGE_SCHEMA)
        self.calls = open_table("calls", _STATION_LINE_KEY, _STATION_LINE_SCHEMA)
        self.degrees = open_table("degrees", ["station_key"], _DEGREE_SCHEMA)
        if self.degrees.latest_version() is None:
            self._start(base)
        elif self.hops.latest_version() is None:
            raise FileNotFoundError(
                f"{folder} has degrees but no hops; start in a new folder"
            )

    @cleans_up
    def apply_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of raw updates to all tables."""
        latest_updates = store(changes.latest_per_stop(changes.parse_updates(updates)))
        before = store(self.register.lookup(latest_updates, batch_id))
        after = store(changes.apply_updates(before, latest_updates))
        old_hops = store(
            self.hops.lookup(
                chains.find_affected_cells(before.unionByName(after)), batch_id
            )
        )
        hop_changes = store(
            chains.changed_hops(old_hops, chains.rechain(old_hops, after))
        )
        delta_expr = "stack(2, new.src, new.dst, 1L, old.src, old.dst, -1L) AS (src, dst, weight)"
        deltas = hop_changes.selectExpr("line_name", delta_expr)
        new_hops = hop_changes.filter("new IS NOT NULL").select(
            *chains.HOP_KEY, "new.*"
        )
        edge_deltas, station_line_deltas, _, _ = run_concurrently(
            updates.sparkSession,
            lambda: _apply_weight_deltas(
                self.edges,
                _sum_weights_by(linking.drop_self_loops(deltas), _EDGE_KEY),
                batch_id,
            ),
            lambda: _apply_weight_deltas(
                self.calls, _sum_weights_by(deltas, _STATION_LINE_KEY), batch_id
            ),
            lambda: self.register.merge(after, batch_id + 1),
            lambda: self.hops.merge(
                new_hops, batch_id + 1, hop_changes.filter("new IS NULL")
            ),
        )
        count_deltas = store(
            _compute_station_counts(edge_deltas, station_line_deltas, "gain")
        )
        counts = store(
            _sum_station_counts(
                self.degrees.lookup(count_deltas, batch_id), count_deltas
            )
        )
        upserts = counts.filter("num_lines > 0")
        deletes = counts.filter("num_lines = 0")
        self.degrees.merge(upserts, batch_id + 1, deletes)

    @cleans_up
    def _start(self, base: DataFrame) -> None:
        self.register.merge(base, 0)
        self.hops.merge(chains.build_hops(self.register.read()), 0)
        hops = self.hops.read().selectExpr("*", "1L AS weight")
        run_concurrently(
            base.sparkSession,
            lambda: self.edges.merge(linking.weighted_edges(hops), 0),
            lambda: self.calls.merge(_sum_weights_by(hops, _STATION_LINE_KEY), 0),
        )
        self.degrees.merge(
            _compute_station_counts(self.edges.read(), self.calls.read(), "1L"), 0
        )


def _sum_weights_by(hops: DataFrame, keys: Sequence[str]) -> DataFrame:
    totals = hops.groupBy(*keys).agg(F.sum("weight").alias("weight"))
    return totals.filter("weight <> 0 AND src IS NOT NULL")


def _apply_weight_deltas(
    table: VersionedTable, deltas: DataFrame, batch_id: int
) -> DataFrame:
    """Apply weight deltas and return the inserted and deleted keys, with a ``gain`` of 1 or -1."""
    keys = deltas.drop("weight").columns
    deltas = store(deltas.withColumnRenamed("weight", "added"))
    weights = deltas.join(table.lookup(deltas, batch_id), keys, "left").fillna(
        0, ["weight"]
    )
    gain_expr = "bigint(weight + added > 0) - bigint(weight > 0) AS gain"
    weights = store(weights.selectExpr(*keys, gain_expr, "weight + added AS weight"))
    table.merge(
        weights.filter("weight > 0"), batch_id + 1, weights.filter("weight = 0")
    )
    return weights.filter("gain <> 0")


def _compute_station_counts(
    edges: DataFrame, station_lines: DataFrame, count_expr: str
) -> DataFrame:
    """Compute degree and line counts per station by summing the SQL expression ``count_expr``."""
    line_counts = station_lines.selectExpr(
        "src AS station_key", f"{count_expr} AS num_lines"
    )
    return _sum_station_counts(linking.degrees(edges, count_expr), line_counts)


def _sum_station_counts(counts: DataFrame, *others: DataFrame) -> DataFrame:
    """Sum partial counts per station, treating missing columns as zero."""
    for other in others:
        counts = counts.unionByName(other, allowMissingColumns=True)
    sums = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS]
    return counts.groupBy("station_key").agg(*sums)
