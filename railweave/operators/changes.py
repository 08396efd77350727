"""Apply a change feed to the stop register, handling out-of-order updates.

A register has one row per line and stop number, recording the update that last changed it. Deleted
stops are kept as tombstones, so that a late-arriving older update cannot restore them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, lit, max_by, min_by, struct

from railweave.functions.parsing import to_number
from railweave.functions.text import is_present
from railweave.operators import linking
from railweave.operators.cleaning import coerce_numeric, is_complete, filter_valid_stops
from railweave.operators.ordering import OrderedGroups
from railweave.operators.sieve import Sieve
from railweave.operators.skew import salted_join
from railweave.sources.workspace import store

STOP_KEY = ("line_name", "stop_no")
STOP_VALUES = ("station_name", "dist_km", "opened", "layout", "lat", "lon")
# A register has no file order, so ties in distance are broken by stop number.
REGISTER_ORDER = ("stop_no",)


def is_valid_update() -> Column:
    """Check that a raw update is an upsert or a delete and has a valid stop key."""
    is_known_kind = expr("coalesce(change_kind IN ('upsert', 'delete'), false)")
    return is_known_kind & is_present("line_name") & to_number("stop_no").isNotNull()


def parse_updates(updates: DataFrame) -> DataFrame:
    """Convert valid updates to register rows. Also supports streaming DataFrames."""
    valid = updates.filter(is_valid_update()).withColumn(
        "stop_no", to_number("stop_no")
    )
    return valid.selectExpr(
        *STOP_KEY,
        "changed_at",
        "update_id",
        "change_kind = 'delete' AS is_deleted",
        *[
            f"if(change_kind = 'delete', NULL, {name}) AS {name}"
            for name in STOP_VALUES
        ],
    )


def base_register(raw_stops: DataFrame) -> DataFrame:
    """Build the initial register, keeping the first row for each line and stop number."""
    keyed = coerce_numeric(raw_stops, ["stop_no"]).filter(is_complete(STOP_KEY))
    deduped = keyed.groupBy(*STOP_KEY).agg(
        min_by(struct(*STOP_VALUES), "row_ord").alias("row")
    )
    return deduped.selectExpr(
        *STOP_KEY,
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS update_id",
        "false AS is_deleted",
        "row.*",
        "true AS in_base",
    )


def latest_per_stop(df: DataFrame, **aggs: Column) -> DataFrame:
    """Return each stop's latest row by ``changed_at``, then ``update_id``, plus any ``aggs``."""
    latest = F.max(struct("changed_at", "update_id", "is_deleted", *STOP_VALUES)).alias(
        "latest"
    )
    stops = df.groupBy(*STOP_KEY).agg(
        latest, *[aggs[name].alias(name) for name in aggs]
    )
    return stops.select(*STOP_KEY, "latest.*", *aggs)


def apply_updates(register: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge updates into the register. The merge is idempotent and independent of batching."""
    combined = register.unionByName(updates.withColumn("in_base", lit(False)))
    return latest_per_stop(combined, in_base=bool_or("in_base"))


def overlay_updates(register: DataFrame, updates: DataFrame) -> DataFrame:
    """Run :func:`apply_updates` on only the affected rows of a materialized register.

    Unchanged rows are neither shuffled nor copied, and the result is cheap to read repeatedly.
    """
    key_filter = Sieve.of(updates, STOP_KEY)
    changed = store(apply_updates(key_filter.candidates(register), updates))
    return key_filter.others(register).unionByName(changed)


def active_stops(register: DataFrame) -> DataFrame:
    """Return the non-deleted stops with their ``origin``: base, updated or inserted."""
    origin = "if(update_id IS NULL, 'base', if(in_base, 'updated', 'inserted'))"
    active = register.filter("NOT is_deleted")
    return active.selectExpr(
        *STOP_KEY, *STOP_VALUES, f"{origin} AS origin", "update_id"
    )


def filter_affected_lines(df: DataFrame, updates: DataFrame) -> DataFrame:
    """Filter to the rows of updated lines, the only lines whose edges can change."""
    return salted_join(
        df, updates.select("line_name").distinct(), "line_name", "left_semi"
    )


def register_edges(register: DataFrame) -> DataFrame:
    """Build the weighted directed edges of a register."""
    lines = linking.order_stops_by_line(filter_valid_stops(register), REGISTER_ORDER)
    return linking.weighted_edges(linking.hops(lines))


def changed_edges(edges: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the edges whose weight changes when lines in ``before`` are replaced by ``after``."""
    negated = register_edges(before).selectExpr("src", "dst", "-weight")
    deltas = (
        register_edges(after)
        .union(negated)
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("gain"))
    )
    changed = deltas.filter("gain <> 0").join(edges, ["src", "dst"], "left")
    return changed.selectExpr(
        "src",
        "dst",
        "coalesce(weight, 0) AS weight_before",
        "weight_before + gain AS weight_after",
        """CASE WHEN weight_before = 0 THEN 'added' WHEN weight_after = 0 THEN 'removed'
                ELSE 'reweighted' END AS status""",
    )


def stop_versions(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each stop. Base rows have a null ``valid_from``."""
    content = max_by(struct("is_deleted", *STOP_VALUES), "update_id").alias("content")
    latest_per_timestamp = updates.groupBy(*STOP_KEY, "changed_at").agg(content)
    deduped = latest_per_timestamp.select(*STOP_KEY, "changed_at", "content.*")
    events = deduped.union(base.select(*deduped.columns)).selectExpr(
        "*",
        f"coalesce(unix_micros(changed_at), {-(2**63)}L) AS moment",
        "int(NOT is_deleted) AS n_versions",
    )
    timeline = OrderedGroups.of(store(events), STOP_KEY, ["moment"])
    timeline = timeline.with_next("changed_at", "is_deleted")
    timeline = timeline.with_running_sum("n_versions", "version")
    return timeline.rows.filter("NOT is_deleted").selectExpr(
        *STOP_KEY,
        "version",
        "changed_at AS valid_from",
        "next_changed_at AS valid_to",
        "CASE next_is_deleted WHEN true THEN 'delete' WHEN false THEN 'upsert' END AS ended_by",
        *STOP_VALUES,
    )
