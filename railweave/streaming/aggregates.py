"""Stateful streaming aggregations over feeds, backed by Spark's state store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from railweave.operators.changes import (
    STOP_KEY,
    STOP_VALUES,
    parse_updates,
    is_valid_update,
    latest_per_stop,
)
from railweave.operators.ridership import get_latest_daily_counts, is_valid_report
from railweave.streaming.feeds import Feed

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3600 * _MICROS_PER_SECOND


def maintain_stop_state(feed: Feed) -> DataFrame:
    """Maintain ``stop_state``: the latest update and the update count for each changed stop."""
    updates = feed.rows.dropDuplicates(["update_id"])
    state = latest_per_stop(parse_updates(updates), n_updates=count("*")).select(
        *STOP_KEY, "update_id", "changed_at", "is_deleted", "n_updates", *STOP_VALUES
    )
    invalid = feed.rows.filter(~is_valid_update()).dropDuplicates(["update_id"])
    return feed.keep_current("stop_state", state, STOP_KEY, invalid)


def maintain_feed_health(feed: Feed, late_after_seconds: int = 600) -> DataFrame:
    """Maintain ``feed_health``: volume, invalid updates and delays per UTC hour of event time."""
    updates = feed.rows.dropDuplicates(["update_id"]).withColumn(
        "is_valid", is_valid_update()
    )
    with_delay = updates.selectExpr(
        "is_valid",
        "change_kind",
        "unix_micros(changed_at) AS changed",
        "unix_micros(received_at) - changed AS delay",
        f"timestamp_micros(changed - pmod(changed, {_MICROS_PER_HOUR})) AS hour_start",
    )
    hourly_metrics = with_delay.groupBy("hour_start").agg(
        expr("count_if(is_valid AND change_kind = 'upsert') AS n_upserts"),
        expr("count_if(is_valid AND change_kind = 'delete') AS n_deletes"),
        expr("count_if(NOT is_valid) AS n_invalid"),
        expr(f"count_if(delay > {late_after_seconds * _MICROS_PER_SECOND}) AS n_late"),
        expr(f"floor(max(delay) / {_MICROS_PER_SECOND}) AS max_delay_seconds"),
    )
    return feed.keep_current("feed_health", hourly_metrics, ["hour_start"])


def maintain_daily_ridership(feed: Feed) -> DataFrame:
    """Maintain ``daily_ridership``: the latest valid report per station and day."""
    counts = get_latest_daily_counts(feed.rows.dropDuplicates(["report_id"]))
    invalid = feed.rows.filter(~is_valid_report()).dropDuplicates(["report_id"])
    return feed.keep_current(
        "daily_ridership", counts, ["station_key", "service_date"], invalid
    )
