"""Aggregate raw gate reports into passenger counts per day, station and line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from railweave.functions.text import is_present, station_key
from railweave.operators.skew import salted_join


def is_valid_report() -> Column:
    """Return a predicate for reports with a station name, a service date and a valid count.

    A null or negative count indicates a faulty counter.
    """
    has_date_and_count = expr(
        "service_date IS NOT NULL AND coalesce(passengers >= 0, false)"
    )
    return is_present("station_name") & has_date_and_count


def get_latest_daily_counts(reports: DataFrame) -> DataFrame:
    """Return the latest valid report per station and day; also supports streaming input.

    ``n_reports`` counts rows, so deduplicate redelivered reports first if they should not count.
    """
    valid_reports = reports.filter(is_valid_report())
    daily_counts = valid_reports.groupBy(
        station_key("station_name").alias("station_key"), "service_date"
    ).agg(
        expr("max(struct(reported_at, report_id, passengers)) AS latest"),
        count("*").alias("n_reports"),
    )
    return daily_counts.select(
        "station_key",
        "service_date",
        "latest.passengers",
        "latest.report_id",
        "n_reports",
    )


def aggregate_station_ridership(reports: DataFrame) -> DataFrame:
    """Compute the number of reported days and the mean and peak ridership per reporting station.

    Days without a count are excluded rather than treated as zero.
    """
    by_station = get_latest_daily_counts(reports).groupBy("station_key")
    return by_station.agg(
        count("*").alias("n_days"),
        avg("passengers").alias("mean_passengers"),
        F.max("passengers").alias("peak_passengers"),
        expr("min_by(service_date, struct(-passengers, service_date)) AS peak_date"),
    )


def allocate_ridership_to_lines(ridership: DataFrame, calls: DataFrame) -> DataFrame:
    """Split each station's mean ridership evenly across its lines and sum the shares per line."""
    shares = ridership.join(
        calls.groupBy("station_key").count(), "station_key"
    ).selectExpr("station_key", "mean_passengers / count AS share")
    by_line = salted_join(calls, shares, "station_key", "left").groupBy("line_name")
    return by_line.agg(
        count("*").alias("n_stations"),
        count("share").alias("n_counted"),
        F.sum("share").alias("daily_passengers"),
    )
