"""DuckDB SQL equivalents of the jobs in :mod:`railweave.plans.ridership` that need no model."""

from railweave.plans.network_sql import DIRECTED, key
from railweave.plans.traffic_sql import BASE_TRAFFIC

DAILY_COUNTS = f"""daily AS (
    SELECT {key('station_name')} AS station_key, service_date, passengers, report_id,
           count(*) OVER (PARTITION BY station_key, service_date) AS n_reports
    FROM (SELECT DISTINCT * FROM passenger_counts)
    WHERE station_name <> '' AND service_date IS NOT NULL AND passengers >= 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY station_key, service_date ORDER BY reported_at DESC, report_id DESC))"""

_STATION_COUNTS = f"""{DAILY_COUNTS},
counted AS (
    SELECT station_key, count(*) AS n_days, avg(passengers) AS mean_passengers,
           max(passengers) AS peak_passengers,
           first(service_date ORDER BY passengers DESC, service_date) AS peak_date
    FROM daily GROUP BY station_key)"""

STATION_RIDERSHIP = f"""{DIRECTED}, {_STATION_COUNTS}
SELECT *, station_key IN (SELECT station_key FROM stations) AS in_network FROM counted"""

LINE_RIDERSHIP = f"""{DIRECTED}, {_STATION_COUNTS}
SELECT line_name, count(*) AS n_stations, count(mean_passengers) AS n_counted,
       sum(mean_passengers / num_lines) AS daily_passengers
FROM calls JOIN stations USING (station_key) LEFT JOIN counted USING (station_key)
GROUP BY line_name"""

PROXY_AGAINST_COUNTS = f"""{BASE_TRAFFIC}, {_STATION_COUNTS}
SELECT count(*) AS n_stations, avg(miss) AS bias, avg(abs(miss)) AS mae,
       sqrt(avg(miss ** 2)) AS rmse, 1 - avg(miss ** 2) / nullif(var_pop(mean_passengers), 0) AS r2,
       nullif(corr(base_traffic, mean_passengers), 'nan') AS correlation
FROM (SELECT *, base_traffic - mean_passengers AS miss
      FROM traffic JOIN counted USING (station_key))"""
