"""DuckDB SQL equivalents of the jobs in :mod:`railweave.plans.dashboard`."""

from railweave.plans.network_sql import MAP, MAP_RANKED, top_k_sql

_LINE_COUNTS = """line_counts AS (
    SELECT line_name, count(DISTINCT station_name) AS n_names,
           count(DISTINCT station_key) AS n_stations, coalesce(color, '#4f4f4f') AS color
    FROM kept LEFT JOIN line_palette USING (line_name) GROUP BY ALL)"""

_MAP_BOUNDS = """limits AS (
    SELECT min(lon) - 0.02 AS min_lon, max(lon) + 0.02 AS max_lon,
           min(lat) - 0.02 AS min_lat, max(lat) + 0.02 AS max_lat
    FROM stations HAVING count(*) > 0)"""

_SUMMARY_METRICS = """headline AS (
    SELECT count(DISTINCT station_key) AS stations, count(DISTINCT line_name) AS lines,
           (SELECT count(*) FROM links) AS links, count(*) AS route_points
    FROM kept)"""

UNDIRECTED_LINKS = f"""{MAP}
SELECT a, b, list(line_name ORDER BY line_name) AS lines, count(*) AS num_lines
FROM line_links GROUP BY a, b"""

PAGERANK_UNDIRECTED = f"{MAP_RANKED} SELECT * FROM ranks"

ROUTE_POLYLINES = f"""{MAP}
SELECT line_name, seq, lon, lat, coalesce(color, '#4f4f4f') AS color
FROM kept LEFT JOIN line_palette USING (line_name)"""

STATION_POINTS = f"""{MAP_RANKED}
SELECT station_key, label, lon, lat, pagerank, 140 + 22000 * pagerank AS map_size,
       90 + 12000 * pagerank AS topology_size, place AS map_callout,
       coalesce(place <= 5, false) AS topology_callout
FROM ranked
LEFT JOIN (SELECT station_key, place FROM {top_k_sql('ranks', 'pagerank', 6)}) USING (station_key)"""

HUB_CALLOUTS = f"""{MAP_RANKED}
SELECT place AS map_callout, station_key, label, lon, lat, place <= 5 AS topology_callout
FROM {top_k_sql('ranked', 'pagerank', 6)}"""

STATIONS_PER_LINE = f"{MAP}, {_LINE_COUNTS} SELECT * FROM line_counts"

TOP_LINES = f"""{MAP}, {_LINE_COUNTS}
SELECT place, line_name, n_names, color FROM {top_k_sql('line_counts', 'n_names', 8, ties='line_name')}"""

MAP_EXTENT = f"{MAP}, {_MAP_BOUNDS} SELECT * FROM limits"

NETWORK_SUMMARY = f"""{MAP_RANKED}, {_SUMMARY_METRICS}
SELECT *, (SELECT label FROM {top_k_sql('ranked', 'pagerank', 1)}) AS top_hub FROM headline"""

MAP_DENSITY_GRID = f"""{MAP}
SELECT cells_per_degree, floor(lon * cells_per_degree)::BIGINT AS cell_x,
       floor(lat * cells_per_degree)::BIGINT AS cell_y, count(DISTINCT station_key) AS n_stations,
       count(DISTINCT line_name) AS n_lines,
       first(station_key ORDER BY n_links DESC, station_key) AS top_station_key
FROM (SELECT *, unnest([4, 16, 64]::BIGINT[]) AS cells_per_degree FROM places)
JOIN calls USING (station_key) GROUP BY ALL"""

DASHBOARD_TABLES = f"""{MAP_RANKED}, {_LINE_COUNTS}, {_MAP_BOUNDS}, {_SUMMARY_METRICS}
SELECT 'top_station' AS panel, place, label, pagerank AS value, NULL::VARCHAR AS color
FROM {top_k_sql('ranked', 'pagerank', 12)}
UNION ALL
SELECT 'top_line', place, line_name, n_names, color
FROM {top_k_sql('line_counts', 'n_names', 8, ties='line_name')}
UNION ALL
SELECT 'headline', unnest([1, 2, 3, 4]), unnest(['stations', 'lines', 'links', 'route_points']),
       unnest([stations, lines, links, route_points]), NULL
FROM headline
UNION ALL
SELECT 'extent', unnest([1, 2, 3, 4]), unnest(['min_lon', 'max_lon', 'min_lat', 'max_lat']),
       unnest([min_lon, max_lon, min_lat, max_lat]), NULL
FROM limits"""
