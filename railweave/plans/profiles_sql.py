"""DuckDB SQL equivalents of the non-approximate jobs in :mod:`railweave.plans.profiles`."""

from railweave.plans.network_sql import DIRECTED, MAP, MULTIGRAPH, parse_date_sql


def _network_size_sql(variant: str, ctes: str, edges: str) -> str:
    return f"""({ctes}
SELECT '{variant}' AS graph, count(*) AS n_stops, count(DISTINCT station_key) AS n_stations,
       count(DISTINCT station_name) AS n_spellings, count(DISTINCT line_name) AS n_lines,
       (SELECT count(*) FROM {edges}) AS n_edges,
       (SELECT count(*) FROM degrees WHERE degree = 0) AS n_isolated
FROM kept)"""


GRAPH_VARIANT_COMPARISON = f"""{_network_size_sql('directed', DIRECTED, 'edges')}
UNION ALL {_network_size_sql('undirected', MAP, 'links')}
UNION ALL {_network_size_sql('multigraph', MULTIGRAPH, 'hops')}"""

LINE_PROFILES = f"""{DIRECTED}
SELECT line_name, count(*) AS n_stops, count(DISTINCT station_key) AS n_stations,
       arg_min(station_key, seq) AS first_key, arg_max(station_key, seq) AS last_key,
       first_key = last_key AND n_stations > 1 AS is_ring,
       max(dist_km) - min(dist_km) AS length_km, max(gap_km) AS max_gap_km,
       count(DISTINCT station_key) FILTER (num_lines > 1) AS n_interchanges
FROM kept JOIN stations USING (station_key) GROUP BY line_name"""

SHARED_TRACK_LINES = f"""{MAP},
sized AS (SELECT *, count(*) OVER (PARTITION BY line_name) AS n_links FROM line_links)
SELECT one.line_name AS line_a, other.line_name AS line_b, one.n_links AS links_a,
       other.n_links AS links_b, count(*) AS n_shared,
       n_shared / (links_a + links_b - n_shared) AS overlap
FROM sized one JOIN sized other USING (a, b) WHERE line_a < line_b GROUP BY 1, 2, 3, 4"""

DEGREE_DISTRIBUTION = f"""{DIRECTED},
measured AS (
    FROM (SELECT degree, in_degree, out_degree, num_lines FROM degrees)
    UNPIVOT (value FOR measure IN (degree, in_degree, out_degree, num_lines)))
SELECT measure, value, count(*) AS n_stations,
       sum(count(*)) OVER (PARTITION BY measure ORDER BY value DESC)
           / (SELECT count(*) FROM stations) AS share_at_least
FROM measured GROUP BY measure, value"""

NETWORK_GROWTH = f"""{DIRECTED},
dated AS (SELECT *, year({parse_date_sql('opened')}) AS opened_year FROM kept WHERE opened_year IS NOT NULL),
arrivals AS (
    SELECT min(opened_year) AS arrived,
           row_number() OVER (PARTITION BY station_key ORDER BY arrived) AS nth_line,
           row_number() OVER (PARTITION BY line_name ORDER BY arrived) AS nth_station
    FROM dated GROUP BY station_key, line_name),
years AS (
    SELECT opened_year, count(*) FILTER (nth_line = 1) AS new_stations,
           count(*) FILTER (nth_station = 1) AS new_lines,
           count(*) FILTER (nth_line = 2) AS new_interchanges
    FROM (SELECT DISTINCT opened_year FROM dated) LEFT JOIN arrivals ON arrived = opened_year
    GROUP BY opened_year)
SELECT *, (sum(new_stations) OVER so_far)::BIGINT AS total_stations,
       (sum(new_lines) OVER so_far)::BIGINT AS total_lines,
       (sum(new_interchanges) OVER so_far)::BIGINT AS total_interchanges
FROM years WINDOW so_far AS (ORDER BY opened_year)"""
