"""DuckDB SQL equivalents of the jobs in :mod:`railweave.plans.directed`."""

from railweave.plans.network_sql import DIRECTED, DIRECTED_RANKED, top_k_sql

CONSECUTIVE_HOPS = f"{DIRECTED} SELECT line_name, seq, src, dst, gap_km FROM hops"

DIRECTED_EDGES = f"{DIRECTED} SELECT * FROM edges"

STATION_DEGREES = f"""{DIRECTED}
SELECT station_key, degree, in_degree, out_degree, degree = 0 AS is_isolated FROM degrees"""

BUSIEST_STATIONS = f"""{DIRECTED}
SELECT place, station_key, station_name, degree FROM {top_k_sql('degrees', 'degree', 10)}"""

LEAST_CONNECTED = f"""{DIRECTED}
SELECT place, station_key, station_name, degree FROM {top_k_sql('degrees', 'degree', 10, 'ASC')}"""

ISOLATED_STATIONS = (
    f"{DIRECTED} SELECT station_key, station_name FROM degrees WHERE degree = 0"
)

PAGERANK_DIRECTED = f"{DIRECTED_RANKED} SELECT * FROM ranks"

TOP_PAGERANK = f"""{DIRECTED_RANKED}
SELECT place, station_key, station_name, pagerank FROM {top_k_sql('ranked', 'pagerank', 10)}"""

STATION_METRICS = f"""{DIRECTED_RANKED}
SELECT station_key, station_name, degree, in_degree, out_degree, pagerank, num_lines FROM ranked"""

STATION_RANKING_REPORT = f"""{DIRECTED_RANKED}
SELECT 'top_pagerank' AS section, place, station_key, station_name, pagerank AS value
FROM {top_k_sql('ranked', 'pagerank', 10)}
UNION ALL
SELECT 'busiest', place, station_key, station_name, degree FROM {top_k_sql('degrees', 'degree', 10)}
UNION ALL
SELECT 'least_connected', place, station_key, station_name, degree
FROM {top_k_sql('degrees', 'degree', 10, 'ASC')}
UNION ALL
SELECT 'isolated', row_number() OVER (ORDER BY station_key), station_key, station_name, 0
FROM degrees WHERE degree = 0"""

CONNECTIVITY_MAP_LAYERS = f"""{DIRECTED_RANKED}
SELECT 'point' AS layer, station_key AS src, station_key AS dst, lon AS lon1, lat AS lat1,
       lon AS lon2, lat AS lat2, pagerank, 180 + 15000 * pagerank AS marker_size
FROM ranked
UNION ALL
SELECT 'segment', src, dst, here.lon, here.lat, there.lon, there.lat, NULL, NULL
FROM edges
JOIN stations here ON here.station_key = src JOIN stations there ON there.station_key = dst"""
