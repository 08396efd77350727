"""DuckDB SQL equivalents of the jobs in :mod:`railweave.plans.register`."""

from railweave.plans.network_sql import (
    DIRECTED,
    IN_BOX,
    MAP,
    HAS_NAMES,
    key,
    label,
    typed,
)

_FIELDS = "row_ord, stop_no, station_name, dist_km, line_name, opened, layout, lat, lon"

COERCE_NUMERIC = f"WITH {typed('stops')} SELECT {_FIELDS} FROM typed"

CLEAN_STOPS = f"{DIRECTED} SELECT {_FIELDS} FROM kept"

WITHIN_BOUNDS = f"{MAP} SELECT {_FIELDS} FROM kept"

REJECTED_STOPS = f"""WITH {typed('stops')}
SELECT row_ord,
       concat_ws(',', if(stop_no IS NULL, 'stop_no', NULL),
                 if(station_name <> '', NULL, 'station_name'), if(dist_km IS NULL, 'dist_km', NULL),
                 if(line_name <> '', NULL, 'line_name'),
                 if(lat IS NULL, 'lat', NULL), if(lon IS NULL, 'lon', NULL),
                 if(lat + lon IS NOT NULL AND NOT ({IN_BOX}), 'outside_box', NULL)) AS problems,
       problems = 'outside_box' AS in_directed,
       problems = 'dist_km' AS in_undirected,
       NOT regexp_matches(problems, 'station_name|dist_km|line_name') AS in_multigraph
FROM typed WHERE problems <> ''"""

STATION_KEYS = f"""
SELECT station_name, {label('station_name')} AS label, {key('station_name')} AS station_key,
       count(*) AS n_rows
FROM stops WHERE station_name <> '' GROUP BY station_name"""

STATION_ALIASES = f"""WITH {typed('stops')}
SELECT station_name, station_key, ('0x' || md5(station_key)[:15])::BIGINT AS vertex_id,
       count(*) OVER (PARTITION BY station_key) AS n_spellings
FROM (SELECT DISTINCT station_name, station_key FROM typed WHERE {HAS_NAMES} AND dist_km IS NOT NULL)"""

RESOLVE_STATIONS = f"{DIRECTED} SELECT * FROM stations"
