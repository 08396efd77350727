"""DuckDB SQL equivalents of the jobs in :mod:`railweave.plans.quality`."""

from railweave.operators.cleaning import NUMERIC_FIELDS, STOP_FIELDS
from railweave.plans.network_sql import (
    DIRECTED,
    IN_BOX,
    MAP,
    MULTIGRAPH,
    HAS_NAMES,
    parse_date_sql,
    distance_km_sql,
    number,
    normalize_whitespace_sql,
    typed,
)
from railweave.plans.register_sql import COERCE_NUMERIC, STATION_KEYS


def _column_profile_sql(field: str) -> str:
    numeric_expr = number(field) if field in NUMERIC_FIELDS else "NULL::DOUBLE"
    parsed_expr = (
        numeric_expr
        if field in NUMERIC_FIELDS
        else parse_date_sql(field) if field == "opened" else "1"
    )
    return f"""
SELECT '{field}' AS column_name, (SELECT count(*) FROM stops) - count(*) AS n_missing,
       count(*) AS n_present, count(DISTINCT {field}) AS n_distinct,
       max(length({field})) AS max_length, count(*) - count({parsed_expr}) AS n_invalid,
       min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value
FROM stops WHERE {field} <> ''"""


STOP_COLUMN_PROFILE = "\nUNION ALL".join(map(_column_profile_sql, STOP_FIELDS))

LINE_SEQUENCE_AUDIT = f"""{DIRECTED},
steps AS (
    SELECT *, lead(stop_no) OVER (PARTITION BY line_name ORDER BY seq) AS next_no,
           lead(stop_no) OVER (PARTITION BY line_name ORDER BY stop_no) AS higher_no
    FROM kept)
SELECT line_name, count(*) AS n_stops, count(*) - count(DISTINCT stop_no) AS n_repeated,
       count(*) FILTER (gap_km = 0) AS n_tied, count(*) FILTER (next_no < stop_no) AS n_backwards,
       count(*) FILTER (higher_no - stop_no > 1) AS n_gaps
FROM steps GROUP BY line_name HAVING n_repeated + n_tied + n_backwards + n_gaps > 0"""

CHANGE_NOTE_AUDIT = rf"""WITH {typed('stops')},
named AS (SELECT *, lower({normalize_whitespace_sql('line_name')}) AS own_line FROM typed WHERE {HAS_NAMES}),
notes AS (
    SELECT row_ord, station_key,
           unnest(regexp_extract_all(station_name, '\[([^\]\n]*)\]', 1)) AS note
    FROM named),
items AS (
    SELECT row_ord, station_key, unnest(string_split(lower({normalize_whitespace_sql('note')})[8:], ',')) AS item
    FROM notes WHERE lower({normalize_whitespace_sql('note')}) LIKE 'change:%'),
claims AS (
    SELECT station_key, trim(item) AS named_line, count(DISTINCT row_ord) AS n_rows
    FROM items WHERE trim(item) <> '' GROUP BY ALL)
SELECT station_key, named_line,
       CASE WHEN (station_key, named_line) IN (SELECT (station_key, own_line) FROM named)
                THEN 'confirmed'
            WHEN named_line IN (SELECT own_line FROM named) THEN 'not_served'
            ELSE 'unknown_line' END AS status,
       n_rows
FROM claims"""

_BEFORE_NOTE = r"regexp_replace(station_key, '\[?change:.*', '')"
_WITHOUT_REMARKS = rf"regexp_replace({_BEFORE_NOTE}, '\(.*?\)', '', 'g')"

SPLIT_STATION_GROUPS = f"""{DIRECTED}
SELECT station_key, {normalize_whitespace_sql(_WITHOUT_REMARKS)} AS base_key,
       first(station_key) OVER (family ORDER BY n_stops DESC, station_key) AS main_key, n_stops,
       count(*) OVER family AS group_size,
       list_unique(flatten(list(lines) OVER family))::BIGINT AS group_lines
FROM stations WHERE base_key <> ''
WINDOW family AS (PARTITION BY base_key) QUALIFY group_size > 1"""

SIMILAR_STATION_NAMES = f"""{MAP}
SELECT here.station_key AS key_a, there.station_key AS key_b,
       floor(1000 * {distance_km_sql('here', 'there')} + 0.5)::BIGINT AS metres
FROM stations here JOIN stations there
  ON there.lat BETWEEN here.lat - 0.003 AND here.lat + 0.003
  AND here.station_key < there.station_key
WHERE metres <= 300 AND list_bool_or([
    key_a[:i] = key_b[:i]
    AND (key_a[i + 2:] IN (key_b[i + 1:], key_b[i + 2:]) OR key_a[i + 1:] = key_b[i + 2:])
    FOR i IN range(length(key_a) + 1)])"""

SUSPECT_COORDINATES = f"""{DIRECTED},
inside AS (SELECT * FROM kept WHERE {IN_BOX}),
strays AS (
    SELECT here.row_ord
    FROM (SELECT *, seq + unnest([-1, 1]) AS beside FROM inside) here
    JOIN inside there ON there.line_name = here.line_name AND there.seq = here.beside
    WHERE {distance_km_sql('here', 'there')} - abs(here.dist_km - there.dist_km) > 1
    GROUP BY here.row_ord HAVING count(*) = 2)
SELECT row_ord, station_key, NOT ({IN_BOX}) AS outside_box,
       count(DISTINCT station_key) OVER (PARTITION BY lat, lon) >= 3 AS shared_point,
       row_ord IN (FROM strays) AS off_route
FROM kept QUALIFY outside_box OR shared_point OR off_route"""

REPAIR_COORDINATES = f"""{MULTIGRAPH},
good AS (SELECT * FROM kept WHERE {IN_BOX}),
flanked AS (
    SELECT lost.row_ord, a.lat AS lat_a, a.lon AS lon_a, b.lat AS lat_b, b.lon AS lon_b,
           if(a.dist_km = b.dist_km, 0.5, (lost.dist_km - a.dist_km) / (b.dist_km - a.dist_km)) AS t
    FROM (FROM kept ANTI JOIN good USING (row_ord)) lost
    ASOF LEFT JOIN good a ON a.line_name = lost.line_name AND a.seq < lost.seq
    ASOF LEFT JOIN good b ON b.line_name = lost.line_name AND b.seq > lost.seq)
SELECT row_ord,
       ['none', 'copied', 'interpolated'][1 + list_count([lat_a, lat_b])] AS method,
       coalesce(lat_a + t * (lat_b - lat_a), lat_a, lat_b) AS lat,
       coalesce(lon_a + t * (lon_b - lon_a), lon_a, lon_b) AS lon
FROM flanked"""

CORRECTED_REGISTER = f"""
WITH RECURSIVE named AS MATERIALIZED (
    SELECT * EXCLUDE (n_rows) FROM ({COERCE_NUMERIC}) JOIN ({STATION_KEYS}) USING (station_name)
    WHERE line_name <> '' AND dist_km IS NOT NULL
), merges AS MATERIALIZED (
    SELECT station_key AS a, main_key AS b FROM ({SPLIT_STATION_GROUPS})
    UNION
    SELECT key_a, key_b FROM ({SIMILAR_STATION_NAMES})
    WHERE regexp_replace(key_a, '[^0-9]', '', 'g') = regexp_replace(key_b, '[^0-9]', '', 'g')
), uses AS (
    SELECT station_key AS other, count(*) AS n, arg_min(label, row_ord) AS label
    FROM named GROUP BY ALL
), reached(station_key, other) AS (
    SELECT other, other FROM uses
    UNION
    SELECT station_key, b FROM reached JOIN (FROM merges UNION SELECT b, a FROM merges) ON other = a
), mains AS (
    SELECT station_key, other AS main_key, label AS main_name FROM reached JOIN uses USING (other)
    QUALIFY row_number() OVER (PARTITION BY station_key ORDER BY n DESC, other) = 1
)
SELECT row_ord, stop_no, main_name AS station_name, dist_km, line_name, opened, layout,
       if(fix.method IS NULL, named.lat, fix.lat) AS lat,
       if(fix.method IS NULL, named.lon, fix.lon) AS lon,
       main_key AS station_key, coalesce(fix.method, 'given') AS method,
       count(*) OVER (PARTITION BY main_key, line_name, dist_km) AS n_rows
FROM named JOIN mains USING (station_key) LEFT JOIN ({REPAIR_COORDINATES}) fix USING (row_ord)
QUALIFY row_ord = min(row_ord) OVER (PARTITION BY main_key, line_name, dist_km)"""
