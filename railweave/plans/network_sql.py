"""Shared DuckDB SQL expressions and CTEs used by the other ``*_sql`` modules."""

IN_BOX = "lat BETWEEN 28 AND 29.5 AND lon BETWEEN 76.5 AND 78.5"
HAS_NAMES = "station_name <> '' AND line_name <> ''"
IS_COMPLETE = f"{HAS_NAMES} AND stop_no + dist_km + lat + lon IS NOT NULL"


def number(expr: str) -> str:
    """Return SQL that parses a string as a finite double, or null if invalid."""
    decimal_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(trim({expr}) AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{decimal_pattern}') AND isfinite({value}), {value}, NULL)"


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses a ``dd-MM-yyyy`` date string, or null if invalid."""
    matches_format = f"regexp_full_match({expr}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')"
    return f"CASE WHEN {matches_format} AND {expr}[7:] <> '0000' THEN try_strptime({expr}, '%d-%m-%Y') END"


def normalize_whitespace_sql(expr: str) -> str:
    """Return SQL that collapses and trims whitespace."""
    return rf"trim(regexp_replace({expr}, '[\t-\r\x{{85}}\pZ]+', ' ', 'g'))"


def label(name: str) -> str:
    """Return SQL that strips bracketed notes from a name and normalizes whitespace."""
    return normalize_whitespace_sql(rf"regexp_replace({name}, '\[[^\]\n]*\]', '', 'g')")


def key(name: str) -> str:
    """Return SQL that derives the station key (the lowercased label) from a name."""
    return f"lower({label(name)})"


def distance_km_sql(src: str, dst: str) -> str:
    """Return SQL for the haversine distance in km between two rows with ``lat`` and ``lon``."""
    return f"""2 * 6371 * asin(sqrt(least(1,
        sin(radians({dst}.lat - {src}.lat) / 2) ** 2 + cos(radians({src}.lat))
        * cos(radians({dst}.lat)) * sin(radians({dst}.lon - {src}.lon) / 2) ** 2)))"""


def top_k_sql(
    relation: str,
    metric: str,
    k: int,
    direction: str = "DESC",
    ties: str = "station_key",
) -> str:
    """Return a subquery for the top ``k`` rows by ``metric``, with their rank in ``place``."""
    order_by = f"printf('%.11e', {metric}::DOUBLE)::DOUBLE {direction}, {ties}"
    rank_expr = f"row_number() OVER (ORDER BY {order_by})"
    return f"(SELECT {rank_expr} AS place, * FROM {relation} QUALIFY place <= {k})"


def typed(relation: str) -> str:
    """Build the ``typed`` CTE: raw stops with parsed numeric columns and a station key."""
    numeric_columns = ", ".join(
        f"{number(x)} AS {x}" for x in ("stop_no", "dist_km", "lat", "lon")
    )
    station_key = key("station_name")
    return f"typed AS (SELECT * REPLACE ({numeric_columns}), {station_key} AS station_key FROM {relation})"


def network_ctes(condition: str, input_order: str = "row_ord") -> str:
    """Build the ``kept``, ``hops``, ``calls``, ``stations`` and ``edges`` CTEs.

    Only ``typed`` rows matching ``condition`` are included.
    """
    return f"""
kept AS (
    SELECT *, row_number() OVER line AS seq, lead(station_key) OVER line AS next_key,
           lead(dist_km) OVER line - dist_km AS gap_km
    FROM typed WHERE {condition}
    WINDOW line AS (PARTITION BY line_name ORDER BY dist_km NULLS LAST, {input_order})),
hops AS (
    SELECT line_name, seq, station_key AS src, next_key AS dst, gap_km, layout
    FROM kept WHERE next_key IS NOT NULL),
calls AS (SELECT DISTINCT station_key, line_name FROM kept),
stations AS (
    SELECT station_key, first(station_name ORDER BY {input_order}) AS station_name,
           avg(lat) AS lat, avg(lon) AS lon, list_sort(list(DISTINCT line_name)) AS lines,
           count(DISTINCT line_name) AS num_lines, count(*) AS n_stops
    FROM kept GROUP BY station_key),
edges AS (SELECT src, dst, count(*) AS weight FROM hops WHERE src <> dst GROUP BY ALL)"""


def degrees(edges: str) -> str:
    """Build the ``degrees`` CTE: each station's in-, out- and total degree in ``edges``."""
    return f"""
degrees AS (
    SELECT stations.*, coalesce(arriving, 0) AS in_degree, coalesce(leaving, 0) AS out_degree,
           in_degree + out_degree AS degree
    FROM stations
    LEFT JOIN (SELECT dst, count(*) AS arriving FROM {edges} GROUP BY dst) ON dst = station_key
    LEFT JOIN (SELECT src, count(*) AS leaving FROM {edges} GROUP BY src) ON src = station_key)"""


def ranks(edges: str, restart: str = "1 / count(*) OVER ()") -> str:
    """Build the ``ranks`` CTE: PageRank by power iteration over weighted ``edges``."""
    return f"""
shares AS (SELECT src, dst, weight / sum(weight) OVER (PARTITION BY src) AS part FROM {edges}),
iterates(step, station_key, restart, pagerank, change) AS (
    SELECT 0, station_key, {restart}, {restart}, 'inf'::DOUBLE FROM stations
    UNION ALL
    SELECT step + 1, station_key, restart, updated, sum(abs(updated - pagerank)) OVER ()
    FROM (
        SELECT *, coalesce(received, 0) AS inflow,
               inflow + restart * (1 - sum(inflow) OVER ()) AS updated
        FROM iterates LEFT JOIN (
            SELECT dst, 0.9 * sum(pagerank * part) AS received
            FROM iterates JOIN shares ON src = station_key GROUP BY dst) ON dst = station_key
        WHERE change >= 1e-6 * least(1000, (SELECT count(*) FROM stations)))),
ranks AS (SELECT station_key, pagerank FROM iterates QUALIFY step = max(step) OVER ())"""


DIRECTED = (
    f"WITH RECURSIVE {typed('stops')}, {network_ctes(IS_COMPLETE)}, {degrees('edges')}"
)

DIRECTED_RANKED = f"""{DIRECTED}, {ranks('edges')},
ranked AS (SELECT * FROM degrees JOIN ranks USING (station_key))"""

MAP = f"""WITH RECURSIVE {typed('stops')},
{network_ctes(f'{HAS_NAMES} AND stop_no IS NOT NULL AND {IN_BOX}')},
line_links AS (
    SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b, line_name
    FROM hops WHERE src <> dst),
links AS (SELECT DISTINCT a, b FROM line_links),
arcs AS (SELECT a AS src, b AS dst, 1 AS weight FROM links UNION ALL SELECT b, a, 1 FROM links),
{degrees('arcs')},
places AS (SELECT *, out_degree AS n_links FROM degrees)"""

MAP_RANKED = f"""{MAP}, {ranks('arcs')},
ranked AS (SELECT *, {label('station_name')} AS label FROM places JOIN ranks USING (station_key))"""

MULTIGRAPH = f"""WITH RECURSIVE {typed('stops')},
{network_ctes(f'{HAS_NAMES} AND dist_km IS NOT NULL')}, {degrees('hops')}"""
