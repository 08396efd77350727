"""DuckDB SQL equivalents of the jobs in :mod:`railweave.plans.files`."""

from railweave.operators.cleaning import STOP_FIELDS
from railweave.plans.network_sql import (
    IS_COMPLETE,
    DIRECTED,
    degrees,
    key,
    network_ctes,
    typed,
)
from railweave.sources.deliveries import HEADER

_RECORD = ",".join(['("(?:[^"]|"")*"|[^",][^,]*|)'] * len(STOP_FIELDS))
_UNQUOTED = ", ".join(
    f"""nullif(if(cells.{x}[1] = '"', replace(cells.{x}[2:-2], '""', '"'), cells.{x}), '') AS {x}"""
    for x in STOP_FIELDS
)
_IF_LOADED = ", ".join(
    f"if(status = 'loaded', typed.{x}, NULL) AS {x}" for x in STOP_FIELDS
)

VALIDATED_RECORDS = rf"""WITH files AS (
    SELECT *, regexp_split_to_array(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n') AS lines,
           coalesce(lines[1] = '{HEADER}', false) AS is_readable
    FROM stop_files),
current_files AS (
    SELECT file_name, file_id FROM files WHERE is_readable
    QUALIFY 1 = row_number() OVER (
        PARTITION BY file_name ORDER BY delivered_at DESC, file_id DESC)),
file_lines AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS raw_text
    FROM files WHERE is_readable),
records AS (
    SELECT file_id, line_no, regexp_full_match(raw_text, '{_RECORD}') AS is_whole, {_UNQUOTED}
    FROM (SELECT *, regexp_extract(raw_text, '^{_RECORD}$', {list(STOP_FIELDS)}) AS cells
          FROM file_lines)
    WHERE line_no > 1 AND raw_text <> ''),
{typed('records')},
judged AS (
    SELECT file_id, line_no,
           CASE WHEN NOT is_whole THEN 'malformed' WHEN {IS_COMPLETE} THEN 'loaded'
                ELSE 'incomplete' END AS status, {_IF_LOADED}
    FROM typed)"""

INGEST_STOP_FILES = f"""{VALIDATED_RECORDS}
FROM judged UNION ALL BY NAME
SELECT file_id, 1 AS line_no, 'bad_file' AS status FROM files WHERE NOT is_readable"""

FILE_NETWORK_DEGREES = f"""{VALIDATED_RECORDS},
{network_ctes(f'{IS_COMPLETE} AND file_id IN (SELECT file_id FROM current_files)', 'file_id, line_no')},
{degrees('edges')}
SELECT station_key, station_name, degree, in_degree, out_degree, num_lines FROM degrees"""

EXPORT_GRAPH = f"""{DIRECTED},
nodes AS (SELECT *, ('0x' || md5(station_key)[:15])::BIGINT AS id FROM stations)
SELECT 'node' AS kind, station_name AS source_label, station_name AS target_label,
       id AS source_id, id AS target_id
FROM nodes
UNION ALL
SELECT 'edge', here.station_name, there.station_name, here.id, there.id
FROM edges JOIN nodes here ON here.station_key = src JOIN nodes there ON there.station_key = dst"""

AUDIT_GRAPH_EXPORT = f"""WITH nodes AS (FROM legacy_nodes WHERE node_id IS NOT NULL),
ends AS (
    FROM (SELECT unnest([source_id, target_id]) AS node_id FROM legacy_edges)
    WHERE node_id IS NOT NULL)
SELECT 'repeated_id' AS problem, node_id, count(*) AS n FROM nodes GROUP BY node_id HAVING n > 1
UNION ALL
SELECT 'conflicting_labels', node_id, count(DISTINCT {key('node_label')}) AS n
FROM nodes WHERE node_label <> '' GROUP BY node_id HAVING n > 1
UNION ALL
SELECT 'missing_label', node_id, count(*) FROM nodes WHERE coalesce(node_label, '') = '' GROUP BY 2
UNION ALL
SELECT 'unused_node', node_id, count(*) FROM nodes ANTI JOIN ends USING (node_id) GROUP BY 2
UNION ALL
SELECT 'unknown_endpoint', node_id, count(*) FROM ends ANTI JOIN nodes USING (node_id) GROUP BY 2
UNION ALL
SELECT 'self_loop', source_id, count(*) FROM legacy_edges WHERE source_id = target_id GROUP BY 2
UNION ALL
SELECT 'null_node_id', NULL, count(*) AS n FROM legacy_nodes WHERE node_id IS NULL HAVING n > 0
UNION ALL
SELECT 'null_endpoint', NULL, count(*) AS n
FROM legacy_edges WHERE source_id IS NULL OR target_id IS NULL HAVING n > 0"""

IMPORT_GRAPH = f"""WITH nodes AS (
    SELECT node_id, min({key('node_label')}) AS station_key
    FROM legacy_nodes WHERE node_label <> '' GROUP BY node_id)
SELECT here.station_key AS src, there.station_key AS dst, count(*) AS weight
FROM legacy_edges
JOIN nodes here ON here.node_id = source_id JOIN nodes there ON there.node_id = target_id
WHERE src <> dst GROUP BY ALL"""
