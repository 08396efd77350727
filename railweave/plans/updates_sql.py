"""DuckDB SQL equivalents of the jobs in :mod:`railweave.plans.updates` that have exact results."""

from railweave.plans.network_sql import (
    IS_COMPLETE,
    degrees,
    network_ctes,
    number,
    typed,
)

VALUES = "station_name, dist_km, opened, layout, lat, lon"
IS_VALID = f"""coalesce(change_kind IN ('upsert', 'delete') AND line_name <> ''
    AND {number('stop_no')} IS NOT NULL, false)"""

MERGED = f"""WITH base AS (
    FROM (SELECT * REPLACE ({number('stop_no')} AS stop_no) FROM stops)
    WHERE line_name <> '' AND stop_no IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY line_name, stop_no ORDER BY row_ord)),
edits AS (
    SELECT DISTINCT * REPLACE ({number('stop_no')} AS stop_no) FROM stop_updates WHERE {IS_VALID}),
winners AS (
    SELECT *, count(*) OVER stop AS n_updates FROM edits
    WINDOW stop AS (PARTITION BY line_name, stop_no)
    QUALIFY 1 = row_number() OVER (stop ORDER BY changed_at DESC, update_id DESC)),
merged AS (
    SELECT line_name, stop_no, {VALUES}, 'base' AS origin, NULL::BIGINT AS update_id
    FROM base ANTI JOIN winners USING (line_name, stop_no)
    UNION ALL
    SELECT line_name, stop_no, {VALUES}, if(row_ord IS NULL, 'inserted', 'updated'), update_id
    FROM winners LEFT JOIN (SELECT line_name, stop_no, row_ord FROM base) USING (line_name, stop_no)
    WHERE change_kind = 'upsert')"""


def register_graph_sql(register_table: str) -> str:
    """Build the ``edges`` and ``degrees`` CTEs for a table keyed by line and stop number."""
    raw_stops_sql = (
        f"(SELECT * REPLACE (stop_no::VARCHAR AS stop_no) FROM {register_table})"
    )
    return f"WITH RECURSIVE {typed(raw_stops_sql)}, {network_ctes(IS_COMPLETE, 'stop_no')}, {degrees('edges')}"


MERGE_STOP_UPDATES = f"{MERGED} FROM merged"

STOP_HISTORY = f"""{MERGED},
events AS (
    SELECT line_name, stop_no, changed_at, change_kind, {VALUES} FROM edits
    QUALIFY update_id = max(update_id) OVER (PARTITION BY line_name, stop_no, changed_at)
    UNION ALL
    SELECT line_name, stop_no, NULL, 'upsert', {VALUES} FROM base)
SELECT line_name, stop_no, count(*) FILTER (change_kind = 'upsert') OVER timeline AS version,
       make_timestamp(epoch_us(changed_at)) AS valid_from,
       lead(valid_from) OVER timeline AS valid_to,
       lead(change_kind) OVER timeline AS ended_by, {VALUES}
FROM events WINDOW timeline AS (PARTITION BY line_name, stop_no ORDER BY changed_at NULLS FIRST)
QUALIFY change_kind = 'upsert'"""

EDGE_CHANGES = f"""{MERGED}
SELECT src, dst, coalesce(earlier.weight, 0) AS weight_before,
       coalesce(later.weight, 0) AS weight_after,
       CASE WHEN weight_before = 0 THEN 'added' WHEN weight_after = 0 THEN 'removed'
            ELSE 'reweighted' END AS status
FROM ({register_graph_sql('base')} FROM edges) earlier
FULL JOIN ({register_graph_sql('merged')} FROM edges) later USING (src, dst)
WHERE weight_before <> weight_after"""
