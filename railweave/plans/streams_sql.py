"""DuckDB SQL for the final results of the jobs in :mod:`railweave.plans.streams`."""

from railweave.operators.changes import STOP_VALUES
from railweave.plans.files_sql import VALIDATED_RECORDS
from railweave.plans.ridership_sql import DAILY_COUNTS
from railweave.plans.updates_sql import IS_VALID, MERGED, register_graph_sql

STREAM_FILE_INGEST = f"""{VALIDATED_RECORDS}
SELECT file_name, n_deliveries, n_bad_files, file_id AS current_file_id,
       count(*) FILTER (status = 'loaded') AS n_loaded,
       count(*) FILTER (status <> 'loaded') AS n_rejected
FROM (SELECT file_name, count(*) AS n_deliveries, count(*) FILTER (NOT is_readable) AS n_bad_files
      FROM files GROUP BY file_name)
LEFT JOIN current_files USING (file_name) LEFT JOIN judged USING (file_id) GROUP BY ALL"""

STREAM_STOP_STATE = f"""{MERGED}
SELECT line_name, stop_no, update_id, make_timestamp(epoch_us(changed_at)) AS changed_at,
       change_kind = 'delete' AS is_deleted, n_updates,
       {', '.join(f'if(is_deleted, NULL, {name}) AS {name}' for name in STOP_VALUES)}
FROM winners"""

STREAM_STATION_DEGREES = f"""{MERGED}
SELECT station_key, degree, in_degree, out_degree, num_lines
FROM ({register_graph_sql('merged')} FROM degrees)"""

STREAM_FEED_HEALTH = f"""
SELECT date_trunc('hour', make_timestamp(epoch_us(changed_at))) AS hour_start,
       count(*) FILTER (is_valid AND change_kind = 'upsert') AS n_upserts,
       count(*) FILTER (is_valid AND change_kind = 'delete') AS n_deletes,
       count(*) FILTER (NOT is_valid) AS n_invalid, count(*) FILTER (delay > 600) AS n_late,
       floor(max(delay))::BIGINT AS max_delay_seconds
FROM (SELECT DISTINCT *, {IS_VALID} AS is_valid,
             (epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS delay
      FROM stop_updates)
GROUP BY hour_start"""

STREAM_DAILY_RIDERSHIP = f"WITH {DAILY_COUNTS} FROM daily"
