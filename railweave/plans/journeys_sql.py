"""DuckDB SQL equivalents of some non-approximate jobs in :mod:`railweave.plans.journeys`."""

from railweave.plans.network_sql import MAP, distance_km_sql, ranks, top_k_sql

NEAREST_WALK_TRANSFER = f"""{MAP}
SELECT here.station_key, there.station_key AS other_key,
       floor(1000 * {distance_km_sql('here', 'there')} + 0.5)::BIGINT AS metres
FROM stations here JOIN stations there ON there.lat BETWEEN here.lat - 0.005 AND here.lat + 0.005
WHERE metres <= 500 AND NOT list_has_any(here.lines, there.lines)
QUALIFY 1 = row_number() OVER (PARTITION BY here.station_key ORDER BY metres, other_key)"""

PERSONALIZED_PAGERANK = f"""{MAP},
hub AS (SELECT station_key FROM {top_k_sql('places', 'n_links', 1)}),
{ranks('arcs', '(station_key = (FROM hub))::DOUBLE')}
SELECT * FROM ranks"""
