"""DuckDB SQL equivalents of the jobs in :mod:`railweave.plans.traffic` that need no model."""

from railweave.plans.network_sql import DIRECTED, DIRECTED_RANKED


def _ticket(salt: str) -> str:
    return f"('0x' || md5('42:{salt}:' || station_key)[:15])::BIGINT"


BASE_TRAFFIC = f"""{DIRECTED_RANKED},
traffic AS (
    SELECT station_key, degree / greatest(max(degree) OVER (), 1) AS degree_scaled,
           pagerank / greatest(max(pagerank) OVER (), 1e-9) AS pagerank_scaled,
           num_lines / greatest(max(num_lines) OVER (), 1) AS lines_scaled,
           30000 + 55000 * degree_scaled + 90000 * pagerank_scaled + 35000 * lines_scaled
               AS base_traffic
    FROM ranked)"""

TRAFFIC_PROXY = f"""{BASE_TRAFFIC}
SELECT *, 1200 * sqrt(-2 * ln(({_ticket('radius')} + 1) / 2 ** 60))
               * cos(2 * pi() * ({_ticket('angle')} + 1) / 2 ** 60) AS noise,
       greatest(5000, base_traffic + noise) AS passenger_traffic_proxy
FROM traffic"""

HOLDOUT_SPLIT = f"""{DIRECTED}
SELECT station_key,
       if(row_number() OVER (ORDER BY {_ticket('holdout')}) <= ceil(count(*) OVER () / 4),
          'test', 'train') AS split
FROM stations"""

KFOLD_ASSIGNMENT = f"""{DIRECTED}
SELECT station_key, (row_number() OVER (ORDER BY {_ticket('folds')}) - 1) % 5 AS fold
FROM stations QUALIFY count(*) OVER () >= 2"""
