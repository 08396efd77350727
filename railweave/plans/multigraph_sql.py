"""DuckDB SQL equivalents of the jobs in :mod:`railweave.plans.multigraph`."""

from railweave.plans.network_sql import MULTIGRAPH, top_k_sql

_STATION_DEGREES = f"""{MULTIGRAPH},
spellings AS (SELECT DISTINCT station_name, station_key FROM kept),
counted AS (
    SELECT station_key, min(spellings.station_name) AS station_name, degree, in_degree, out_degree
    FROM degrees JOIN spellings USING (station_key) GROUP BY ALL)"""

_RANKED = f"""{_STATION_DEGREES},
increments(station_key, amount) AS (
    SELECT station_key, 0.15::DOUBLE FROM stations
    UNION ALL
    SELECT dst, 0.85 * sum(amount / out_degree)
    FROM increments JOIN degrees USING (station_key) JOIN hops ON src = station_key
    WHERE amount > 1e-4 GROUP BY dst),
ranks AS (
    SELECT station_key, sum(amount) / avg(sum(amount)) OVER () AS pagerank
    FROM increments GROUP BY station_key),
ranked AS (SELECT * FROM counted JOIN ranks USING (station_key)),
entries AS (
    SELECT * EXCLUDE (ranked.station_name) FROM spellings JOIN ranked USING (station_key))"""


def _top_k_positive_sql(
    relation: str, metric: str, k: int, direction: str = "DESC"
) -> str:
    positive_rows = f"(FROM {relation} WHERE {metric} > 0)"
    return top_k_sql(positive_rows, metric, k, direction, "station_key, station_name")


def _sections_sql(relation: str) -> str:
    return "\nUNION ALL\n".join(
        f"""SELECT '{section}' AS section, place, station_key, station_name, {metric}::DOUBLE AS value
        FROM {_top_k_positive_sql(relation, metric, k, direction)}"""
        for section, metric, k, direction in [
            ("busiest", "degree", 10, "DESC"),
            ("least_connected", "degree", 10, "ASC"),
            ("pagerank", "pagerank", 15, "DESC"),
            ("in_degree", "in_degree", 5, "DESC"),
            ("out_degree", "out_degree", 5, "DESC"),
        ]
    )


MULTIGRAPH_EDGES = f"{_STATION_DEGREES} SELECT src, dst, 1::BIGINT AS weight FROM hops"

MULTIGRAPH_DEGREES = f"""{_STATION_DEGREES}
SELECT station_key, degree, in_degree, out_degree FROM degrees WHERE degree > 0"""

METRICS_BY_ALIAS = f"""{_STATION_DEGREES}
SELECT spellings.station_name, station_key, degree, in_degree, out_degree
FROM spellings JOIN degrees USING (station_key) WHERE degree > 0"""

ISOLATED_VERTICES = (
    f"{_STATION_DEGREES} SELECT station_key, station_name FROM counted WHERE degree = 0"
)

TOP_IN_DEGREE = f"""{_STATION_DEGREES}
SELECT place, station_key, station_name, in_degree
FROM {_top_k_positive_sql('counted', 'in_degree', 5)}"""

TOP_OUT_DEGREE = f"""{_STATION_DEGREES}
SELECT place, station_key, station_name, out_degree
FROM {_top_k_positive_sql('counted', 'out_degree', 5)}"""

PAGERANK_MULTIGRAPH = f"{_RANKED} SELECT * FROM ranks"

MULTIGRAPH_LEADERS = f"{_RANKED} {_sections_sql('ranked')}"

MULTIGRAPH_REPORT = f"""{_RANKED}
SELECT section, station_name, station_key, place, value FROM ({_sections_sql('entries')})
UNION ALL SELECT 'degree', station_name, station_key, NULL, degree FROM entries WHERE degree > 0
UNION ALL SELECT 'isolated', station_name, station_key, NULL, 0 FROM counted WHERE degree = 0"""
