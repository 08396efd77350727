"""DuckDB reference query for the only non-iterative job in :mod:`railweave.plans.connectivity`."""

from railweave.plans.network_sql import MAP

STATION_TRIANGLES = f"""{MAP},
corners AS (
    SELECT one.src AS corner
    FROM arcs one JOIN arcs other USING (src) JOIN links ON a = one.dst AND b = other.dst)
SELECT station_key, n_links, count(corner) AS n_triangles,
       if(n_links < 2, 0, n_triangles / (n_links * (n_links - 1) / 2)) AS clustering
FROM places LEFT JOIN corners ON corner = station_key GROUP BY station_key, n_links"""
