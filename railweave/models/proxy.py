"""A synthetic traffic target for networks that have no passenger counts.

The target is a function of the model's own features plus noise. It exercises the modelling workflow
but says nothing about real ridership.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from railweave.functions.hashing import normal_draw


@dataclass(frozen=True)
class ProxyFormula:
    """Proxy parameters in passengers per day: base, scaled-feature weights, noise and floor."""

    base: float = 30000
    degree_weight: float = 55000
    pagerank_weight: float = 90000
    lines_weight: float = 35000
    noise_deviation: float = 1200
    floor: float = 5000
    seed: int = 42


# Minimum divisor when scaling each feature, to avoid division by zero on a network with no edges.
SCALING_FLOORS = {"degree": 1.0, "pagerank": 1e-9, "num_lines": 1.0}


def scale_by_max(df: DataFrame, min_divisors: Mapping[str, float]) -> DataFrame:
    """Add ``<column>_scaled``: each column divided by the larger of its max and minimum divisor."""
    maxima = df.agg(*[F.max(name).alias(name) for name in min_divisors]).first()
    return df.withColumns(
        {
            f"{name}_scaled": col(name) / max(maxima[name] or 0, min_divisor)
            for name, min_divisor in min_divisors.items()
        }
    )


def with_traffic_proxy(
    metrics: DataFrame, formula: ProxyFormula = ProxyFormula()
) -> DataFrame:
    """Add the scaled features, ``base_traffic``, ``noise`` and ``passenger_traffic_proxy``."""
    scaled = scale_by_max(metrics, SCALING_FLOORS)
    scaled = scaled.withColumnRenamed("num_lines_scaled", "lines_scaled")
    base_traffic = (
        formula.base
        + formula.degree_weight * col("degree_scaled")
        + formula.pagerank_weight * col("pagerank_scaled")
        + formula.lines_weight * col("lines_scaled")
    )
    noise = formula.noise_deviation * normal_draw("station_key", formula.seed)
    proxy = greatest(expr("base_traffic + noise"), lit(float(formula.floor)))
    components = scaled.withColumns({"base_traffic": base_traffic, "noise": noise})
    return components.withColumn("passenger_traffic_proxy", proxy)
