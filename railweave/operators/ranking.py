"""Top-k rankings with deterministic tie-breaking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    isnan,
    lit,
    nanvl,
    row_number,
)
from pyspark.sql.types import DoubleType

from railweave.functions.parsing import significant

# Values whose relative difference exceeds this cannot tie when rounded to 12 significant digits.
_NO_TIE = 1e-10


def top_k(
    df: DataFrame,
    score_col: str,
    k: int,
    ties: Sequence[str] = ("station_key",),
    lowest: bool = False,
) -> DataFrame:
    """Return the ``k`` rows with the highest (or lowest) ``score_col``.

    The 1-based rank is prepended as ``place``. Floats are compared to 12 significant digits, and
    ties are broken by the ``ties`` columns in ascending order. Each task keeps its local top
    ``k``; only the final ``k`` rows pass through the window.
    """
    is_float = isinstance(df.schema[score_col].dataType, DoubleType)
    df = _prefilter_top_k(df, score_col, k, lowest) if is_float else df
    scored = df.withColumn(
        "_score", significant(col(score_col)) if is_float else col(score_col)
    )
    order_cols = [asc("_score") if lowest else desc("_score"), *ties]
    rank = row_number().over(Window.orderBy(*order_cols)).cast("long")
    return scored.orderBy(*order_cols).limit(k).select(rank.alias("place"), *df.columns)


def argmax_sql(size: str, key: str = "station_key") -> str:
    """Return a SQL aggregate for the ``key`` with the greatest ``size`` (smallest key on ties)."""
    return f"min(struct(-{size}, {key})).{key}"


def _prefilter_top_k(df: DataFrame, score_col: str, k: int, lowest: bool) -> DataFrame:
    """Drop rows that cannot be in the top ``k``; a second scan is cheaper than rounding them."""
    score = -col(score_col) if lowest else col(score_col)
    scores = df.select(score.alias("_value")).filter(~isnan("_value"))
    kth_score = F.min("_value")
    top_scores = scores.orderBy(desc("_value")).limit(k)
    threshold = top_scores.agg(
        nanvl(kth_score - F.abs(kth_score) * _NO_TIE, kth_score)
    ).scalar()
    return df.filter(coalesce(score >= threshold, lit(True)))
