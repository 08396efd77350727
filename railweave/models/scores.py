"""Regression metrics as aggregate expressions, usable over a whole table or per group."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def regression_scores(label: str, prediction: str) -> list[Column]:
    """Return ``bias``, ``mae``, ``rmse``, ``r2`` and ``correlation``; null on division by zero."""
    error = f"({prediction} - {label})"
    stddev_product = f"stddev_pop({prediction}) * stddev_pop({label})"
    return [
        expr(f"avg({error}) AS bias"),
        expr(f"avg(abs({error})) AS mae"),
        expr(f"sqrt(avg({error} * {error})) AS rmse"),
        expr(f"1 - try_divide(avg({error} * {error}), var_pop({label})) AS r2"),
        expr(
            f"try_divide(covar_pop({prediction}, {label}), {stddev_product}) AS correlation"
        ),
    ]
