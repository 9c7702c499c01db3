"""Linear regression with annual seasonality, fitted to all series in a single aggregation."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    cos,
    count,
    covar_pop,
    expr,
    sin,
    try_divide,
)

from citydesk.functions.dates import month_number

_FEATURES = ("t", "sin", "cos")


def _build_features(month: Column | str) -> dict[str, Column]:
    angle = (F.month(month) - 1) * (2 * math.pi / 12)
    return {"t": month_number(month) / 12 - 2000, "sin": sin(angle), "cos": cos(angle)}


def _determinant(a: str, b: str, c: str) -> Column:
    """Return the determinant of a 3x3 matrix stored as three array columns."""
    return expr(
        f"{a}[0] * ({b}[1] * {c}[2] - {b}[2] * {c}[1])"
        f" - {a}[1] * ({b}[0] * {c}[2] - {b}[2] * {c}[0])"
        f" + {a}[2] * ({b}[0] * {c}[1] - {b}[1] * {c}[0])"
    )


def fit_seasonal_line(
    series: DataFrame, keys: Sequence[str], month: str, target: Column, min_months: int
) -> DataFrame:
    """Fit a linear trend plus an annual harmonic to each series by least squares.

    Returns `n_months`, the `slope` per year, and the predicted `next_value` for `next_month`. One
    aggregation computes the covariances, and Cramer's rule solves the three normal equations.
    Series are dropped if they have fewer than `min_months` months, or fewer than the three distinct
    calendar months needed to fit the harmonic.
    """

    def covariances(name: str) -> Column:
        return array(*(covar_pop(name, term) for term in _FEATURES)).alias(
            f"with_{name}"
        )

    moments = (
        series.withColumns({**_build_features(month), "y": target})
        .groupBy(*keys)
        .agg(
            count("*").alias("n_months"),
            expr(f"bit_count(bit_or(shiftleft(1, month({month}))))").alias(
                "n_calendar_months"
            ),
            add_months(F.max(month), 1).alias("next_month"),
            *(avg(name).alias(f"mean_{name}") for name in (*_FEATURES, "y")),
            *(covariances(name) for name in (*_FEATURES, "y")),
        )
        .where((col("n_months") >= min_months) & (col("n_calendar_months") >= 3))
    )

    def determinant(replaced: str | None) -> Column:
        return _determinant(
            *("with_y" if term == replaced else f"with_{term}" for term in _FEATURES)
        )

    coefs = {
        term: try_divide(determinant(term), determinant(None)) for term in _FEATURES
    }
    next_features = _build_features("next_month")
    effects = (
        coefs[term] * (next_features[term] - col(f"mean_{term}")) for term in _FEATURES
    )
    return moments.select(
        *keys,
        "n_months",
        coefs["t"].alias("slope"),
        "next_month",
        sum(effects, col("mean_y")).alias("next_value"),
    )
