"""Monthly time series operators. Each series has one row per month, so windows stay small."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    dense_rank,
    desc,
    get,
    inline,
    lead,
    least,
    lit,
    struct,
    year,
)

from citydesk.functions.dates import month_number
from citydesk.functions.numbers import nan_as_null


def measure(name: str) -> Column:
    """Cast a measure column to double, replacing NaN with null."""
    return nan_as_null(col(name).cast("double"))


def unpivot_measures(
    panel: DataFrame, ids: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot the measures into `metric` and `value` columns, keeping rows with null values."""
    cleaned = panel.select(*ids, *(measure(name).alias(name) for name in measures))
    return cleaned.unpivot(list(ids), list(measures), "metric", "value")


def rolling_means(
    panel: DataFrame,
    keys: Sequence[str],
    month: str,
    measures: Sequence[str],
    window_size: int,
) -> DataFrame:
    """Compute each measure's rolling mean over the last `window_size` rows, ignoring nulls.

    Returns `metric`, `value`, `rolling_mean` and `n_values`, the number of values in the mean.
    Measures are unpivoted after the window so that the panel is shuffled and sorted only once.
    """
    window = Window.partitionBy(*keys).orderBy(month).rowsBetween(1 - window_size, 0)
    metric_structs = (
        struct(
            lit(name).alias("metric"),
            measure(name).alias("value"),
            avg(measure(name)).over(window).alias("rolling_mean"),
            count(measure(name)).over(window).cast("int").alias("n_values"),
        )
        for name in measures
    )
    return panel.select(*keys, month, array(*metric_structs).alias("series")).select(
        *keys, month, inline("series")
    )


def year_before(column: str, keys: Sequence[str], month: str) -> Column:
    """Return the series' value exactly twelve calendar months earlier, or null if missing."""
    window = (
        Window.partitionBy(*keys).orderBy(month_number(month)).rangeBetween(-12, -12)
    )
    return F.max(column).over(window)


def find_month_gaps(panel: DataFrame, keys: Sequence[str], month: str) -> DataFrame:
    """Return `gap_start`, `gap_end` and `n_months` for each gap between observed months."""
    next_month = lead(month).over(Window.partitionBy(*keys).orderBy(month))
    return panel.select(
        *keys,
        add_months(month, 1).alias("gap_start"),
        add_months(next_month, -1).alias("gap_end"),
        (month_number(next_month) - month_number(month) - 1).alias("n_months"),
    ).where(col("n_months") > 0)


def assign_recency_slots(
    years: DataFrame, keys: Sequence[str], slots: Sequence[int]
) -> DataFrame:
    """Assign `slots` to each chart's years, newest first. Remaining years reuse the last slot."""
    recency = dense_rank().over(Window.partitionBy(*keys).orderBy(desc("year"))) - 1
    slot = get(lit(list(slots)), least("recency", lit(len(slots) - 1)))
    return years.withColumn("recency", recency).withColumns(
        {"is_newest": col("recency") == 0, "slot": slot}
    )


def median_polish(
    series: DataFrame, keys: Sequence[str], month: str, column: str, n_iterations: int
) -> DataFrame:
    """Decompose each series into `year_effect`, `month_effect` and `residual`.

    Uses Tukey's median polish: each iteration moves the median residual of every year, then of
    every calendar month, into the corresponding effect. The data is repartitioned by series once,
    so the iterations need no further shuffle.
    """
    decomposed = series.repartition(*keys).select(
        "*",
        year(month).alias("_year"),
        F.month(month).alias("_month"),
        lit(0.0).alias("year_effect"),
        lit(0.0).alias("month_effect"),
        col(column).alias("residual"),
    )
    steps = [
        (
            F.median("residual").over(Window.partitionBy(*keys, dimension)),
            {
                effect: col(effect) + col("_median"),
                "residual": col("residual") - col("_median"),
            },
        )
        for dimension, effect in (("_year", "year_effect"), ("_month", "month_effect"))
    ]
    for median, updates in steps * n_iterations:
        decomposed = decomposed.withColumn("_median", median).withColumns(updates)
    return decomposed.drop("_year", "_month", "_median")
