"""Forecasts of monthly counts, fitted for all series at once.

Each window partition covers a single series, so its size is bounded by the number of months.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    isnotnull,
    lag,
    lit,
    month,
    size,
    sort_array,
    try_divide,
    when,
)

from citydesk.functions.dates import month_number

# Credibility weights: the approximate row count at which the data carries as much weight as the
# prior of no growth, no seasonality, and no difference between a series and its pool.
POOL_GROWTH_PRIOR_ROWS = 50
POOL_SEASON_PRIOR_ROWS = 10
SERIES_GROWTH_PRIOR_ROWS = 20_000
SERIES_SEASON_PRIOR_ROWS = 3_000

# A month is an outlier (e.g. a bulk import) if it exceeds both the surrounding months and the same
# calendar month of all other years by this factor plus this many rows.
OUTLIER_FACTOR = 4
OUTLIER_MARGIN_ROWS = 10


def _training_sum(value: Column, window: WindowSpec) -> Column:
    """Sum `value` over the training months in a window."""
    return F.sum(when(col("is_training"), value).otherwise(0)).over(window)


def _with_observations(monthly_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `observed`, the outlier-adjusted training counts. The model uses no other counts.

    A peak that recurs in another year is kept, however high. An outlier is replaced by the median
    of the same calendar month in other years, falling back to the rolling median.
    """
    training_count = when(col("is_training"), col("actual")).otherwise(0)
    positive_count = when(training_count > 0, training_count)
    rolling_window = Window.partitionBy(*keys).orderBy("month_start").rowsBetween(-6, 6)
    season_window = Window.partitionBy(*keys, month("month_start"))

    def lower_median(sorted_values: Column) -> Column:
        return get(sorted_values, ((size(sorted_values) - 1) / 2).cast("int"))

    # Only a calendar month's highest count can be an outlier, so drop it to get the other years.
    other_years = F.slice("years", 1, greatest(size("years") - 1, lit(0)))
    rolling_median = lower_median(col("around"))
    baseline = greatest(rolling_median, array_max(other_years))
    is_outlier = training_count > baseline * OUTLIER_FACTOR + OUTLIER_MARGIN_ROWS
    observed = when(
        is_outlier, coalesce(lower_median(other_years), rolling_median)
    ).otherwise(training_count)
    reference_columns = {
        name: sort_array(collect_list(positive_count).over(window))
        for name, window in (("around", rolling_window), ("years", season_window))
    }
    return (
        monthly_counts.withColumns(reference_columns)
        .withColumn("observed", observed)
        .drop(*reference_columns)
    )


def _with_seasonality(df: DataFrame, keys: Sequence[str], prior_rows: int) -> DataFrame:
    """Scale `expected` to each series' training total, then apply a monthly seasonal factor."""
    observed = col("observed")
    expected = col("expected")
    by_series = Window.partitionBy(*keys)
    by_season = Window.partitionBy(*keys, month("month_start"))
    level = _training_sum(observed, by_series) / _training_sum(expected, by_series)
    factor = (_training_sum(observed, by_season) + prior_rows) / (
        _training_sum(expected, by_season) + prior_rows
    )
    return df.withColumn("expected", expected * level).withColumn(
        "expected", expected * factor
    )


def _with_growth(df: DataFrame, keys: Sequence[str], prior_rows: int) -> DataFrame:
    """Adjust `expected` for residual year-over-year growth.

    Growth is measured between the same months of consecutive years to avoid seasonal bias.
    """
    by_series = Window.partitionBy(*keys)
    lagged = {
        f"{name}_before": lag(name, 12).over(by_series.orderBy("month_start"))
        for name in ("observed", "expected")
    }

    def sum_paired_months(name: str) -> Column:
        return _training_sum(
            when(isnotnull("observed_before"), col(name)).otherwise(0), by_series
        )

    explained = coalesce(
        try_divide(sum_paired_months("expected"), sum_paired_months("expected_before")),
        lit(1),
    )
    predicted = sum_paired_months("observed_before") * explained
    residual_growth = (sum_paired_months("observed") + prior_rows) / (
        predicted + prior_rows
    )
    year_offset = (
        month_number("month_start") - F.max(month_number("month_start")).over(by_series)
    ) / 12
    adjusted = col("expected") * F.pow(residual_growth, year_offset)
    return df.withColumns(lagged).withColumn("expected", adjusted).drop(*lagged)


def _fit_pool_curves(monthly_counts: DataFrame, pool: str) -> DataFrame:
    """Fit each pool's `expected` monthly total, starting from its first non-zero month."""
    has_started = (
        F.max("observed").over(Window.partitionBy(pool).orderBy("month_start")) > 0
    )
    totals = (
        monthly_counts.groupBy(pool, "month_start", "is_training")
        .agg(F.sum("observed").alias("observed"), lit(1.0).alias("expected"))
        .withColumn("has_begun", has_started)
        .where("has_begun")
    )
    curves = _with_seasonality(
        _with_growth(totals, [pool], POOL_GROWTH_PRIOR_ROWS),
        [pool],
        POOL_SEASON_PRIOR_ROWS,
    )
    return curves.select(pool, "month_start", "expected")


def forecast_counts(monthly_counts: DataFrame, pool: str, member: str) -> DataFrame:
    """Return the non-training months with a `forecast` based on level, growth and seasonality.

    `monthly_counts` holds gapless series with `pool`, `member`, `month_start`, the count `actual`
    and `is_training`; each needs a positive training count. Low-volume series are mostly noise, so
    growth and seasonality are fitted on pool totals. Each member's estimates are shrunk towards
    its pool's, deviating only as far as its own data supports.
    """
    keys = [pool, member]
    monthly_counts = _with_observations(monthly_counts, keys)
    series = monthly_counts.join(
        _fit_pool_curves(monthly_counts, pool), [pool, "month_start"]
    )
    fitted = _with_seasonality(
        _with_growth(series, keys, SERIES_GROWTH_PRIOR_ROWS),
        keys,
        SERIES_SEASON_PRIOR_ROWS,
    )
    forecasts = fitted.where(~col("is_training")).drop("is_training", "observed")
    return forecasts.withColumnRenamed("expected", "forecast")
