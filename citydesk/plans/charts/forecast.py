"""A twelve-month forecast of request volume, backtested on the most recent year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    months_between,
    sequence,
    struct,
    try_element_at,
)

from citydesk.functions.dates import local_time, month_start
from citydesk.functions.text import fill_null
from citydesk.operators.forecasting import forecast_counts
from citydesk.operators.topics import tag
from citydesk.settings import CHART_START
from citydesk.sources.datasets import REQUESTS
from citydesk.sources.tables import InputTables
from citydesk.storage import materialize

TEST_MONTHS = 12

_SERIES_KEYS = ["topic", "district"]


def _district_monthly_counts(tables: InputTables) -> DataFrame:
    """Return the `actual` count per complete month for each series that has training data."""
    time = col(REQUESTS.dated_by)
    requests = tables.read(REQUESTS.name).where(time >= local_time(CHART_START))
    cutoff = lit(requests.agg(month_start(F.max(time))).first()[0]).cast("date")
    is_training = col("month_start") < add_months(cutoff, -TEST_MONTHS)
    counts = (
        tag(
            *tables.with_topics(
                REQUESTS, requests.where(time < cutoff), trend_only=True
            )
        )
        .groupBy(
            "topic",
            fill_null("police_district", "N/A").alias("district"),
            month_start(time).alias("month_start"),
        )
        .count()
    )
    series = counts.groupBy(*_SERIES_KEYS).agg(
        map_from_entries(collect_list(struct("month_start", "count"))).alias("counts"),
        bool_or(is_training).alias("has_training"),
    )
    n_months = months_between(cutoff, lit(CHART_START)).cast("int")
    return (
        series.where("has_training")
        .withColumn("step", explode(sequence(lit(0), n_months - 1)))
        .withColumn("month_start", add_months(lit(CHART_START), "step"))
        .select(
            *_SERIES_KEYS,
            "month_start",
            try_element_at("counts", "month_start").alias("actual"),
            try_element_at("counts", add_months("month_start", -12)).alias(
                "year_before"
            ),
            is_training.alias("is_training"),
        )
        .fillna(0)
    )


def forecast_monthly_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast each request topic per police district for the last twelve complete months.

    The model is trained only on earlier months. `actual` is the observed count, and `year_before`
    is the seasonal naive baseline.
    """
    monthly_counts = materialize(
        _district_monthly_counts(InputTables(spark, input_dir))
    )
    forecasts = forecast_counts(monthly_counts, pool="topic", member="district")
    return forecasts.select(
        *_SERIES_KEYS, "month_start", "actual", "year_before", "forecast"
    )
