"""Supporting reports for the trend charts: neighborhood breakdowns, trends and restatements."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lag,
    to_date,
    try_divide,
    when,
    year,
)

from citydesk.functions.dates import local_time, month_start
from citydesk.functions.labels import neighborhood_key
from citydesk.functions.windows import is_within_month_end_cutoff
from citydesk.operators.frames import union_with_label
from citydesk.operators.matrices import pivot_by_year
from citydesk.operators.periods import DAYS, MONTHS, PeriodCounter, fill_empty_periods
from citydesk.operators.series import assign_recency_slots
from citydesk.operators.topics import tag
from citydesk.plans.charts.trends import INCIDENT_CHARTS, REQUEST_CHARTS, TrendCharts
from citydesk.settings import CHART_START, RUN_DATE
from citydesk.sources.datasets import PERMITS, REQUESTS, RULE_BASED_DATASETS
from citydesk.sources.tables import InputTables

# A day triggers an alert if its count differs from the mean of the previous BASELINE_DAYS by more
# than a factor of ALERT_FACTOR, unless both are below ALERT_MIN_ROWS rows per day.
BASELINE_DAYS = 28
ALERT_FACTOR = 2
ALERT_MIN_ROWS = 10

# Days after first publication at which a monthly total is recounted.
RESTATEMENT_DAYS = 30


def series_recency_slots(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the total, recency and line style of each year on the request and incident charts."""
    tables = InputTables(spark, input_dir)

    def build_lines(charts: TrendCharts) -> DataFrame:
        yearly_counts = (
            charts.monthly_counts(tables, run_date)
            .groupBy("topic", year("month_start").alias("year"))
            .agg(F.sum("n_rows").alias("n_rows"))
        )
        return assign_recency_slots(yearly_counts, ["topic"], charts.line_slots)

    chart_specs = (REQUEST_CHARTS, INCIDENT_CHARTS)
    return union_with_label(
        "dataset", {spec.dataset.name: build_lines(spec) for spec in chart_specs}
    )


def neighborhood_year_matrix(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Break each request trend chart down into one month-by-year matrix per neighborhood."""
    tables = InputTables(spark, input_dir)
    requests = tables.read(REQUESTS.name)
    time = col(REQUESTS.dated_by)
    cutoff = requests.agg(month_start(F.max(time)).cast("timestamp_ntz")).scalar()
    next_year_start = local_time(date(run_date.year + 1, 1, 1))
    in_range = (
        (time >= local_time(CHART_START)) & (time < next_year_start) & (time < cutoff)
    )
    counts = (
        tag(*tables.with_topics(REQUESTS, requests.where(in_range), trend_only=True))
        .groupBy(
            "topic",
            neighborhood_key(REQUESTS.neighborhood).alias("neighborhood"),
            month_start(time).alias("month_start"),
        )
        .count()
    )
    years = range(CHART_START.year, run_date.year + 1)
    return pivot_by_year(
        counts, ["topic", "neighborhood"], "month_start", "count", years, prefix="y"
    )


def topic_year_over_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute year-over-year, year-to-date and rolling metrics per topic and complete month."""
    tables = InputTables(spark, input_dir)
    dataset_counts = {}
    for dataset in RULE_BASED_DATASETS:
        df, topics = tables.with_topics(dataset)
        dataset_counts[dataset.name] = PeriodCounter(topics, dataset.dated_by).count(df)
    keys = ["dataset", "topic"]
    monthly_counts = fill_empty_periods(
        union_with_label("dataset", dataset_counts), keys, MONTHS
    )
    series_window = Window.partitionBy(*keys).orderBy("period")
    ytd_window = Window.partitionBy(*keys, year("period")).orderBy("period")
    n_prior_year = lag("n_rows", 12).over(series_window)
    return monthly_counts.where(col("period") < col("newest_period")).select(
        *keys,
        col("period").alias("month_start"),
        "n_rows",
        n_prior_year.alias("n_year_before"),
        try_divide("n_rows", n_prior_year).alias("year_ratio"),
        F.sum("n_rows").over(ytd_window).alias("year_to_date"),
        avg("n_rows").over(series_window.rowsBetween(-11, 0)).alias("rolling_12m"),
    )


def daily_volume_alerts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag daily volume drops and spikes per request topic against a trailing four-week baseline.

    A drop is often the first sign that the city renamed a category or that a data load is missing.
    """
    requests, topics = InputTables(spark, input_dir).with_topics(REQUESTS)
    counter = PeriodCounter(topics, REQUESTS.dated_by, DAYS)
    daily_counts = fill_empty_periods(counter.count(requests), ["topic"], DAYS)
    window = (
        Window.partitionBy("topic").orderBy("period").rowsBetween(-BASELINE_DAYS, -1)
    )
    n_rows = col("n_rows")
    baseline = col("baseline")
    alert = (
        when((baseline >= ALERT_MIN_ROWS) & (n_rows < baseline / ALERT_FACTOR), "drop")
        .when((n_rows >= ALERT_MIN_ROWS) & (n_rows > baseline * ALERT_FACTOR), "spike")
        .otherwise("none")
    )
    baseline_cols = {
        "baseline": avg(n_rows).over(window),
        "n_before": count("*").over(window),
    }
    return (
        daily_counts.withColumns(baseline_cols)
        .where(col("n_before") == BASELINE_DAYS)
        .select(
            "topic", col("period").alias("day"), n_rows, baseline, alert.alias("alert")
        )
    )


def late_arrival_restatements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how late-arriving records increased each monthly request total after publication."""
    requests = InputTables(spark, input_dir).tagged(REQUESTS, trend_only=True)
    days_late = datediff(to_date("loaded_at"), add_months("month_start", 1))
    return (
        requests.where(isnotnull("topic_time"))
        .withColumn("month_start", month_start("topic_time"))
        .groupBy("topic", "month_start")
        .agg(
            count_if(days_late <= 0).alias("n_first"),
            count_if(days_late <= RESTATEMENT_DAYS).alias("n_after_30d"),
            count("*").alias("n_final"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def midnight_cutoff_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows excluded from each monthly total by a cutoff at 00:00 on the last day."""
    tables = InputTables(spark, input_dir)
    events = {
        dataset.name: tables.tagged(dataset, trend_only=True).select(
            "topic", "topic_time"
        )
        for dataset in (REQUESTS, PERMITS)
    }
    time = col("topic_time")
    return (
        union_with_label("dataset", events)
        .where(time >= local_time(CHART_START))
        .groupBy("dataset", "topic", month_start(time).alias("month_start"))
        .agg(
            count("*").alias("n_whole_month"),
            count_if(is_within_month_end_cutoff(time)).alias("n_midnight_cut"),
        )
        .withColumn("n_lost", col("n_whole_month") - col("n_midnight_cut"))
    )
