"""Housing time series and year-over-year charts for the home metro area."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from citydesk.errors import InputError
from citydesk.operators.checks import require_rows, require_unique
from citydesk.operators.matrices import pivot_by_year
from citydesk.operators.series import rolling_means
from citydesk.settings import CHART_START, HOME_METRO, RUN_DATE
from citydesk.sinks.charts import ALL_SLOTS, publish_year_charts
from citydesk.sinks.csv_files import write_monthly_tables
from citydesk.sources.files import CSV_DIALECT
from citydesk.sources.panels import ATTRIBUTION, get_latest_release
from citydesk.sources.schemas import METRO_KEYS, METRO_MEASURES
from citydesk.sources.tables import InputTables
from citydesk.sources.wording import CHART
from citydesk.storage import (
    Folder,
    job_folder,
    materialize,
    save_table,
    new_scratch_folder,
)

ROLLING_ROWS = 12

_SERIES_JOB = "metro_metric_series"
_SAVED_SERIES_SCHEMA = (
    "date date, value double, value_rolling_12m double, metric string"
)


def metric_series(panel: DataFrame) -> DataFrame:
    """Build a time series with a rolling mean per metro and measure, skipping missing measures.

    The window counts rows, not calendar months, so gaps in the history extend its time span.
    """
    measure_cols = [name for name in METRO_MEASURES if name in panel.columns]
    if not measure_cols:
        raise InputError("metro_panel has none of the measures")
    series = rolling_means(panel, ["cbsa_code"], "date", measure_cols, ROLLING_ROWS)
    return series.withColumnRenamed("rolling_mean", "value_rolling_12m")


def get_metro_rows(panel: DataFrame, metro: int = HOME_METRO) -> DataFrame:
    """Return a metro's rows from the latest release; fail if empty or if any month is invalid."""
    rows = materialize(
        get_latest_release(panel).where(col("cbsa_code") == metro).hint("rebalance")
    )
    require_rows(rows, f"Metro {metro}", valid=["date"])
    return rows


def select_chart_series(series: DataFrame) -> DataFrame:
    """Filter to the chart date range; fail if empty or if a metric has duplicate months."""
    chart_series = series.where(col("date") >= lit(CHART_START))
    require_rows(chart_series, f"The saved series from {CHART_START}")
    require_unique(chart_series, ["metric", "date"], "The saved series")
    return chart_series


def save_series(rows: DataFrame, output_dir: str | None) -> DataFrame:
    """Save the output of `get_metro_rows` and one CSV per metric series, and return the series."""
    columns = ["date", "value", "value_rolling_12m"]
    series = metric_series(rows).select("metric", *columns)
    folder = job_folder(rows.sparkSession, output_dir, _SERIES_JOB)
    write_monthly_tables(series, "metric", columns, ["date"], f"{folder}/series")
    save_table(rows, f"{folder}/rows")
    return series


def metro_metric_series(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    metro: int = HOME_METRO,
) -> DataFrame:
    """Save one metro area's rows and its four monthly series with rolling means."""
    panel = InputTables(spark, input_dir).read("metro_panel", METRO_KEYS)
    return save_series(get_metro_rows(panel, metro), output_dir)


def read_saved_series(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the four series `metro_metric_series` saved in `output_dir`; fail if any is missing."""
    path = f"{output_dir}/{_SERIES_JOB}/series"
    missing_metrics = sorted(
        set(METRO_MEASURES) - set(Folder(spark, path).partitions("metric"))
    )
    if missing_metrics:
        raise InputError(f"No saved series for {', '.join(missing_metrics)} in {path}")
    reader = spark.read.options(**CSV_DIALECT, enforceSchema=False, mode="FAILFAST")
    return reader.csv(path, _SAVED_SERIES_SCHEMA)


def metro_metric_matrix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    rebuild: bool = True,
) -> DataFrame:
    """Publish a month-by-year chart of each housing metric from the saved series.

    If `rebuild` is set, regenerate the series first; otherwise they must exist in `output_dir`.
    """
    output_dir = output_dir or new_scratch_folder(spark)
    if rebuild:
        metro_metric_series(spark, input_dir, output_dir)
    series = select_chart_series(read_saved_series(spark, output_dir))
    wording = InputTables(spark, input_dir).wording(CHART, "metro_panel")
    publish_year_charts(
        series.withColumnsRenamed({"metric": "product", "date": "month_start"}),
        job_folder(spark, output_dir, "metro_metric_matrix"),
        ALL_SLOTS,
        partial(wording.describe, source=ATTRIBUTION, run_date=run_date),
    )
    years = range(CHART_START.year, run_date.year + 1)
    return pivot_by_year(series, ["metric"], "date", "value", years, prefix="y")
