"""Housing time series for every metro area and county in the country."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    floor,
    isnotnull,
    lit,
    ln,
    substring_index,
    when,
    year,
)

from citydesk.functions.numbers import is_finite, parse_measure
from citydesk.functions.text import normalize_key, strip
from citydesk.operators.matrices import pivot_by_year
from citydesk.operators.ordering import with_rank
from citydesk.operators.regression import fit_seasonal_line
from citydesk.operators.series import (
    median_polish,
    find_month_gaps,
    unpivot_measures,
    year_before,
)
from citydesk.plans.housing.metro import metric_series
from citydesk.settings import CHART_START, COUNTY_CHART_START, RUN_DATE
from citydesk.sinks.csv_files import csv_writer
from citydesk.sources.panels import get_latest_valid_months
from citydesk.sources.schemas import METRO_KEYS, METRO_MEASURES
from citydesk.sources.tables import InputTables
from citydesk.storage import job_folder, materialize

POLISH_SWEEPS = 5
MIN_MONTHS_TO_FIT = 24

# For ranking, each state's prices are split into log-scale buckets about 1.6% wide.
_PRICE_BANDS_PER_LOG = 64


def _read_metro_months(spark: SparkSession, input_dir: str) -> DataFrame:
    return get_latest_valid_months(
        InputTables(spark, input_dir).read("metro_panel", METRO_KEYS)
    )


def all_metro_rolling_series(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the four housing series with their rolling means for every metro area."""
    series = metric_series(_read_metro_months(spark, input_dir)).select(
        "cbsa_code", "metric", "date", "value", "value_rolling_12m", "n_values"
    )
    folder = job_folder(spark, output_dir, "all_metro_rolling_series")
    csv_writer(series).partitionBy("metric").save(folder)
    return series


def all_metro_year_matrix(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the month-by-year matrix of every housing metric for every metro area."""
    years = range(CHART_START.year, run_date.year + 1)
    in_range_df = _read_metro_months(spark, input_dir).where(year("date").isin(*years))
    long_df = unpivot_measures(in_range_df, ["cbsa_code", "date"], METRO_MEASURES)
    return pivot_by_year(
        long_df, ["cbsa_code", "metric"], "date", "value", years, prefix="y"
    )


def panel_month_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find missing months, which make a metro's 12-row rolling window span more than a year."""
    return find_month_gaps(_read_metro_months(spark, input_dir), ["cbsa_code"], "date")


def metro_seasonal_polish(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decompose each metro's active listings into year effects, month effects and residuals."""
    listings = (
        _read_metro_months(spark, input_dir)
        .select(
            "cbsa_code",
            "date",
            col("active_listing_count").cast("double").alias("value"),
        )
        .where(isnotnull("value"))
    )
    return median_polish(listings, ["cbsa_code"], "date", "value", POLISH_SWEEPS)


def metro_price_trend_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a log-linear price trend with seasonality per metro, and forecast next month's price."""
    price = col("median_listing_price")
    valid_df = _read_metro_months(spark, input_dir).where(
        (price > 0) & is_finite(price)
    )
    return fit_seasonal_line(
        valid_df, ["cbsa_code"], "date", ln(price), MIN_MONTHS_TO_FIT
    ).select(
        "cbsa_code",
        "n_months",
        exp("slope").alias("yearly_growth"),
        "next_month",
        exp("next_value").alias("next_price"),
    )


def county_price_ranks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank each county's monthly price within its state, and compute its year-over-year ratio.

    Rows with a duplicate (county, month) key are all dropped, since the correct value is unknown.
    """
    county_key = col("county_key")
    price = col("price")
    state = when(
        county_key.contains(","), strip(substring_index(county_key, ",", -1))
    ).otherwise("")
    prices = materialize(
        get_latest_valid_months(InputTables(spark, input_dir).read("county_panel"))
        .select(
            normalize_key("county_name").alias("county_key"),
            "date",
            parse_measure("median_listing_price").alias("price"),
        )
        .where(price > 0)
        .groupBy(county_key, "date")
        .agg(F.max(price).alias("price"), count("*").alias("n_rows"))
        .where(col("n_rows") == 1)
        .withColumn("year_ratio", price / year_before("price", ["county_key"], "date"))
        .where(col("date") >= lit(COUNTY_CHART_START))
        .select(county_key, "date", state.alias("state"), price, "year_ratio")
    )
    price_bucket = floor(ln(price) * _PRICE_BANDS_PER_LOG)
    return with_rank(
        prices, ["state", "date"], "price", price_bucket, "state_rank"
    ).select(
        county_key, "date", "state", price, col("state_rank").cast("int"), "year_ratio"
    )
