"""Rebuild the published series and charts for each changed housing release."""

import logging
from collections.abc import Callable
from datetime import date
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from citydesk.errors import InputError
from citydesk.operators.checks import require_columns
from citydesk.operators.frames import create_literal_table, union_all
from citydesk.operators.versions import latest_per_key
from citydesk.plans.housing import county, metro
from citydesk.settings import HOME_METRO, RUN_DATE
from citydesk.sinks.charts import read_year_charts
from citydesk.sources.schemas import (
    FEED_PANELS,
    METRO_KEYS,
    METRO_MEASURES,
    DOUBLE,
    TEXT,
    BIGINT,
)
from citydesk.sources.tables import InputTables
from citydesk.storage import job_folder
from citydesk.streaming.arrivals import FILES_PER_BATCH
from citydesk.streaming.housing import (
    INGEST,
    check_log_table,
    stream_source_checks,
    build_feed_writer,
)

_log = logging.getLogger(__name__)

_CELL_SCHEMA = {
    "feed": TEXT,
    "metric": TEXT,
    "place": TEXT,
    "date": "date",
    "value": DOUBLE,
    "value_rolling_12m": DOUBLE,
    "check_id": BIGINT,
    "release_date": "date",
}


def _validate_metro_release(release: DataFrame) -> DataFrame:
    require_columns(release, (*METRO_KEYS, *METRO_MEASURES), "metro_panel")
    metro_df = metro.get_metro_rows(release)
    metro.select_chart_series(metro.metric_series(metro_df))
    return metro_df


def _validate_county_release(release: DataFrame) -> DataFrame:
    require_columns(release, county.REQUIRED_COLUMNS, "county_panel")
    return county.county_prices(release)


def _read_metro_cells(spark: SparkSession, products: str) -> DataFrame:
    charts_df = read_year_charts(spark, f"{products}/metro_metric_matrix")
    cells_df = charts_df.toDF("metric", "date", "value")
    rolling_means_df = metro.read_saved_series(spark, products).drop("value")
    return cells_df.join(rolling_means_df, ["metric", "date"]).withColumn(
        "place", lit(str(HOME_METRO))
    )


def _read_county_cells(spark: SparkSession, products: str) -> DataFrame:
    cells_df = county.read_county_charts(spark, products).toDF(
        "metric", "place", "value", "date"
    )
    return cells_df.withColumn("value_rolling_12m", lit(None).cast(DOUBLE))


class _FeedPipeline(NamedTuple):
    """The steps that validate, save and chart a feed's release, and read back its chart cells."""

    check: Callable[[DataFrame], DataFrame]
    save: Callable[[DataFrame, str], DataFrame]
    chart: Callable[..., DataFrame]
    read: Callable[[SparkSession, str], DataFrame]


_FEED_PIPELINES = {
    "metro": _FeedPipeline(
        _validate_metro_release,
        metro.save_series,
        metro.metro_metric_matrix,
        _read_metro_cells,
    ),
    "county": _FeedPipeline(
        _validate_county_release,
        county.save_prices,
        county.county_chart_matrices,
        _read_county_cells,
    ),
}


def keep_housing_charts(
    checks: DataFrame, folder: str, input_dir: str, run_date: date
) -> DataStreamWriter:
    """Build a stream writer that publishes each feed's latest valid change to `FOLDER/products`.

    A release is fully validated before anything is written. One that cannot be charted is logged
    with the reason and leaves the products and the stored etag and last_modified unchanged.
    """
    spark = checks.sparkSession
    products = f"{folder}/products"
    tables = InputTables(spark, input_dir)

    @cache
    def validate_release(feed: str, release: date) -> DataFrame | InputError:
        try:
            panel_df = tables.read(FEED_PANELS[feed], ["release_date"])
            return _FEED_PIPELINES[feed].check(
                panel_df.where(col("release_date") == release)
            )
        except InputError as error:
            _log.warning("The %s release of %s is unusable: %s", feed, release, error)
            return error

    def get_validation_error(feed: str, release: date) -> str | None:
        result = validate_release(feed, release)
        return str(result) if isinstance(result, InputError) else None

    def rebuild_products(feed: str, release: date) -> None:
        _FEED_PIPELINES[feed].save(validate_release(feed, release), products)
        _FEED_PIPELINES[feed].chart(spark, input_dir, products, run_date, rebuild=False)

    return build_feed_writer(
        checks, folder, _FEED_PIPELINES, rebuild_products, get_validation_error
    )


def housing_feed_to_charts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    files_per_batch: int = FILES_PER_BATCH,
    stream_dir: str = "",
) -> DataFrame:
    """Rebuild the housing series and charts whenever a feed changes, and return the chart cells.

    Each cell includes the check ID and release date of its feed's last successful rebuild.
    """
    folder = job_folder(spark, output_dir, "housing_feed_to_charts")
    build_writer = partial(keep_housing_charts, input_dir=input_dir, run_date=run_date)
    stream_source_checks(
        InputTables(spark, stream_dir or input_dir),
        folder,
        build_writer,
        files_per_batch,
    )

    rebuilds_df = check_log_table(spark, folder).read().where(col("action") == INGEST)
    cell_dfs = [
        _FEED_PIPELINES[check.feed]
        .read(spark, f"{folder}/products")
        .withColumns(
            {name: lit(check[name]) for name in ("feed", "check_id", "release_date")}
        )
        for check in latest_per_key(
            rebuilds_df, ["feed"], "checked_at", "check_id"
        ).collect()
    ]
    return union_all([create_literal_table(spark, [], _CELL_SCHEMA), *cell_dfs])
