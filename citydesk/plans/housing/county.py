"""Listing price comparisons across the charted counties."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, to_date

from citydesk.errors import InputError
from citydesk.functions.labels import lookup
from citydesk.functions.numbers import parse_measure
from citydesk.functions.text import normalize_key, title_case
from citydesk.operators.checks import require_columns, require_rows, require_unique
from citydesk.operators.frames import union_with_label
from citydesk.operators.matrices import pivot_by_entity
from citydesk.settings import COUNTY_CHART_START, COUNTY_LABELS, RUN_DATE
from citydesk.sinks.bundles import Bundle, publish, read_bundles
from citydesk.sinks.charts import chart_extent
from citydesk.sinks.csv_files import csv_writer, write_monthly_tables
from citydesk.sources.files import read_csv
from citydesk.sources.panels import ATTRIBUTION, get_latest_release
from citydesk.sources.schemas import DOUBLE, TEXT
from citydesk.sources.tables import InputTables
from citydesk.sources.wording import CHART
from citydesk.storage import (
    Folder,
    job_folder,
    materialize,
    save_table,
    new_scratch_folder,
)

# Maps each charted measure to its source column in the national file.
COUNTY_MEASURES = {
    "price_per_sqft": "median_listing_price_per_square_foot",
    "median_price": "median_listing_price",
}
REQUIRED_COLUMNS = ("county_name", "month_date_yyyymm", *COUNTY_MEASURES.values())

_COMPARISON_JOB = "county_comparison"
_SAVED_MATRIX_SCHEMA = {
    "month": TEXT,
    **dict.fromkeys(sorted(COUNTY_LABELS.values()), DOUBLE),
}


def county_prices(panel: DataFrame) -> DataFrame:
    """Return the charted counties' monthly prices in the latest release, validated for pivoting."""
    counties_df = materialize(
        get_latest_release(panel)
        .select(
            "date",
            lookup(normalize_key("county_name"), COUNTY_LABELS).alias("county"),
            *(
                parse_measure(column).alias(metric)
                for metric, column in COUNTY_MEASURES.items()
            ),
        )
        .where(isnotnull("county"))
        .hint("rebalance")
    )
    require_rows(
        counties_df, "The newest release for the charted counties", valid=["date"]
    )
    recent_df = counties_df.where(col("date") >= lit(COUNTY_CHART_START))
    prices = recent_df.dropna("all", subset=list(COUNTY_MEASURES))
    require_unique(prices, ["county", "date"], "county_panel")
    return prices


def save_prices(prices: DataFrame, output_dir: str | None) -> DataFrame:
    """Save `county_prices` output as a matrix per measure and a long table; return the table."""
    folder = job_folder(prices.sparkSession, output_dir, _COMPARISON_JOB)
    for metric in COUNTY_MEASURES:
        matrix = pivot_by_entity(
            prices, "date", "county", metric, COUNTY_LABELS.values()
        )
        # A matrix has only one row per month, so it is small enough for a single file.
        csv_writer(matrix.coalesce(1).sortWithinPartitions("month")).save(
            f"{folder}/{metric}"
        )
    return save_table(prices, f"{folder}/prices")


def county_comparison(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the charted counties' monthly prices as a long table and as one matrix per measure."""
    panel = InputTables(spark, input_dir).read("county_panel", REQUIRED_COLUMNS)
    return save_prices(county_prices(panel), output_dir)


def _unpivot_matrices(matrices: DataFrame) -> DataFrame:
    long_df = matrices.unpivot(
        ["product", "month"], list(COUNTY_LABELS.values()), "county", "value"
    )
    return long_df.withColumn("month_start", to_date("month")).drop("month")


def read_county_charts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the non-null published chart data as `product`, `county`, `value` and `month_start`."""
    charts = read_bundles(
        spark, f"{output_dir}/county_chart_matrices", _SAVED_MATRIX_SCHEMA
    )
    return _unpivot_matrices(charts).where(isnotnull("value"))


def read_saved_matrices(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the matrices that `county_comparison` saved under `output_dir`, labeled by `metric`."""
    folder = Folder(spark, f"{output_dir}/{_COMPARISON_JOB}")
    matrices = {}
    for metric in COUNTY_MEASURES:
        if not folder.has(metric):
            raise InputError(f"No saved matrix for {metric} in {folder.path}")
        matrices[metric] = read_csv(
            spark, f"{folder.path}/{metric}", _SAVED_MATRIX_SCHEMA
        )
        require_columns(
            matrices[metric], _SAVED_MATRIX_SCHEMA, f"The saved matrix for {metric}"
        )
    return union_with_label("metric", matrices)


def county_chart_matrices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    rebuild: bool = True,
) -> DataFrame:
    """Publish the two month-by-county charts from the saved matrices.

    If `rebuild` is set, regenerate the matrices first; otherwise they must exist in `output_dir`.
    """
    output_dir = output_dir or new_scratch_folder(spark)
    if rebuild:
        county_comparison(spark, input_dir, output_dir)
    is_in_range = col("month") >= COUNTY_CHART_START.isoformat()
    matrices = read_saved_matrices(spark, output_dir).where(is_in_range)

    wording = InputTables(spark, input_dir).wording(CHART, "county_panel")
    products = matrices.withColumnRenamed("metric", "product")
    extent_expr = chart_extent(col("month_start"), col("value"))
    bundles = [
        Bundle(
            metric,
            tuple(_SAVED_MATRIX_SCHEMA),
            n_cells // len(COUNTY_LABELS),
            wording.describe(metric, ATTRIBUTION, run_date) | extent.asDict(),
        )
        for metric, n_cells, extent in (
            _unpivot_matrices(products)
            .groupBy("product")
            .agg(count("*"), extent_expr)
            .collect()
        )
    ]
    folder = job_folder(spark, output_dir, "county_chart_matrices")
    publish(products, bundles, ["month"], folder, write_monthly_tables)
    rename_map = {
        label: key.partition(",")[0].replace(" ", "_")
        for key, label in COUNTY_LABELS.items()
    }
    return matrices.withColumnsRenamed(rename_map)


def county_label_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every county in the national file with its display label and number of name variants."""
    configured_label = lookup("county_key", COUNTY_LABELS)
    return (
        InputTables(spark, input_dir)
        .read("county_panel")
        .groupBy("county_name")
        .count()
        .groupBy(normalize_key("county_name").alias("county_key"))
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_spellings"))
        .select(
            "county_key",
            coalesce(configured_label, title_case("county_key")).alias("label"),
            isnotnull(configured_label).alias("listed"),
            "n_rows",
            "n_spellings",
        )
    )
