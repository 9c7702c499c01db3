"""Profile the input tables for missing values, duplicates and invalid coordinates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from citydesk.functions.geo import BoundingBox, Point
from citydesk.functions.text import normalize_key
from citydesk.operators.checks import count_missing, count_duplicates
from citydesk.operators.frames import union_all, union_with_label
from citydesk.session import run_concurrently
from citydesk.settings import MAP_BOUNDS
from citydesk.sinks.quarantine import save_with_quarantine
from citydesk.sources.datasets import CITY_DATASETS, Dataset
from citydesk.sources.tables import InputTables
from citydesk.storage import job_folder


def profile_nulls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the missing values in every column of the four city tables."""
    tables = InputTables(spark, input_dir)
    profiles = {
        dataset.name: count_missing(tables.read_raw(dataset.name))
        for dataset in CITY_DATASETS
    }
    return union_with_label("dataset", profiles)


def count_duplicate_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the duplicate rows in each of the four city tables."""
    tables = InputTables(spark, input_dir)
    counts = {
        dataset.name: count_duplicates(tables.read_raw(dataset.name))
        for dataset in CITY_DATASETS
    }
    return union_with_label("dataset", counts)


def check_unique_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate (county, month) keys within a release, which would break a pivot.

    A key is `conflicting` if its rows differ in their raw measure values.
    """
    measures = struct("median_listing_price", "median_listing_price_per_square_foot")
    return (
        InputTables(spark, input_dir)
        .read("county_panel")
        .withColumn("county_key", normalize_key("county_name"))
        .groupBy("release_date", "county_key", "month_date_yyyymm")
        .agg(
            count("*").alias("n_rows"),
            (F.min(measures) < F.max(measures)).alias("conflicting"),
        )
        .where(col("n_rows") > 1)
    )


def unmappable_reason(point: Point, bounds: BoundingBox) -> Column:
    """Return the reason a point cannot be mapped within `bounds`, or null if it can."""
    return (
        when(bounds.contains(point), None)
        .when(bounds.contains(point.swapped()), "swapped")
        .when(point.is_located(), "out_of_bounds")
        .otherwise("missing")
    )


def coordinate_quarantine(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each city table into mappable rows and quarantined rows with a rejection reason.

    Both are written in a single pass, to the `DATASET/shelf=mappable` and
    `DATASET/shelf=quarantined` partitions. Returns the quarantined records.
    """
    tables = InputTables(spark, input_dir)
    job_dir = job_folder(spark, output_dir, "coordinate_quarantine")

    def quarantine_unmappable(dataset: Dataset) -> DataFrame:
        reason = unmappable_reason(dataset.point, MAP_BOUNDS)
        df = tables.read_raw(dataset.name).withColumn("reason", reason)
        _, quarantined = save_with_quarantine(
            df, f"{job_dir}/{dataset.name}", "mappable"
        )
        return quarantined.select(
            lit(dataset.name).alias("dataset"),
            col(dataset.record_id).alias("record_id"),
            "reason",
        )

    return union_all(run_concurrently(spark, quarantine_unmappable, CITY_DATASETS))
