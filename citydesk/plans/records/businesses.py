"""Summaries of business openings and relocations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull

from citydesk.functions.dates import DAY, local_time, month_start
from citydesk.functions.labels import business_activity, neighborhood_key
from citydesk.operators.ordering import pair_with_previous_row
from citydesk.settings import CITY_SPELLINGS, RUN_DATE
from citydesk.sources.datasets import BUSINESSES
from citydesk.sources.tables import InputTables


def _read_started_locations(
    spark: SparkSession, input_dir: str, run_date: date
) -> DataFrame:
    """Read locations started by the run date; later dates are advance registrations or errors."""
    locations = InputTables(spark, input_dir).read(BUSINESSES.name)
    return locations.where(col("location_start_date") < local_time(run_date + DAY))


def business_activity_by_month(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Split the city's monthly location starts into new businesses and relocations."""
    month_total = F.sum("n_locations").over(Window.partitionBy("month_start"))
    return (
        _read_started_locations(spark, input_dir, run_date)
        .where(col("city").isin(*CITY_SPELLINGS))
        .groupBy(
            month_start("location_start_date").alias("month_start"),
            business_activity("dba_start_date", "location_start_date").alias(
                "activity_type"
            ),
        )
        .agg(count("*").alias("n_locations"))
        .withColumn("share", col("n_locations") / month_total)
    )


def business_relocation_flows(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count business relocations per year by origin and destination neighborhood."""
    locations = (
        _read_started_locations(spark, input_dir, run_date)
        .where(isnotnull("certificate_number"))
        .select(
            "certificate_number",
            "location_start_date",
            "location_id",
            neighborhood_key(BUSINESSES.neighborhood).alias("to_neighborhood"),
        )
    )
    relocations = pair_with_previous_row(
        locations,
        ["certificate_number"],
        order=["location_start_date", "location_id"],
        previous={"from_neighborhood": "to_neighborhood"},
    )
    year = F.year("location_start_date").alias("year")
    return relocations.groupBy(year, "from_neighborhood", "to_neighborhood").agg(
        count("*").alias("n_moves"),
        count_distinct("certificate_number").alias("n_businesses"),
    )
