"""Full-table exports, cleaned, combined or sorted for downstream tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc_nulls_last, expr, lit

from citydesk.functions.labels import compose_address, short_address
from citydesk.functions.news_style import long_datetime, news_datetime
from citydesk.functions.numbers import format_cost
from citydesk.functions.text import humanize_code
from citydesk.operators.frames import union_with_label
from citydesk.operators.ordering import with_position
from citydesk.operators.versions import first_per_key
from citydesk.plans.maps.fields import PERMIT_ADDRESS_PARTS
from citydesk.sources.datasets import (
    CITY_DATASETS,
    PERMITS,
    REQUESTS,
    RULE_BASED_DATASETS,
)
from citydesk.sources.tables import InputTables
from citydesk.storage import job_folder, save_table

PAGE_SIZE = 1000


def tag_topics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tag every request and incident with each matching topic."""
    tables = InputTables(spark, input_dir)
    tagged_by_dataset = {
        dataset.name: tables.tagged(dataset).select(
            "topic",
            col(dataset.record_id).alias("record_id"),
            col(dataset.event_time).alias("event_time"),
        )
        for dataset in RULE_BASED_DATASETS
    }
    return union_with_label("dataset", tagged_by_dataset)


def civic_events_union(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save requests, incidents, permits and business starts as one table with a common schema."""
    tables = InputTables(spark, input_dir)
    events_by_dataset = {
        dataset.name: tables.read(dataset.name).select(
            col(dataset.record_id).alias("record_id"),
            col(dataset.event_time).alias("event_time"),
            col(dataset.category).alias("category"),
            (col(dataset.status) if dataset.status else lit(None)).alias("status"),
            col(dataset.neighborhood).alias("neighborhood"),
            *dataset.point.both_or_neither().columns(),
        )
        for dataset in CITY_DATASETS
    }
    job_dir = job_folder(spark, output_dir, "civic_events_union")
    return save_table(union_with_label("dataset", events_by_dataset), job_dir)


def newest_first_pages(
    spark: SparkSession, input_dir: str, page_rows: int = PAGE_SIZE
) -> DataFrame:
    """Assign deterministic row and page numbers to the full request history, newest first."""
    columns = ["service_request_id", "requested_datetime", "loaded_at", "service_name"]
    requests = InputTables(spark, input_dir).read(REQUESTS.name).select(*columns)
    sort_keys = [
        desc_nulls_last("requested_datetime"),
        "service_request_id",
        "loaded_at",
    ]
    page_no = expr(f"(position - 1) div {page_rows:d}").alias("page_no")
    return with_position(requests, sort_keys).select("position", page_no, *columns)


def dedupe_first_by_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate the permit table (one row per address), keeping each permit's first record."""
    permits = (
        InputTables(spark, input_dir)
        .read(PERMITS.name)
        .select(
            "permit_number",
            "record_id",
            "status",
            "issued_date",
            "estimated_cost",
            "street_number",
            "street_name",
        )
    )
    return first_per_key(
        permits, ["permit_number"], "record_id", n_dropped=count("*") - 1
    )


def request_display_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each request's address, timestamp and details for display.

    `legacy_address` uses the address format of older maps and is included for comparison.
    """
    requests = InputTables(spark, input_dir).read(REQUESTS.name)
    return requests.select(
        "service_request_id",
        "loaded_at",
        short_address("address").alias("short_address"),
        short_address("address", whole_word=False).alias("legacy_address"),
        news_datetime("requested_datetime").alias("reported_datetime"),
        humanize_code("service_details").alias("details_label"),
    )


def permit_display_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each permit's address, cost and issue time for display, and add its coordinates."""
    permits = InputTables(spark, input_dir).read(PERMITS.name)
    return permits.select(
        "record_id",
        compose_address(*PERMIT_ADDRESS_PARTS).alias("address"),
        format_cost("estimated_cost").alias("cost_label"),
        long_datetime("issued_date").alias("issued_label"),
        *PERMITS.point.both_or_neither().columns(),
    )
