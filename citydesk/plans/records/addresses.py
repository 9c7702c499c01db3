"""Service request aggregations by address. The data can be heavily skewed toward one address."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    year,
)

from citydesk.functions.dates import month_start
from citydesk.functions.labels import address_key, has_street
from citydesk.operators.episodes import sessionize
from citydesk.operators.ordering import top_per_group
from citydesk.operators.periods import reporting_periods
from citydesk.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    frequent_values,
)
from citydesk.operators.versions import latest_per_key
from citydesk.sources.datasets import OPEN_STATUS, REQUESTS
from citydesk.sources.tables import InputTables

TOP_ADDRESSES = 10
EPISODE_GAP = timedelta(hours=24)

# Approximate minimum share of all requests for an address to count as frequent.
FREQUENT_SHARE = 0.0015


def _with_address_key(requests: DataFrame) -> DataFrame:
    return requests.where(has_street("address")).withColumn(
        "address_key", address_key("address")
    )


def _dated_topic_rows(spark: SparkSession, input_dir: str, period: Column) -> DataFrame:
    requests = (
        InputTables(spark, input_dir).tagged(REQUESTS).where(isnotnull("topic_time"))
    )
    return _with_address_key(requests).select(
        "topic", period, "address_key", "service_request_id"
    )


def top_addresses_by_topic(
    spark: SparkSession, input_dir: str, limit: int = TOP_ADDRESSES
) -> DataFrame:
    """List the addresses with the most distinct requests for each topic and year."""
    counts = (
        _dated_topic_rows(spark, input_dir, year("topic_time").alias("year"))
        .groupBy("topic", "year", "address_key")
        .agg(count_distinct("service_request_id").alias("n_requests"))
    )
    top_addresses = top_per_group(
        counts, ["topic", "year"], [desc("n_requests"), "address_key"], limit
    )
    return top_addresses.select("topic", "year", "place", "address_key", "n_requests")


def repeat_request_episodes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find sessions of repeat requests for the same address and service, at most 24 hours apart."""
    versions = InputTables(spark, input_dir).read(REQUESTS.name)
    latest_requests = latest_per_key(
        versions.select(
            "service_request_id",
            "loaded_at",
            "address",
            "service_name",
            "requested_datetime",
            (col("status_description") == OPEN_STATUS).alias("is_open"),
        ),
        ["service_request_id"],
        "loaded_at",
    )
    return sessionize(
        _with_address_key(latest_requests).dropna(
            subset=["service_name", "requested_datetime"]
        ),
        ["address_key", "service_name"],
        "requested_datetime",
        EPISODE_GAP,
        n_requests=count("*"),
        n_open=count_if("is_open"),
    ).where(col("n_requests") > 1)


def approx_distinct_addresses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct address count for each request topic per month, per year and overall.

    Sketches are built once per month, then merged for the yearly and all-time estimates.
    """
    return (
        _dated_topic_rows(spark, input_dir, month_start("topic_time").alias("month"))
        .groupBy("topic", "month")
        .agg(
            count("*").alias("n_rows"),
            distinct_sketch("address_key").alias("addresses"),
        )
        .withColumn("period", explode(reporting_periods(col("month"))))
        .groupBy("topic", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            distinct_estimate("addresses").alias("n_addresses"),
        )
    )


def approx_frequent_addresses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the heavy-hitter addresses that account for a large share of all service requests."""
    requests = _with_address_key(InputTables(spark, input_dir).read(REQUESTS.name))
    return frequent_values(requests, "address_key", FREQUENT_SHARE)
