"""Service request resolution times and compliance with the city's SLAs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    make_dt_interval,
    product,
    size,
    when,
)

from citydesk.functions.dates import (
    DAY,
    HOUR,
    elapsed,
    local_time,
    month_start,
    add_weekdays,
)
from citydesk.functions.labels import lookup
from citydesk.operators.joins import join_summary
from citydesk.operators.quantiles import ranked_quantiles
from citydesk.operators.topics import topic_memberships
from citydesk.operators.versions import latest_per_key
from citydesk.settings import RUN_TIMESTAMP, SLA_CALENDAR_DAYS, SLA_WEEKDAYS
from citydesk.sources.datasets import REQUESTS
from citydesk.sources.schemas import REQUEST_CLOSURES
from citydesk.sources.tables import InputTables
from citydesk.storage import materialize

_ID = REQUESTS.record_id
_GROUP_KEYS = ["topic", "month_start"]


def _requests_with_closures(tables: InputTables, clock: Column) -> DataFrame:
    """Return each request's latest version per `topic`, with `requested` and last `closed` time."""
    df, topics = tables.with_topics(REQUESTS)
    versions = df.select(
        _ID,
        "loaded_at",
        col(REQUESTS.event_time).alias("requested"),
        array_compact(topic_memberships(topics)).alias("topics"),
    )
    latest_requests = latest_per_key(versions, [_ID], "loaded_at").where(
        isnotnull("requested") & (size("topics") > 0)
    )
    latest_closures = (
        tables.read("request_closures", REQUEST_CLOSURES)
        .where(col("closed_datetime") <= clock)
        .groupBy(_ID)
        .agg(F.max("closed_datetime").alias("closed"))
    )
    closed_at = when(col("closed") >= col("requested"), col("closed"))
    return latest_requests.join(latest_closures, _ID, "left").select(
        explode("topics").alias("topic"),
        month_start("requested").alias("month_start"),
        "requested",
        closed_at.alias("closed"),
    )


def _deadline(topic: Column, requested_at: Column) -> Column:
    """Return the SLA deadline at the request's time of day, or null if the topic has no SLA."""
    calendar_deadline = requested_at + make_dt_interval(
        lookup(topic, SLA_CALENDAR_DAYS)
    )
    return coalesce(
        calendar_deadline, add_weekdays(requested_at, lookup(topic, SLA_WEEKDAYS))
    )


def request_resolution_times(
    spark: SparkSession, input_dir: str, clock: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Compute request resolution times and SLA compliance per topic and month.

    A request's close time is its latest closure between the request time and `clock`, regardless
    of status. `n_due` counts the requests that have reached their deadline, and `n_on_time` the
    subset closed by that deadline; both are null for topics without an SLA.
    """
    now = local_time(clock)
    requested_at = col("requested")
    closed_at = col("closed")
    requests = materialize(_requests_with_closures(InputTables(spark, input_dir), now))
    deadline = _deadline(col("topic"), requested_at)
    counts = requests.groupBy(*_GROUP_KEYS).agg(
        count("*").alias("n_requests"),
        count(closed_at).alias("n_closed"),
        F.sum((deadline <= now).cast("int")).alias("n_due"),
        count_if((deadline <= now) & (closed_at <= deadline)).alias("n_on_time"),
    )
    durations = requests.select(
        *_GROUP_KEYS, elapsed(requested_at, closed_at, HOUR).alias("hours")
    )
    quantiles = ranked_quantiles(
        durations, _GROUP_KEYS, "hours", median_hours=0.5, p90_hours=0.9
    )
    return join_summary(counts, quantiles, _GROUP_KEYS, "left").select(
        *(*_GROUP_KEYS, "n_requests", "n_closed", "median_hours", "p90_hours", "n_due"),
        when(isnotnull("n_due"), col("n_on_time")).alias("n_on_time"),
    )


def request_closure_curves(
    spark: SparkSession, input_dir: str, clock: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Estimate the share of requests still open after each full day, per topic (Kaplan-Meier).

    Excluding open requests would underestimate resolution times, so they are right-censored at
    `clock` and stay in the at-risk count `n_waiting` until then. Returns a row for each elapsed
    `day` (zero-based) with at least one closure. Requests are pre-aggregated by day, so the size
    of each window partition is bounded by the number of days.
    """
    now = local_time(clock)
    requested_at = col("requested")
    days_open = floor(elapsed(requested_at, coalesce("closed", now), DAY))
    survival_window = Window.partitionBy("topic").orderBy("day")
    at_risk_window = Window.partitionBy("topic").orderBy(desc("day"))
    return (
        _requests_with_closures(InputTables(spark, input_dir), now)
        .where(requested_at <= now)
        .groupBy("topic", days_open.alias("day"))
        .agg(count("*").alias("n_waiting"), count("closed").alias("n_closed"))
        .withColumn("n_waiting", F.sum("n_waiting").over(at_risk_window))
        .where("n_closed > 0")
        .withColumn(
            "share_open",
            product(1 - col("n_closed") / col("n_waiting")).over(survival_window),
        )
    )


def closure_log_audit(
    spark: SparkSession, input_dir: str, clock: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Validate the closure log used for resolution times, counting rows by month and `verdict`.

    The first matching verdict applies: `unknown_request`, `no_time`, `in_future`, `before_request`
    (against the latest request version), otherwise `plausible`. `n_repeats` counts duplicate rows.
    """
    tables = InputTables(spark, input_dir)
    closed_at = col("closed_datetime")
    latest_requests = latest_per_key(
        tables.read(REQUESTS.name).select(_ID, "loaded_at", REQUESTS.event_time),
        [_ID],
        "loaded_at",
    )
    closure_counts = (
        tables.read("request_closures", REQUEST_CLOSURES)
        .groupBy(_ID, closed_at)
        .count()
    )
    verdict = (
        when(isnull("loaded_at"), "unknown_request")
        .when(closed_at.isNull(), "no_time")
        .when(closed_at > local_time(clock), "in_future")
        .when(closed_at < col(REQUESTS.event_time), "before_request")
        .otherwise("plausible")
    )
    return (
        join_summary(closure_counts, latest_requests, [_ID], "left")
        .groupBy(month_start(closed_at).alias("month_start"), verdict.alias("verdict"))
        .agg(F.sum("count").alias("n_rows"), F.sum(col("count") - 1).alias("n_repeats"))
    )
