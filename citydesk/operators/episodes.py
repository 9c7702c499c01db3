"""Gap-based sessionization of events into episodes."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag

from citydesk.functions.dates import time_bucket_start, to_micros


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    max_gap: timedelta,
    **aggregates: Column
) -> DataFrame:
    """Return one row per key and session, where consecutive events are at most `max_gap` apart.

    The output has `started_at`, `ended_at` and the `aggregates`, which must be counts or sums.
    Events in a time bucket of length `max_gap` always share a session, so they are pre-aggregated.
    The window function then processes one row per bucket, however many events a key has.
    """
    buckets = events.groupBy(
        *keys, time_bucket_start(to_micros(col(time_column)), max_gap).alias("_slot")
    ).agg(
        F.min(time_column).alias("started_at"),
        F.max(time_column).alias("ended_at"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    window = Window.partitionBy(*keys).orderBy("_slot")
    is_new_session = col("started_at") > lag("ended_at").over(window) + max_gap
    return (
        buckets.withColumn("_after_pause", is_new_session)
        .withColumn("_episode", count_if("_after_pause").over(window))
        .groupBy(*keys, "_episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in aggregates),
        )
        .drop("_episode")
    )
