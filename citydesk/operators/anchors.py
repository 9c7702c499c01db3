"""Select each topic's recent rows, using a lookback window that ends at its latest record."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    inline,
    lit,
    sequence,
    struct,
    to_date,
    transform,
    when,
)

from citydesk.functions.dates import local_time
from citydesk.functions.labels import lookup
from citydesk.functions.windows import in_date_range
from citydesk.operators.periods import Period
from citydesk.operators.topics import Topic, any_of, tag


def build_anchor_table(df: DataFrame, topics: Sequence[Topic]) -> DataFrame:
    """Return each `topic` with its latest date as `anchor_date` (null if none), in one scan."""
    anchors = (
        struct(lit(topic.name), F.max(when(topic.predicate, col(topic.time))))
        for topic in topics
    )
    anchor_array = array(*anchors).cast(
        "array<struct<topic: string, anchor_date: date>>"
    )
    matching_rows = df.where(any_of([topic.predicate for topic in topics]))
    return matching_rows.agg(anchor_array.alias("anchors")).select(inline("anchors"))


def get_latest_dates(
    df: DataFrame, topics: Sequence[Topic], likely_since: date | None = None
) -> dict[str, date]:
    """Return the anchor date of each topic, omitting topics that have none.

    If `likely_since` is set, rows on or after that date are searched first, to avoid evaluating the
    predicates on most of a long history. Only topics with no such row fall back to a full scan.
    """
    anchors = {}
    if likely_since is not None:
        time_columns = sorted({topic.time for topic in topics})
        is_recent = any_of(
            [col(column) >= local_time(likely_since) for column in time_columns]
        )
        candidates = get_latest_dates(df.where(is_recent), topics)
        anchors = {
            name: anchor
            for name, anchor in candidates.items()
            if anchor >= likely_since
        }
    if remaining := [topic for topic in topics if topic.name not in anchors]:
        anchors.update(build_anchor_table(df, remaining).dropna().collect())
    return anchors


def filter_to_anchor_windows(
    df: DataFrame,
    topics: Sequence[Topic],
    anchors: Mapping[str, date],
    days_back: int,
    midnight_cutoff: bool = False,
) -> DataFrame:
    """Tag the rows from a topic's anchor date or the previous `days_back` days; add `anchor_date`.

    The window bounds are literals in the plan, so there is no join and the filter is pushed down
    to the scan.
    """
    window_keys = {
        (topic.time, anchors[topic.name]) for topic in topics if topic.name in anchors
    }
    window_filters = {
        (column, end): in_date_range(
            col(column), end - timedelta(days_back), end, midnight_cutoff
        )
        for column, end in sorted(window_keys)
    }
    windowed_topics = [
        replace(
            topic,
            predicate=topic.predicate & window_filters[topic.time, anchors[topic.name]],
        )
        for topic in topics
        if topic.name in anchors
    ]
    recent = df.where(any_of(list(window_filters.values())))
    return tag(recent, windowed_topics).withColumn(
        "anchor_date", lookup("topic", anchors).cast("date")
    )


def join_anchor_windows(
    tagged: DataFrame, anchors: DataFrame, days_back: int, period: Period
) -> DataFrame:
    """Filter a table partitioned by `period` to its anchor windows.

    Like `filter_to_anchor_windows`, but takes `anchors` as a DataFrame. There is only one anchor
    per topic, so the windows are broadcast. Each is exploded into the periods it overlaps, so that
    dynamic partition pruning limits the scan to those partitions.
    """
    end = col("anchor_date")
    day = to_date("topic_time")
    start = date_sub(end, days_back)
    periods = array_distinct(transform(sequence(start, end), lambda d: period.start(d)))
    # Dynamic partition pruning needs a comparison filter on this side; a null check is not enough.
    windows = anchors.where(end >= str(date.min)).withColumn("period", explode(periods))
    return tagged.join(broadcast(windows), ["topic", "period"]).where(
        day.between(start, end)
    )


def window_coverage(
    tagged: DataFrame, days_back: int, has_location: Column
) -> DataFrame:
    """Return each topic's `anchor_date`, all-time and latest-window row counts, and `n_mapped`.

    `n_mapped` counts the window's rows that satisfy `has_location`. A single scan pre-aggregates to
    daily counts, so the window function that finds the anchor sees at most one row per day.
    """
    daily_counts = tagged.groupBy("topic", to_date("topic_time").alias("day")).agg(
        count("*").alias("n_rows"), count_if(has_location).alias("n_located")
    )
    in_window = datediff("anchor_date", "day") <= days_back
    return (
        daily_counts.withColumn(
            "anchor_date", F.max("day").over(Window.partitionBy("topic"))
        )
        .groupBy("topic", "anchor_date")
        .agg(
            F.sum("n_rows").alias("n_all_time"),
            F.sum(when(in_window, col("n_rows")).otherwise(0)).alias("n_window"),
            F.sum(when(in_window, col("n_located")).otherwise(0)).alias("n_mapped"),
        )
    )
