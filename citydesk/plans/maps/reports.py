"""Reader-facing captions and monitoring reports on each map's coverage."""

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    isnotnull,
    lead,
    least,
    lit,
    to_date,
    when,
)

from citydesk.functions import windows
from citydesk.functions.dates import HOUR, elapsed, local_time
from citydesk.functions.news_style import format_update_note
from citydesk.operators.anchors import build_anchor_table, window_coverage
from citydesk.operators.frames import create_literal_table, union_with_label
from citydesk.plans.maps.points import (
    INCIDENT_MAPS,
    PERMIT_MAPS,
    REQUEST_MAPS,
    PointMaps,
)
from citydesk.session import run_concurrently
from citydesk.settings import RUN_TIMESTAMP, RUN_DATE, WEEK_DAYS_BACK
from citydesk.sources.datasets import INCIDENTS, RULE_BASED_DATASETS
from citydesk.sources.schemas import TEXT
from citydesk.sources.tables import InputTables

# Warning thresholds for a map's point count and the age of its latest point.
MIN_POINTS = 10
MAX_AGE_HOURS = 48

# An early-month run date, when the prior month's data is still incomplete, and the default one.
PREVIEW_RUN_DATES = (RUN_DATE - timedelta(days=5), RUN_DATE)

_RULE_BASED_MAPS = (REQUEST_MAPS, INCIDENT_MAPS)

MetricsFn = Callable[[PointMaps], DataFrame]


def _compute_by_dataset(
    spark: SparkSession, measure: MetricsFn, families: Sequence[PointMaps]
) -> DataFrame:
    names = [maps.dataset.name for maps in families]
    return union_with_label(
        "dataset", dict(zip(names, run_concurrently(spark, measure, families)))
    )


def _compute_for_all_topics(tables: InputTables, measure: MetricsFn) -> DataFrame:
    """Compute `measure` for every request and incident topic, with nulls where it has no result."""
    topics_df = create_literal_table(
        tables.spark,
        [
            (spec.name, topic)
            for spec in RULE_BASED_DATASETS
            for topic in tables.topic_names(spec)
        ],
        {"dataset": TEXT, "topic": TEXT},
    )
    metrics_df = _compute_by_dataset(tables.spark, measure, _RULE_BASED_MAPS)
    return topics_df.join(metrics_df, ["dataset", "topic"], "left")


def map_captions(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the caption and update note for each non-empty request, incident and permit map."""
    tables = InputTables(spark, input_dir)
    families = (*_RULE_BASED_MAPS, PERMIT_MAPS)
    summary_df = _compute_by_dataset(
        spark, lambda maps: maps.summaries(tables, run_date), families
    )
    return summary_df.drop("newest").withColumn(
        "note", lit(format_update_note(run_date))
    )


def topic_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify topics as `dead` (no matches), `unmapped` (no coordinates in the window) or `ok`."""
    tables = InputTables(spark, input_dir)

    def compute_coverage(maps: PointMaps) -> DataFrame:
        is_located = maps.dataset.point.is_located()
        return window_coverage(tables.tagged(maps.dataset), maps.days_back, is_located)

    state = (
        when(col("n_all_time") == 0, "dead")
        .when(col("n_mapped") == 0, "unmapped")
        .otherwise("ok")
    )
    return (
        _compute_for_all_topics(tables, compute_coverage)
        .fillna(0)
        .withColumn("state", state)
    )


def check_volume_freshness(
    spark: SparkSession, input_dir: str, clock: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Flag maps with too few points or stale data."""
    tables = InputTables(spark, input_dir)
    summary_df = _compute_for_all_topics(
        tables, lambda maps: maps.summaries(tables, clock.date())
    )
    age_hours = elapsed(col("newest"), local_time(clock), HOUR)
    return summary_df.fillna({"n_points": 0}).select(
        "dataset",
        "topic",
        "n_points",
        "newest",
        age_hours.alias("age_hours"),
        (col("n_points") < MIN_POINTS).alias("low_volume"),
        coalesce(age_hours > MAX_AGE_HOURS, lit(False)).alias("stale"),
    )


def anchor_windows(
    spark: SparkSession, input_dir: str, run_dates: Sequence[date] = PREVIEW_RUN_DATES
) -> DataFrame:
    """Preview each topic's day, week and trend windows for the given run dates."""
    tables = InputTables(spark, input_dir)
    anchor_tables = {
        dataset.name: build_anchor_table(*tables.with_topics(dataset))
        for dataset in RULE_BASED_DATASETS
    }
    run_date = col("run_date")
    anchor = windows.clamp_anchor(col("anchor_date"), run_date)
    day_start, day_end = windows.latest_day_window(anchor, run_date)
    week_start, week_end = windows.trailing_days_window(
        anchor, run_date, WEEK_DAYS_BACK
    )
    return (
        union_with_label("dataset", anchor_tables)
        .withColumn("run_date", explode(lit(list(run_dates))))
        .select(
            "dataset",
            "topic",
            run_date,
            anchor.alias("anchor_date"),
            day_start.alias("day_start"),
            day_end.alias("day_end"),
            week_start.alias("week_start"),
            week_end.alias("week_end"),
            windows.complete_months_end(anchor, run_date).alias("trend_end"),
        )
    )


def daily_map_backfill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backfill each incident map's daily row, point and distinct intersection counts.

    Pre-aggregating avoids exploding every incident into its eight windows. For each intersection
    and day, `reach` is the number of windows in which that day is its latest occurrence. Only the
    daily totals per `reach` are exploded, which counts each intersection exactly once per window.
    """
    n_days = INCIDENT_MAPS.days_back + 1
    is_located = INCIDENTS.point.is_located()
    next_day = lead("day").over(
        Window.partitionBy("topic", "intersection").orderBy("day")
    )
    daily_df = (
        InputTables(spark, input_dir)
        .tagged(INCIDENTS)
        .where(isnotnull("topic_time"))
        .groupBy(
            "topic",
            when(is_located, col("intersection")).alias("intersection"),
            to_date("topic_time").alias("day"),
        )
        .agg(count("*").alias("n_rows"), count_if(is_located).alias("n_located"))
        .withColumn("reach", least(datediff(next_day, "day"), lit(n_days)))
        .groupBy("topic", "day", "reach")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_located").alias("n_located"),
            count("intersection").alias("n_places"),
        )
    )
    day_offset = col("days_later")
    n_latest = when(day_offset < col("reach"), col("n_places")).otherwise(0)
    return (
        daily_df.withColumn("days_later", explode(lit(list(range(n_days)))))
        .groupBy("topic", date_add("day", day_offset).alias("anchor_date"))
        .agg(
            F.sum("n_rows").alias("n_window"),
            F.sum("n_located").alias("n_points"),
            F.sum(n_latest).alias("n_intersections"),
            bool_or(day_offset == 0).alias("has_rows"),
        )
        .where("has_rows")
        .drop("has_rows")
    )
