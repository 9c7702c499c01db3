"""Build request and incident maps from date-partitioned copies of their tables.

The other map jobs rely on input files sorted by time, and scan the full history for a topic with no
recent events. These jobs read only the partitions that a map needs, regardless of the input layout.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from citydesk.functions.dates import DAY
from citydesk.operators.frames import union_all
from citydesk.operators.periods import DAYS, MONTHS
from citydesk.plans.maps.points import INCIDENT_MAPS, REQUEST_MAPS, PointMaps, extent
from citydesk.session import run_concurrently
from citydesk.settings import RUN_DATE
from citydesk.sinks.dated_table import DatedTable
from citydesk.sinks.measured import stage_with_metrics
from citydesk.sources.datasets import Dataset
from citydesk.sources.tables import InputTables
from citydesk.storage import job_folder, new_scratch_folder

_MAP_FAMILIES = (REQUEST_MAPS, INCIDENT_MAPS)


def _open_dated_table(
    spark: SparkSession, output_dir: str, dataset: Dataset, by_day: bool
) -> DatedTable:
    unit, period = ("day", DAYS) if by_day else ("month", MONTHS)
    folder = f"{job_folder(spark, output_dir, 'store_events_by_date')}/{dataset.name}_by_{unit}"
    return DatedTable(spark, folder, dataset, period)


def store_events_by_date(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    recent_days: int = 0,
    by_day: bool = False,
) -> DataFrame:
    """Write requests and incidents partitioned by month (or `by_day`); return partition row counts.

    With `recent_days`, only partitions that overlap that lookback from the run date are
    overwritten. This suits nightly runs; an occasional full refresh picks up rows that arrive later.
    """
    tables, output_dir = InputTables(
        spark, input_dir
    ), output_dir or new_scratch_folder(spark)

    def store_dataset(maps: PointMaps) -> DataFrame:
        dataset = maps.dataset
        table = _open_dated_table(spark, output_dir, dataset, by_day)
        table.store(
            maps.read(tables), run_date - recent_days * DAY if recent_days else None
        )
        by_period = table.summary().groupBy(
            lit(dataset.name).alias("dataset"), "period"
        )
        return by_period.agg(
            F.sum("n_rows").alias("n_rows"), F.max(dataset.dated_by).alias("newest")
        )

    return union_all(run_concurrently(spark, store_dataset, _MAP_FAMILIES))


def publish_maps_by_date(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    by_day: bool = False,
    rebuild: bool = True,
) -> DataFrame:
    """Publish the request and incident maps from date-partitioned events and return their points.

    A single query plan finds each topic's anchor date and reads the partitions in its window. If
    `rebuild` is true, `store_events_by_date` runs first.
    """
    tables, output_dir = InputTables(
        spark, input_dir
    ), output_dir or new_scratch_folder(spark)
    if rebuild:
        store_events_by_date(spark, input_dir, output_dir, by_day=by_day)

    def publish(family: PointMaps) -> DataFrame:
        maps = family.worded_by(tables)
        dataset = family.dataset
        topics = tables.batch_topics(dataset)
        latest_events = _open_dated_table(spark, output_dir, dataset, by_day).latest(
            topics, maps.days_back
        )
        staged = stage_with_metrics(
            maps.labelled(latest_events), "topic", tables.topic_names(dataset), extent
        )
        maps.publish(staged, job_folder(spark, output_dir, maps.job), run_date)
        return staged.rows.select(
            lit(dataset.name).alias("dataset"),
            *("topic", "anchor_date"),
            col(dataset.record_id).alias("record_id"),
            *("latitude", "longitude"),
        )

    return union_all(run_concurrently(spark, publish, _MAP_FAMILIES))
