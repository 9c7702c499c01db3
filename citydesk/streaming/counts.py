"""Streaming request counts. There is no watermark, so late rows are always counted."""

from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    month,
    year,
)
from pyspark.sql.streaming import DataStreamWriter

from citydesk.functions.dates import HOUR, hour_start, month_start
from citydesk.operators.periods import PeriodCounter, filter_complete_months
from citydesk.operators.topics import Topics, resolve_topics, tag
from citydesk.session import clone_session
from citydesk.settings import CHART_START, RUN_DATE
from citydesk.sinks.kept_table import MicroBatch, KeptTable
from citydesk.sources.datasets import OPEN_STATUS, REQUESTS
from citydesk.sources.schemas import TEXT, TIMESTAMP_NTZ, BIGINT
from citydesk.sources.tables import InputTables
from citydesk.storage import job_folder, materialize
from citydesk.streaming.arrivals import FILES_PER_BATCH, Arrivals, catch_up
from citydesk.streaming.progress import foreach_batch_writer

WINDOW_HOURS = 24

# The state is only one row per month at any scale, and each partition writes files in every batch.
MONTHLY_STATE_PARTITIONS = 2

# The columns that topic rules match on. Each combination of their values is a request type.
_RULE_COLUMNS = tuple(REQUESTS.rule_columns.values())
_COUNTED_COLUMNS = (REQUESTS.dated_by, *_RULE_COLUMNS)


def monthly_counts_table(spark: SparkSession, folder: str) -> KeptTable:
    schema = {"topic": TEXT, "year": "int", "month": "int", "n_rows": BIGINT}
    return KeptTable(spark, f"{folder}/counts", schema)


def _monthly_state(
    requests: DataFrame, topics: Topics
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return the stateful aggregation and a function that converts its output to counts by topic.

    Compiled topics need one state row per month. A matcher cannot run on a stream, so in that case
    the state has one row per month and request type, and the matcher runs on those rows.
    """
    time_col = REQUESTS.dated_by
    if not callable(topics):
        counter = PeriodCounter(topics, time_col)
        return counter.aggregate(requests), counter.by_topic

    def count_by_topic(state_df: DataFrame) -> DataFrame:
        request_types_df, predicates = topics(materialize(state_df))
        counter = PeriodCounter(predicates, time_col)
        return counter.by_topic(counter.aggregate(request_types_df, col("count")))

    return (
        requests.groupBy(month_start(time_col).alias(time_col), *_RULE_COLUMNS).count(),
        count_by_topic,
    )


def keep_monthly_counts(
    requests: DataFrame, folder: str, topics: Topics, start: date = CHART_START
) -> DataStreamWriter:
    """Build a stream writer that publishes the counts for complete months.

    The streaming state includes the incomplete month, so that month is published in full as soon
    as a row from a later month arrives.
    """
    table = monthly_counts_table(requests.sparkSession, folder)
    monthly_df, count_by_topic = _monthly_state(requests, topics)

    def publish_counts(state_df: DataFrame, batch: MicroBatch) -> None:
        # Republish replayed batches too: Spark only updates its state when the batch is computed.
        table.has_applied(batch)
        # Any counted row provides an anchor date, so the run date fallback is never used here.
        counts_df = filter_complete_months(
            count_by_topic(state_df), start, RUN_DATE
        ).withColumns({"year": year("month_start"), "month": month("month_start")})
        table.commit(counts_df, replacing=table.parts, batch=batch)

    return foreach_batch_writer(monthly_df, folder, publish_counts).outputMode(
        "complete"
    )


def stream_monthly_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    stream_dir: str = "",
) -> DataFrame:
    """Update and return the monthly counts for the request trend topics."""
    topics = InputTables(spark, input_dir).batch_topics(REQUESTS, trend_only=True)
    state_conf = {"spark.sql.shuffle.partitions": MONTHLY_STATE_PARTITIONS}
    session = spark if callable(topics) else clone_session(spark, state_conf)
    tables = InputTables(session, stream_dir or input_dir)
    folder = job_folder(spark, output_dir, "stream_monthly_counts")
    source = Arrivals(tables, REQUESTS.name, _COUNTED_COLUMNS, files_per_batch)
    build_writer = partial(keep_monthly_counts, topics=topics)
    catch_up(source, folder, build_writer, monthly_counts_table)
    return monthly_counts_table(spark, folder).read()


def rolling_day_table(spark: SparkSession, folder: str) -> KeptTable:
    schema = {
        "topic": TEXT,
        "window_end": TIMESTAMP_NTZ,
        "n_rows": BIGINT,
        "n_open": BIGINT,
    }
    return KeptTable(spark, f"{folder}/windows", schema, layout="year(window_end)")


def keep_rolling_day_counts(
    requests: DataFrame, folder: str, topics: Topics
) -> DataStreamWriter:
    """Build a stream writer that counts requests per topic in 24-hour windows sliding hourly.

    Each batch is pre-aggregated by hour, so hourly counts rather than raw rows are exploded into
    24 windows. These are then added to the stored counts in the affected year partitions.
    """
    table = rolling_day_table(requests.sparkSession, folder)

    def explode_windows(hourly_df: DataFrame, hour_offsets: Iterable[int]) -> DataFrame:
        exploded_df = hourly_df.withColumn(
            "later", explode(lit([n * HOUR for n in hour_offsets]))
        )
        return exploded_df.selectExpr(
            "topic", "hour + later AS window_end", "n_rows", "n_open"
        )

    def merge_counts(batch_df: DataFrame, batch: MicroBatch) -> None:
        if table.has_applied(batch):
            return
        tagged_df = tag(*resolve_topics(batch_df, topics)).where(
            isnotnull("topic_time")
        )
        is_open = col(REQUESTS.status) == OPEN_STATUS
        hourly_df = materialize(
            tagged_df.groupBy("topic", hour_start("topic_time").alias("hour")).agg(
                count("*").alias("n_rows"), count_if(is_open).alias("n_open")
            )
        )
        affected_years = table.parts_of(explode_windows(hourly_df, (1, WINDOW_HOURS)))
        totals_df = (
            table.read(affected_years)
            .unionByName(explode_windows(hourly_df, range(1, WINDOW_HOURS + 1)))
            .groupBy("topic", "window_end")
            .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_open").alias("n_open"))
        )
        table.commit(totals_df, affected_years, batch)

    return foreach_batch_writer(requests, folder, merge_counts)


def stream_rolling_day_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    stream_dir: str = "",
) -> DataFrame:
    """Update and return the hourly series of rolling 24-hour counts for each request topic."""
    tables = InputTables(spark, stream_dir or input_dir)
    topics = InputTables(spark, input_dir).batch_topics(REQUESTS)
    folder = job_folder(spark, output_dir, "stream_rolling_day_counts")
    source = Arrivals(
        tables, REQUESTS.name, (*_COUNTED_COLUMNS, REQUESTS.status), files_per_batch
    )
    build_writer = partial(keep_rolling_day_counts, topics=topics)
    return catch_up(source, folder, build_writer, rolling_day_table)
