"""Streaming incident jobs: deduplicated ingestion and map points for the latest week."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, to_date
from pyspark.sql.streaming import DataStreamWriter

from citydesk.functions.labels import lookup
from citydesk.operators.anchors import filter_to_anchor_windows, get_latest_dates
from citydesk.operators.topics import Topics, resolve_topics
from citydesk.settings import WEEK_DAYS_BACK
from citydesk.sinks.kept_table import MicroBatch, KeptTable, id_bucket
from citydesk.sources import schemas
from citydesk.sources.datasets import INCIDENTS
from citydesk.sources.tables import InputTables
from citydesk.storage import job_folder
from citydesk.streaming.arrivals import FILES_PER_BATCH, Arrivals, catch_up
from citydesk.streaming.progress import foreach_batch_writer

_POINT_COLUMNS = (
    "row_id",
    "incident_datetime",
    "incident_category",
    "latitude",
    "longitude",
    "incident_date",
)


def landed_incidents_table(spark: SparkSession, folder: str) -> KeptTable:
    return KeptTable(
        spark, f"{folder}/incidents", schemas.INCIDENTS, id_bucket(spark, "row_id")
    )


def keep_landed_incidents(incidents: DataFrame, folder: str) -> DataStreamWriter:
    """Build a stream writer that appends incidents to a table, deduplicated by `row_id`.

    A duplicate can arrive arbitrarily late, so Spark's streaming deduplication could never evict an
    ID from its state, and it would send all copies of a row to one task. Instead, each batch is
    deduplicated before the shuffle and anti-joined against the IDs in the table buckets it touches.
    The per-batch folders are compacted as they accumulate.
    """
    table = landed_incidents_table(incidents.sparkSession, folder)

    def append_new_incidents(batch_df: DataFrame, batch: MicroBatch) -> None:
        if not table.has_applied(batch):
            existing_df = table.rows_with_ids_of(batch_df, "row_id")
            new_df = batch_df.dropDuplicates(["row_id"]).join(
                existing_df, "row_id", "left_anti"
            )
            table.commit(new_df, batch=batch)
        table.compact()

    return foreach_batch_writer(incidents, folder, append_new_incidents)


def stream_dedupe_incidents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    stream_dir: str = "",
) -> DataFrame:
    """Deduplicate and ingest new incident rows, and return the landed table."""
    folder = job_folder(spark, output_dir, "stream_dedupe_incidents")
    tables = InputTables(spark, stream_dir or input_dir)
    source = Arrivals(tables, INCIDENTS.name, tuple(schemas.INCIDENTS), files_per_batch)
    return catch_up(
        source, folder, keep_landed_incidents, landed_incidents_table
    ).select(
        "row_id",
        "incident_number",
        "incident_datetime",
        "report_datetime",
        "incident_category",
        "intersection",
    )


def recent_points_table(spark: SparkSession, folder: str) -> KeptTable:
    point_schema = schemas.subset_schema(schemas.INCIDENTS, _POINT_COLUMNS)
    schema = {"topic": schemas.TEXT, "anchor_date": "date", **point_schema}
    return KeptTable(spark, f"{folder}/points", schema, layout="topic")


def keep_recent_points(
    incidents: DataFrame, folder: str, topics: Topics, days_back: int = WEEK_DAYS_BACK
) -> DataStreamWriter:
    """Build a stream writer that maintains each topic's recent geolocated incidents.

    The window covers the topic's latest date (its anchor) and the preceding `days_back` days.
    Anchors only move forward, so an expired point never re-enters its window, and the stored
    points and anchors are the only state needed. Only changed topic partitions are rewritten.
    """
    table = recent_points_table(incidents.sparkSession, folder)

    def update_points(batch_df: DataFrame, batch: MicroBatch) -> None:
        if table.has_applied(batch):
            return
        batch_df, predicates = resolve_topics(batch_df, topics)
        anchors = {}
        for topic, latest_date in get_latest_dates(batch_df, predicates).items():
            anchor = max(
                latest_date,
                date.fromisoformat(table.notes.get(topic, str(latest_date))),
            )
            if (anchor - latest_date).days <= days_back:
                anchors[topic] = anchor
        if not anchors:
            table.commit(None, batch=batch)
            return
        retained_df = (
            table.read(anchors)
            .withColumn("anchor_date", lookup("topic", anchors))
            .where(datediff("anchor_date", to_date(INCIDENTS.dated_by)) <= days_back)
        )
        located_df = batch_df.where(INCIDENTS.point.is_located())
        new_df = filter_to_anchor_windows(
            located_df, predicates, anchors, days_back
        ).select(*retained_df.columns)
        metadata = {
            **table.notes,
            **{topic: str(anchor) for topic, anchor in anchors.items()},
        }
        table.commit(retained_df.unionByName(new_df), anchors, batch, metadata)

    return foreach_batch_writer(incidents, folder, update_points)


def stream_recent_points(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    stream_dir: str = "",
) -> DataFrame:
    """Update and return the latest week of map points for each incident topic."""
    tables = InputTables(spark, stream_dir or input_dir)
    folder = job_folder(spark, output_dir, "stream_recent_points")
    columns = (*_POINT_COLUMNS, "incident_subcategory")
    source = Arrivals(tables, INCIDENTS.name, columns, files_per_batch)
    topics = InputTables(spark, input_dir).batch_topics(INCIDENTS)
    build_writer = partial(keep_recent_points, topics=topics)
    return catch_up(source, folder, build_writer, recent_points_table).drop(
        INCIDENTS.dated_by
    )
