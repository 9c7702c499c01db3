"""A streaming change log of service request statuses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null
from pyspark.sql.streaming import DataStreamWriter

from citydesk.operators.ordering import pair_with_previous_row
from citydesk.operators.versions import latest_per_key
from citydesk.sinks.kept_table import MicroBatch, KeptTable, KeyedTable
from citydesk.sources.datasets import REQUESTS
from citydesk.sources.schemas import (
    SERVICE_REQUESTS,
    TEXT,
    TIMESTAMP_NTZ,
    BIGINT,
    subset_schema,
)
from citydesk.sources.tables import InputTables
from citydesk.storage import job_folder
from citydesk.streaming.arrivals import FILES_PER_BATCH, Arrivals, catch_up
from citydesk.streaming.progress import foreach_batch_writer

_ID = REQUESTS.record_id
_VERSION_SCHEMA = subset_schema(
    SERVICE_REQUESTS, (_ID, "loaded_at", "status_description")
)
_CHANGE_COLUMNS = {
    _ID: BIGINT,
    "changed_at": TIMESTAMP_NTZ,
    "previous_loaded_at": TIMESTAMP_NTZ,
    "old_status": TEXT,
    "new_status": TEXT,
}


def detect_status_changes(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the incoming versions whose status differs from the request's previous version.

    A version no newer than the request's row in `existing_df` is ignored as a duplicate.
    """
    lag_columns = {
        "previous_loaded_at": "loaded_at",
        "old_status": "status_description",
    }
    transitions_df = pair_with_previous_row(
        existing_df.unionByName(incoming_df).distinct(),
        [_ID],
        ["loaded_at"],
        lag_columns,
    )
    logged_df = existing_df.select(
        col(_ID).alias("known_id"), col("loaded_at").alias("known_at")
    )
    is_logged = (col(_ID) == col("known_id")) & (col("changed_at") <= col("known_at"))
    return (
        transitions_df.withColumnsRenamed(
            {"loaded_at": "changed_at", "status_description": "new_status"}
        )
        .where(~equal_null("old_status", "new_status"))
        .join(logged_df, is_logged, "left_anti")
    )


def status_changes_table(spark: SparkSession, folder: str) -> KeptTable:
    return KeptTable(spark, f"{folder}/changes", _CHANGE_COLUMNS)


def latest_statuses_table(spark: SparkSession, folder: str) -> KeyedTable:
    def get_latest_versions(versions_df: DataFrame) -> DataFrame:
        return latest_per_key(versions_df, [_ID], "loaded_at")

    return KeyedTable(
        spark, f"{folder}/latest", _VERSION_SCHEMA, _ID, get_latest_versions
    )


def keep_status_changes(requests: DataFrame, folder: str) -> DataStreamWriter:
    """Build a stream writer that appends status changes. Batches must arrive in load order.

    Each request's latest status is stored in a table and never expires, since a request can be
    reopened years later. The changes are committed before that table is updated, so a batch
    replayed after a restart still sees the statuses it started from. Each batch looks up and
    upserts only its own requests.
    """
    spark = requests.sparkSession
    change_log = status_changes_table(spark, folder)
    latest_statuses = latest_statuses_table(spark, folder)

    def log_changes(batch_df: DataFrame, batch: MicroBatch) -> None:
        if not change_log.has_applied(batch):
            change_log.commit(
                detect_status_changes(latest_statuses.current_of(batch_df), batch_df),
                batch=batch,
            )
        if not latest_statuses.has_applied(batch):
            latest_statuses.upsert(batch_df, batch)
        change_log.compact()
        latest_statuses.compact()

    return foreach_batch_writer(requests.select(*_VERSION_SCHEMA), folder, log_changes)


def stream_status_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    stream_dir: str = "",
) -> DataFrame:
    """Log every load that changed the status of an existing request, and return the change log.

    A file must not be older than a file from an earlier load, unless both are in the same batch.
    """
    folder = job_folder(spark, output_dir, "stream_status_changes")
    tables = InputTables(spark, stream_dir or input_dir)
    source = Arrivals(tables, REQUESTS.name, tuple(_VERSION_SCHEMA), files_per_batch)
    return catch_up(source, folder, keep_status_changes, status_changes_table)
