"""Incrementally merge nightly loads of service requests, including corrections and duplicates.

A version replaces a stored one only if it was loaded later. Loads are therefore idempotent and can
be applied in any order, and an interrupted job can simply be rerun.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, explode, isnotnull, lit

from citydesk.functions.dates import month_start
from citydesk.operators.batches import BACKFILL_BATCHES, split_by_arrival_time
from citydesk.operators.frames import union_all
from citydesk.operators.topics import Topics, resolve_topics, topic_memberships
from citydesk.operators.versions import latest_per_key
from citydesk.sinks.kept_table import KeptTable, KeyedTable
from citydesk.sources.datasets import OPEN_STATUS, REQUESTS
from citydesk.sources.schemas import (
    SERVICE_REQUESTS,
    TEXT,
    TIMESTAMP_NTZ,
    BIGINT,
    subset_schema,
)
from citydesk.sources.tables import InputTables
from citydesk.storage import job_folder

_ID = REQUESTS.record_id

_SELECTED_COLUMNS = (
    _ID,
    "requested_datetime",
    "status_description",
    "service_name",
    "service_subtype",
    "service_details",
    "address",
    "lat",
    "long",
    "loaded_at",
)


def _get_latest_versions(versions: DataFrame, **summaries: Column) -> DataFrame:
    return latest_per_key(versions, [_ID], "loaded_at", **summaries)


class CurrentRequests:
    """A persisted table with the latest version of each request and its first load time."""

    SCHEMA = {
        **subset_schema(SERVICE_REQUESTS, _SELECTED_COLUMNS),
        "first_loaded_at": TIMESTAMP_NTZ,
    }

    def __init__(self, spark: SparkSession, folder: str):
        deduplicate = partial(
            _get_latest_versions, first_loaded_at=F.min("first_loaded_at")
        )
        self.table = KeyedTable(spark, folder, self.SCHEMA, _ID, deduplicate)

    def apply(self, batch: DataFrame) -> None:
        """Upsert a batch of requests, writing only the rows in that batch."""
        self.table.upsert(batch.withColumn("first_loaded_at", col("loaded_at")))
        self.table.compact()


def _count_deltas(entries: DataFrame, sign: int) -> DataFrame:
    return entries.where(isnotnull("month_start")).select(
        explode("topics").alias("topic"),
        "month_start",
        lit(sign).alias("n_requests"),
        (col("is_open").cast("int") * sign).alias("n_open"),
    )


class MonthlyRequestCounts:
    """Incrementally maintained counts of distinct requests per topic and month.

    A narrow ledger table tracks each request's current topics and month. A batch retracts the old
    rows of its requests and adds the new ones. The counts record which ledger version they reflect,
    so if a job fails between the two writes, the next batch recomputes them from the ledger.
    """

    SCHEMA = {
        "topic": TEXT,
        "month_start": "date",
        "n_requests": BIGINT,
        "n_open": BIGINT,
    }
    _LEDGER = {
        _ID: BIGINT,
        "loaded_at": TIMESTAMP_NTZ,
        "topics": "array<string>",
        "month_start": "date",
        "is_open": "boolean",
    }

    def __init__(self, spark: SparkSession, folder: str, topics: Topics):
        self._topics = topics
        self.ledger = KeyedTable(
            spark, f"{folder}/ledger", self._LEDGER, _ID, _get_latest_versions
        )
        self.table = KeptTable(spark, f"{folder}/counts", self.SCHEMA)

    def apply(self, batch: DataFrame) -> None:
        batch, topics = resolve_topics(batch, self._topics)
        entries = batch.select(
            _ID,
            "loaded_at",
            array_compact(topic_memberships(topics)).alias("topics"),
            month_start("requested_datetime").alias("month_start"),
            col("status_description").eqNullSafe(OPEN_STATUS).alias("is_open"),
        )
        is_in_sync = self.table.notes.get("ledger_version", 0) == self.ledger.version
        base_counts = (
            self.table.read() if is_in_sync else _count_deltas(self.ledger.read(), 1)
        )
        before = self.ledger.current_of(entries)
        after = _get_latest_versions(before.unionByName(entries))
        self.ledger.upsert(entries)
        self.ledger.compact()
        totals = (
            union_all([base_counts, _count_deltas(before, -1), _count_deltas(after, 1)])
            .groupBy("topic", "month_start")
            .agg(
                F.sum("n_requests").alias("n_requests"), F.sum("n_open").alias("n_open")
            )
            .where(col("n_requests") > 0)
        )
        self.table.commit(
            totals, self.table.parts, notes={"ledger_version": self.ledger.version}
        )


def _backfill(
    target: CurrentRequests | MonthlyRequestCounts, history: DataFrame, n_batches: int
) -> DataFrame:
    for batch_filter in split_by_arrival_time(history, "loaded_at", n_batches):
        target.apply(history.where(batch_filter))
    return target.table.read()


def upsert_request_versions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Upsert service request loads into a persisted table with one row per request."""
    current = CurrentRequests(
        spark, job_folder(spark, output_dir, "upsert_request_versions")
    )
    history = InputTables(spark, input_dir).read(
        REQUESTS.name, _SELECTED_COLUMNS, sparse=True
    )
    return _backfill(current, history, n_batches)


def incremental_monthly_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Maintain distinct request counts per topic and month as loads insert and update requests."""
    tables = InputTables(spark, input_dir)
    folder = job_folder(spark, output_dir, "incremental_monthly_counts")
    counts = MonthlyRequestCounts(spark, folder, tables.batch_topics(REQUESTS))
    return _backfill(counts, tables.read(REQUESTS.name), n_batches)
