"""A date-partitioned event table for reading each topic's latest days without a full scan.

    FOLDER/rows/period=2025-11-01/...    event rows
    FOLDER/newest/edition=000003/...     summary: latest timestamp per event type and period

An event type is a distinct combination of values in the columns used by topic rules. The small
summary table provides the anchor date for any existing or new topic, and remains valid when the
rules change.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    lit,
    octet_length,
    to_date,
)

from citydesk.errors import InputError
from citydesk.operators.anchors import join_anchor_windows
from citydesk.operators.frames import union_all
from citydesk.operators.joins import hint_lookup_join
from citydesk.operators.periods import MONTHS, Period
from citydesk.operators.topics import Topics, resolve_topics, tag
from citydesk.sinks.editions import get_live_version, publish_table
from citydesk.sources import schemas
from citydesk.sources.datasets import Dataset
from citydesk.storage import Folder, scratch_table

# Per-row overhead in a broadcast hash table, excluding string data.
_ENTRY_BYTES = 128


class DatedTable:
    """A dataset's rows, partitioned by the `period` of its date column."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dataset: Dataset,
        period: Period = MONTHS,
    ):
        self._spark = spark
        self._folder = folder
        self._dataset = dataset
        self._period = period

    def rows(self) -> DataFrame:
        schema = schemas.to_ddl(
            {**schemas.TABLES[self._dataset.name], "period": "date"}
        )
        return self._spark.read.schema(schema).parquet(f"{self._folder}/rows")

    def summary(self) -> DataFrame:
        """Return the latest timestamp and `n_rows` per event type and `period`."""
        if not (
            live_version := get_live_version(
                Folder(self._spark, f"{self._folder}/newest")
            )
        ):
            raise InputError(f"Nothing has been stored in {self._folder}")
        return self._spark.read.parquet(live_version.path)

    def store(self, df: DataFrame, since: date | None = None) -> None:
        """Overwrite the table with `df` and refresh the summary.

        If `since` is set, overwrite only the partitions present in `df` from the period containing
        that date onward.
        """
        date_col = self._dataset.dated_by
        rule_cols = self._dataset.rule_columns.values()
        in_refresh_range = lit(True)
        retained_summaries = []
        if since:
            first_period = self._period.start(lit(since))
            in_refresh_range = col("period") >= first_period
            df = df.where(col(date_col) >= first_period.cast(schemas.TIMESTAMP_NTZ))
            retained_summaries = [
                self.summary().where(~in_refresh_range.eqNullSafe(True))
            ]
        partitioned = df.withColumn("period", self._period.start(date_col)).hint(
            "rebalance", "period"
        )
        writer = partitioned.write.mode("overwrite").partitionBy("period")
        writer.option("partitionOverwriteMode", "dynamic" if since else "static")
        writer.parquet(f"{self._folder}/rows")
        grouped = self.rows().where(in_refresh_range).groupBy(*rule_cols, "period")
        new_summary = grouped.agg(
            F.max(date_col).alias(date_col), count("*").alias("n_rows")
        )
        publish_table(
            union_all([new_summary, *retained_summaries]), f"{self._folder}/newest"
        )

    def latest(self, topics: Topics, days_back: int) -> DataFrame:
        """Return tagged rows for each topic's `anchor_date` and the preceding `days_back` days."""
        tagged_summary = tag(*resolve_topics(self.summary(), topics))
        anchors = tagged_summary.groupBy("topic").agg(
            F.max(to_date("topic_time")).alias("anchor_date")
        )
        tagged = (
            self._tagged_like(tagged_summary)
            if callable(topics)
            else tag(self.rows(), topics)
        )
        return join_anchor_windows(tagged, anchors, days_back, self._period)

    def _tagged_like(self, tagged_summary: DataFrame) -> DataFrame:
        """Tag rows by joining to `tagged_summary`, since a matcher would scan every partition."""
        event_type = array(*self._dataset.rule_columns.values())
        topic_lookup = scratch_table(
            tagged_summary.select(event_type.alias("kind"), "topic").distinct()
        )
        text_bytes = octet_length(concat_ws("", "topic", "kind"))
        hinted_lookup = hint_lookup_join(topic_lookup, _ENTRY_BYTES + text_bytes)
        tagged = self.rows().join(hinted_lookup, event_type == col("kind")).drop("kind")
        return tagged.withColumn("topic_time", col(self._dataset.dated_by))
