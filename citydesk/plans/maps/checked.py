"""Publish request maps only if they pass data quality checks, and log every decision.

    FOLDER/maps/product=graffiti/edition=000002/...    the live bundles
    FOLDER/log/run=20251110T030000/edition=000001/...  one table of decisions per run

A run stages all candidates and computes their metrics in the same job. Only then are the accepted
ones published from the staging table, so a rejected candidate never modifies a live bundle.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    row_number,
    sequence,
    when,
)

from citydesk.errors import StateError
from citydesk.functions.dates import DAY, HOUR, local_time
from citydesk.operators.frames import create_literal_table, union_all
from citydesk.operators.topics import Topic
from citydesk.plans.maps.points import REQUEST_MAPS, PointMaps, extent
from citydesk.plans.maps.reports import MAX_AGE_HOURS, MIN_POINTS
from citydesk.settings import RUN_TIMESTAMP
from citydesk.sinks.bundles import read_bundles, read_manifests
from citydesk.sinks.editions import get_live_version, publish_table
from citydesk.sinks.measured import StagedOutput, stage_with_metrics
from citydesk.sources.schemas import TEXT, TIMESTAMP_NTZ, BIGINT
from citydesk.sources.tables import InputTables
from citydesk.storage import Folder, job_folder

_log = logging.getLogger(__name__)

# Timestamps of the last three nightly runs, replayed when `clocks` is not given.
RECENT_CLOCKS = (RUN_TIMESTAMP - 2 * DAY, RUN_TIMESTAMP - DAY, RUN_TIMESTAMP)

OK = "ok"
EMPTY = "empty"
THIN = "thin"
STALE = "stale"

_COUNT_COLUMNS = ("n_points", "n_null_addresses", "n_duplicates")
_DECISION_SCHEMA = {
    "run_date": "date",
    "topic": TEXT,
    **dict.fromkeys(_COUNT_COLUMNS, BIGINT),
    "verdict": TEXT,
}


@dataclass(frozen=True)
class QualityGate:
    """Point count and freshness thresholds that a map must meet to be published.

    If `hold` is false, a non-empty map that is stale or has too few points only triggers a warning.
    """

    min_points: int = MIN_POINTS
    max_age_hours: int = MAX_AGE_HOURS
    hold: bool = True

    def verdict(self, metrics: Row, clock: datetime) -> str:
        if not metrics.n_points:
            return EMPTY
        if metrics.n_points < self.min_points:
            return THIN
        return STALE if clock - metrics.newest > self.max_age_hours * HOUR else OK

    def admits(self, verdict: str) -> bool:
        return verdict == OK or (verdict != EMPTY and not self.hold)


def _stage_candidates(points: DataFrame, topics: Sequence[Topic]) -> StagedOutput:
    """Stage the candidates and compute metrics. Duplicates are stored once, with `n_copies`."""
    duplicate_window = Window.partitionBy(*points.drop("event_time").columns).orderBy(
        "event_time"
    )
    counted = points.groupBy(*points.columns).agg(count("*").alias("n_copies"))
    flagged = counted.withColumn("is_first", row_number().over(duplicate_window) == 1)

    def build_metrics(in_topic: Column) -> dict[str, Column]:
        def count_points(condition: Column) -> Column:
            return coalesce(F.sum(when(condition, col("n_copies"))), lit(0))

        return extent(in_topic) | {
            "n_points": count_points(in_topic),
            "n_null_addresses": count_points(in_topic & isnull("address")),
            "n_duplicates": count_points(in_topic)
            - count_if(in_topic & col("is_first")),
        }

    rows, metrics = stage_with_metrics(
        flagged, "topic", [topic.name for topic in topics], build_metrics
    )
    exploded = rows.withColumn("copy", explode(sequence(lit(1), "n_copies")))
    return StagedOutput(exploded.select(*points.columns), metrics)


def _read_live_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each live map's `live_run_date` and `live_points`, the row count of its file."""
    manifests = read_manifests(spark, folder)
    run_dates = [
        (topic, manifest["checked_on"]) for topic, manifest in manifests.items()
    ]
    point_counts = (
        read_bundles(spark, folder, {"event_time": TIMESTAMP_NTZ})
        .groupBy("product")
        .count()
    )
    return create_literal_table(
        spark, run_dates, {"topic": TEXT, "live_run_date": "date"}
    ).join(point_counts.toDF("topic", "live_points"), "topic")


def _validate_and_publish(
    maps: PointMaps,
    requests: DataFrame,
    topics: Sequence[Topic],
    folder: str,
    clock: datetime,
    gate: QualityGate,
) -> DataFrame:
    """Build maps from rows loaded by `clock`, publish those that pass, and return the decisions."""
    spark = requests.sparkSession
    run_date = clock.date()
    loaded = requests.where(col("loaded_at") <= local_time(clock))
    candidates = _stage_candidates(maps.points(loaded, topics, run_date), topics)
    accepted, decisions = {}, []
    for topic, metrics in candidates.figures.items():
        verdict = gate.verdict(metrics, clock)
        decisions.append(
            (run_date, topic, *(metrics[name] for name in _COUNT_COLUMNS), verdict)
        )
        if gate.admits(verdict):
            accepted[topic] = metrics
        if verdict != OK:
            outcome = "goes live" if topic in accepted else "is held back"
            _log.warning(
                "The map of %s for %s is %s and %s", topic, run_date, verdict, outcome
            )
    maps.publish(
        StagedOutput(candidates.rows, accepted), folder, run_date, checked_on=run_date
    )
    live_versions = _read_live_versions(spark, folder)
    decisions_df = create_literal_table(spark, decisions, _DECISION_SCHEMA).join(
        live_versions, "topic", "left"
    )
    return decisions_df.select(*_DECISION_SCHEMA, "live_run_date", "live_points")


def publish_checked_maps(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    clocks: Sequence[datetime] = RECENT_CLOCKS,
    min_points: int = MIN_POINTS,
    max_age_hours: int = MAX_AGE_HOURS,
    hold: bool = True,
) -> DataFrame:
    """Publish request maps that pass point count and freshness checks; log each topic's verdict.

    Each timestamp in `clocks` is a separate run over the rows loaded up to that time. A rejected
    map keeps its last published version. If `hold` is false, only empty maps are rejected.

    A run writes its log entry last, so an interrupted run can simply be retried. Rerunning the
    latest run replaces its entry. Earlier runs are not rerun, to avoid republishing outdated maps.
    """
    tables = InputTables(spark, input_dir)
    gate = QualityGate(min_points, max_age_hours, hold)
    maps = REQUEST_MAPS.worded_by(tables)
    requests, topics = maps.read_with_topics(tables)
    folder = job_folder(spark, output_dir, "publish_checked_maps")
    log_folder = Folder(spark, f"{folder}/log")
    entries = []
    for clock in sorted(set(clocks)):
        partition_name = f"run={clock:%Y%m%dT%H%M%S}"
        run_folder = log_folder.subfolder(partition_name)
        if all(
            logged_run <= partition_name
            for logged_run in log_folder.partitions("run").values()
        ):
            decisions = _validate_and_publish(
                maps, requests, topics, f"{folder}/maps", clock, gate
            )
            entries.append(publish_table(decisions.repartition(1), run_folder.path))
        elif live_version := get_live_version(run_folder):
            entries.append(spark.read.parquet(live_version.path))
        else:
            raise StateError(f"{folder} already holds a run after {clock}")
    return union_all(entries)
