"""Refresh a housing feed only when its source file has changed.

The input stream is the daily header checks for each file. `FOLDER/current` holds every feed's last
ingested release and serves as an input folder for the housing jobs.
"""

import logging
import uuid
from collections.abc import Callable, Collection, Mapping
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from citydesk.errors import ChangedInputError, StateError
from citydesk.operators.frames import union_with_label
from citydesk.operators.versions import latest_per_key
from citydesk.session import run_concurrently
from citydesk.sinks.kept_table import MicroBatch, KeptTable
from citydesk.sources.schemas import FEED_PANELS, SOURCE_CHECKS, TEXT, to_ddl
from citydesk.sources.tables import InputTables
from citydesk.storage import Folder, job_folder, materialize, save_table
from citydesk.streaming.arrivals import (
    FILES_PER_BATCH,
    HIGH_WATER_MARKS_DIR,
    Arrivals,
    catch_up,
)
from citydesk.streaming.progress import CHECKPOINT_DIR, foreach_batch_writer

_log = logging.getLogger(__name__)

INGEST, SKIP, FAIL = "ingest", "skip", "fail"

# A feed's last ingested etag, last_modified and release_date.
Version = tuple[str | None, str | None, date]

_DECISION_SCHEMA = {
    **SOURCE_CHECKS,
    "action": TEXT,
    "current_release": "date",
    "reason": TEXT,
}

# Archived on a state reset. The last two move last, as a mismatch between them triggers the reset.
_STATE_DIRS = ("versions", HIGH_WATER_MARKS_DIR, "log", CHECKPOINT_DIR)


def _load_feed_versions(versions_dir: Folder, query_id: str) -> dict[str, Version]:
    """Load each feed's latest version, or an empty dict if the state file is missing or corrupt."""
    state_files = [name for name in versions_dir.names() if name.startswith(query_id)]
    try:
        state = versions_dir.read_state(state_files[-1]) if state_files else {}
        return {
            feed: (etag, last_modified, date.fromisoformat(release))
            for feed, (etag, last_modified, release) in state.items()
        }
    except (StateError, ValueError, TypeError):
        _log.warning(
            "Cannot read the versions in %s; starting afresh", versions_dir.path
        )
        return {}


def decide_check_actions(
    checks: DataFrame,
    known_versions: Mapping[str, Version],
    validation_errors: Mapping[tuple[str, date], str | None],
    etag_decides: bool,
) -> DataFrame:
    """Add the `action`, resulting `current_release` and any failure `reason` to each check.

    A check is skipped if its etag or last_modified matches the last ingest; with `etag_decides`,
    only the etag is compared when both have one. Any other check fails if its feed and release have
    a validation error, and is ingested if not. Each decision depends on the previous ones, so a
    feed's daily checks are processed sequentially, in constant memory.
    """

    def is_unchanged(check, version):
        etag, last_modified, _ = version
        if etag and check["etag"] and (etag_decides or check["etag"] == etag):
            return check["etag"] == etag
        return bool(last_modified) and check["last_modified"] == last_modified

    def process_partition(batches):
        versions = dict(known_versions)
        for batch in batches:
            actions, releases, reasons = [], [], []
            for check in batch.to_pylist():
                feed = check["feed"]
                release = check["release_date"]
                should_skip = feed in versions and is_unchanged(check, versions[feed])
                reasons.append(
                    None if should_skip else validation_errors.get((feed, release))
                )
                actions.append(SKIP if should_skip else FAIL if reasons[-1] else INGEST)
                if actions[-1] == INGEST:
                    versions[feed] = check["etag"], check["last_modified"], release
                releases.append(versions[feed][2] if feed in versions else None)
            yield (
                batch.append_column("action", pa.array(actions, pa.string()))
                .append_column("current_release", pa.array(releases, pa.date32()))
                .append_column("reason", pa.array(reasons, pa.string()))
            )

    sorted_df = checks.repartition("feed").sortWithinPartitions(
        "checked_at", "check_id"
    )
    return sorted_df.select(*SOURCE_CHECKS).mapInArrow(
        process_partition, to_ddl(_DECISION_SCHEMA)
    )


def check_log_table(spark: SparkSession, folder: str) -> KeptTable:
    return KeptTable(spark, f"{folder}/log", _DECISION_SCHEMA)


def build_feed_writer(
    checks: DataFrame,
    folder: str,
    feeds: Collection[str],
    ingest: Callable[[str, date], None],
    validator: Callable[[str, date], str | None] | None = None,
    etag_decides: bool = False,
) -> DataStreamWriter:
    """Build a stream writer that ingests each changed release unless `validator` returns an error.

    Each batch ingests, then writes the log, and only then saves the versions, so a restart at any
    point reproduces the same decisions. Only a feed's last ingest in a batch is run, since it would
    immediately overwrite the earlier ones.
    """
    spark = checks.sparkSession
    check_log = check_log_table(spark, folder)
    versions_dir = Folder(spark, f"{folder}/versions")

    def validate_releases(batch_df: DataFrame) -> dict[tuple[str, date], str | None]:
        releases = (
            batch_df.select("feed", "release_date").distinct().collect()
            if validator
            else []
        )
        return dict(
            zip(
                map(tuple, releases),
                run_concurrently(spark, lambda x: validator(*x), releases),
            )
        )

    def refresh_feeds(batch_df: DataFrame, batch: MicroBatch) -> None:
        is_logged = check_log.has_applied(batch)
        state_file = f"{batch.stream}-{batch.number:010d}.json"
        if is_logged and versions_dir.has(state_file):
            return
        versions = _load_feed_versions(versions_dir, batch.stream)
        decisions_df = materialize(
            decide_check_actions(
                batch_df, versions, validate_releases(batch_df), etag_decides
            )
        )
        changed_df = decisions_df.where(col("action") == INGEST)
        latest_checks = latest_per_key(
            changed_df, ["feed"], "checked_at", "check_id"
        ).collect()
        run_concurrently(
            spark, lambda check: ingest(check.feed, check.release_date), latest_checks
        )
        versions |= {
            row.feed: (row.etag, row.last_modified, row.release_date)
            for row in latest_checks
        }
        if not is_logged:
            check_log.commit(decisions_df, batch=batch)
        versions_dir.create_json(state_file, versions)
        check_log.compact()

    return foreach_batch_writer(
        checks.where(col("feed").isin(*feeds)), folder, refresh_feeds
    )


def keep_feeds_current(
    checks: DataFrame,
    folder: str,
    panels: Mapping[str, DataFrame],
    etag_decides: bool = False,
) -> DataStreamWriter:
    """Build a stream writer that saves each feed's latest changed release as its current table."""

    def save_release(feed: str, release: date) -> None:
        release_df = panels[feed].where(col("release_date") == release)
        save_table(release_df, f"{folder}/current/{FEED_PANELS[feed]}.parquet")

    return build_feed_writer(
        checks, folder, panels, save_release, etag_decides=etag_decides
    )


def stream_source_checks(
    tables: InputTables,
    folder: str,
    build_writer: Callable[[DataFrame, str], DataStreamWriter],
    files_per_batch: int,
) -> None:
    """Process new checks. If the state is corrupt or stale, archive it and rerun from scratch."""
    source = Arrivals(tables, "source_checks", tuple(SOURCE_CHECKS), files_per_batch)
    run_stream = partial(catch_up, source, folder, build_writer, check_log_table)
    try:
        run_stream()
    except (StateError, ChangedInputError) as error:
        job_dir = Folder(tables.spark, folder)
        archive_path = f"_superseded/{uuid.uuid4().hex}"
        _log.warning(
            "%s; starting afresh, with the old state in %s", error, archive_path
        )
        for name in filter(job_dir.has, _STATE_DIRS):
            job_dir.promote(name, f"{archive_path}/{name}")
        run_stream()


def housing_refresh_on_change(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    stream_dir: str = "",
    etag_decides: bool = False,
) -> DataFrame:
    """Process the header checks for the housing files and return the outcome of each check."""
    tables = InputTables(spark, input_dir)
    panels = {
        feed: tables.read(panel, ["release_date"])
        for feed, panel in FEED_PANELS.items()
    }
    folder = job_folder(spark, output_dir, "housing_refresh_on_change")
    build_writer = partial(keep_feeds_current, panels=panels, etag_decides=etag_decides)
    stream_source_checks(
        InputTables(spark, stream_dir or input_dir),
        folder,
        build_writer,
        files_per_batch,
    )

    releases = {feed: panel.select("release_date") for feed, panel in panels.items()}
    row_counts_df = (
        union_with_label("feed", releases)
        .groupBy("feed", col("release_date").alias("current_release"))
        .agg(count("*").alias("current_rows"))
    )
    return (
        check_log_table(spark, folder)
        .read()
        .join(row_counts_df, ["feed", "current_release"], "left")
        .select("check_id", "feed", "action", "current_release", "current_rows")
        .fillna({"current_rows": 0})
    )
