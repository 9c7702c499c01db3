"""Tests for streaming state across micro-batches: late data, restarts, and failure recovery."""

from datetime import date
from functools import partial
from itertools import count
from pathlib import Path

import pytest

from citydesk.plans.housing.metro import metro_metric_series
from citydesk.sources import schemas
from citydesk.sources.datasets import INCIDENTS, REQUESTS
from citydesk.sources.tables import InputTables
from citydesk.streaming import counts, housing, incidents, statuses
from tests.support import (
    RULES,
    at,
    check,
    get_file_mtimes,
    incident,
    make_metro_month,
    request,
    rows,
    stopping_before,
    write_table,
)


@pytest.fixture
def stream(spark, output):
    """Return a factory for runners that write input rows and process them with a new query."""

    def make_stream_runner(table, build_writer):
        file_ids = count()

        def run_stream(*new_rows):
            if new_rows:
                write_table(
                    f"{output}/inbox/{next(file_ids)}.parquet", table, list(new_rows)
                )
            reader = spark.readStream.schema(schemas.to_ddl(schemas.TABLES[table]))
            writer = build_writer(reader.parquet(f"{output}/inbox"), output)
            writer.trigger(availableNow=True).start().awaitTermination()

        return run_stream

    return make_stream_runner


@pytest.fixture
def topics(spark, input_of):
    return InputTables(spark, input_of(topic_rules=RULES)).topics


def uncommit_last_batch(output):
    """Simulate a crash after the last batch was processed but before its checkpoint commit."""
    commits_dir = Path(output, "progress", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


def test_publishes_full_month_once_any_later_month_has_a_row(
    spark, stream, topics, output
):
    run_stream = stream(
        REQUESTS.name, partial(counts.keep_monthly_counts, topics=topics(REQUESTS))
    )

    def read_monthly_counts():
        return rows(
            counts.monthly_counts_table(spark, output).read(), "year", "month", "n_rows"
        )

    run_stream(request("2025-01-10"), request("2025-02-01"), request(None))
    assert read_monthly_counts() == [(2025, 1, 1)]
    run_stream(
        request("2025-02-28 23:59"),
        request("2020-01-01"),
        request("2025-03-01", "Other"),
    )
    uncommit_last_batch(output)
    run_stream()
    assert read_monthly_counts() == [(2020, 1, 1), (2025, 1, 1), (2025, 2, 2)]


def test_each_row_counts_once_in_24_windows(spark, stream, topics, output, monkeypatch):
    build_writer = partial(counts.keep_rolling_day_counts, topics=topics(REQUESTS))
    run_stream = stream(REQUESTS.name, build_writer)
    run_stream(request("2025-01-01 00:00", status_description="Open"))
    with stopping_before(monkeypatch, "windows/commits"):
        run_stream(request("2024-12-31 01:59:59"))
    run_stream()
    uncommit_last_batch(output)
    run_stream()

    windows = rows(
        counts.rolling_day_table(spark, output).read(), "window_end", "n_rows", "n_open"
    )
    assert sum(n_rows for _, n_rows, _ in windows) == 48
    assert windows[::23] == [
        (at("2024-12-31 02:00"), 1, 0),
        (at("2025-01-01 01:00"), 2, 1),
        (at("2025-01-02 00:00"), 1, 1),
    ]


def test_points_expire_as_anchor_date_advances(spark, stream, topics, output):
    build_writer = partial(incidents.keep_recent_points, topics=topics(INCIDENTS))
    run_stream = stream(INCIDENTS.name, build_writer)

    def read_points(topic):
        return incidents.recent_points_table(spark, output).read([topic])

    def read_anchor_and_incident_days():
        points = rows(read_points("violent_crime"), "anchor_date", "incident_date")
        return [
            (anchor_date.day, incident_date.day)
            for anchor_date, incident_date in points
        ]

    run_stream(
        incident("2025-10-01"),
        incident("2025-10-03"),
        incident("2025-10-01", "Drug Offense"),
    )
    drug_files = read_points("drugs").inputFiles()
    run_stream(incident("2025-10-10"), incident("2025-01-01", "Drug Offense"))
    assert read_anchor_and_incident_days() == [(10, 3), (10, 10)]
    run_stream(incident("2025-10-02"), incident("2025-10-03"))
    uncommit_last_batch(output)
    run_stream()
    assert read_anchor_and_incident_days() == [(10, 3), (10, 3), (10, 10)]
    run_stream(incident("2025-10-25", latitude=None))
    run_stream(incident("2025-10-12"))
    assert read_anchor_and_incident_days() == []
    assert read_points("drugs").inputFiles() == drug_files


def test_drops_duplicates_regardless_of_lateness(spark, stream, output, monkeypatch):
    run_stream = stream(INCIDENTS.name, incidents.keep_landed_incidents)
    old = incident("2018-01-01", cnn="7")
    undated = incident(None)
    new = incident("2025-11-09")
    run_stream(old, old, new)
    with stopping_before(monkeypatch, "incidents/commits"):
        run_stream(undated, old)
    run_stream(new, undated)
    landed_df = incidents.landed_incidents_table(spark, output).read()
    expected = [(row["row_id"], row.get("cnn")) for row in (old, undated, new)]
    assert rows(landed_df, "row_id", "cnn") == expected


@pytest.mark.parametrize("stopped_table", ["changes", "latest"])
def test_status_changes_are_logged_once(
    spark, stream, output, monkeypatch, stopped_table
):
    def make_version(day, status):
        return request(
            "2020-01-01", id=1, loaded=f"2025-01-0{day}", status_description=status
        )

    run_stream = stream(REQUESTS.name, statuses.keep_status_changes)
    run_stream(make_version(1, "Open"), make_version(2, "Open"))
    with stopping_before(monkeypatch, f"{stopped_table}/commits"):
        run_stream(
            make_version(4, "Closed"),
            make_version(3, None),
            make_version(3, None),
            make_version(2, "Open"),
        )
    run_stream(make_version(3, None), make_version(5, "Open"))

    changes = rows(statuses.status_changes_table(spark, output).read())
    assert [
        (ts.day, prev_ts.day, old, new) for _, ts, prev_ts, old, new in changes
    ] == [
        (3, 2, "Open", None),
        (4, 3, None, "Closed"),
        (5, 4, "Closed", "Open"),
    ]


@pytest.mark.parametrize(("step", "nth"), [("incidents/commits", 2), ("marks/", 1)])
def test_backfill_resumes_and_reads_new_files_in_place(
    spark, tmp_path, output, monkeypatch, step, nth
):
    def run_backfill():
        return incidents.stream_dedupe_incidents(
            spark, str(tmp_path), output, files_per_batch=3
        )

    for i in range(9):
        write_table(
            tmp_path / f"incidents.parquet/{i}.parquet", "incidents", [incident(None)]
        )
    with stopping_before(monkeypatch, step, nth):
        run_backfill()
    assert run_backfill().count() == 9
    write_table(
        tmp_path / "incidents.parquet/tonight.parquet", "incidents", [incident(None)]
    )
    assert run_backfill().count() == 10

    job_dir = Path(output, "stream_dedupe_incidents")
    assert incidents.landed_incidents_table(spark, str(job_dir)).version == 4
    assert all(
        path.is_relative_to(job_dir / "incidents")
        for path in job_dir.rglob("*.parquet")
    )


FIRST = date(2025, 9, 4)
SECOND = date(2025, 10, 2)


@pytest.fixture
def feed(spark, stream, input_of):
    """Return a source-check stream factory for a feed with a one-row, then a two-row release."""
    panel = [make_metro_month("202508", release=FIRST)]
    panel += [make_metro_month(month, release=SECOND) for month in ("202508", "202509")]
    panels = {
        "metro": InputTables(spark, input_of(metro_panel=panel)).read("metro_panel")
    }

    def make_feed_runner(**options):
        build_writer = partial(housing.keep_feeds_current, panels=panels, **options)
        return stream("source_checks", build_writer)

    return make_feed_runner


def read_logged_actions(spark, output):
    log_df = housing.check_log_table(spark, output).read()
    return [action for _, action in rows(log_df, "checked_at", "action")]


def test_unchanged_feed_is_not_rewritten(spark, feed, output):
    run_stream = feed()
    run_stream(check("2025-09-04", "a", "Thu", FIRST))
    initial_mtimes = get_file_mtimes(f"{output}/current")
    run_stream(
        check("2025-09-05", "b", "Thu", SECOND), check("2025-09-06", "a", None, SECOND)
    )
    assert get_file_mtimes(f"{output}/current") == initial_mtimes
    run_stream(check("2025-09-07", "", None, SECOND))
    assert read_logged_actions(spark, output) == ["ingest", "skip", "skip", "ingest"]
    assert metro_metric_series(spark, f"{output}/current").count() == 8


def test_etag_decides_gives_etag_precedence_over_last_modified(spark, feed, output):
    headers = [("a", "Thu"), ("b", "Thu"), ("b", "Fri"), (None, "Thu")]
    feed(etag_decides=True)(
        *(check(f"2025-09-1{i}", *pair) for i, pair in enumerate(headers))
    )
    assert read_logged_actions(spark, output) == ["ingest", "ingest", "skip", "skip"]


@pytest.mark.parametrize("stopped_at", ["log/commits", "versions"])
def test_interrupted_refresh_logs_each_check_exactly_once(
    spark, feed, output, monkeypatch, stopped_at
):
    run_stream = feed()
    run_stream(check("2025-09-04", "a", "Thu", FIRST))
    with stopping_before(monkeypatch, stopped_at):
        run_stream(check("2025-10-02", "b", "Fri", SECOND))
    run_stream(check("2025-10-03", "b", "Fri", SECOND))
    assert read_logged_actions(spark, output) == ["ingest", "ingest", "skip"]
    assert InputTables(spark, f"{output}/current").read("metro_panel").count() == 2


@pytest.mark.parametrize("damage", ['{"metro": ["a"', "[]", None])
def test_reingests_when_version_state_is_corrupt_or_missing(
    spark, feed, output, damage
):
    run_stream = feed()
    run_stream(check("2025-09-04", "a", "Thu", FIRST))
    [state_file] = Path(output, "versions").glob("*.json")
    # Synthetic failure cases: truncated JSON, JSON with the wrong structure, and a missing file.
    if damage is None:
        state_file.unlink()
    else:
        state_file.write_text(damage)
    run_stream(check("2025-09-05", "a", "Thu", FIRST))
    assert read_logged_actions(spark, output) == ["ingest", "ingest"]
