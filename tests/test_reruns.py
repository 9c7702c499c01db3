"""Streaming jobs run again into their folder: on a grown input, and after losing state."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from shutil import copytree

import pytest

from citydesk.errors import InputError, StateError
from citydesk.sources.tables import InputTables
from citydesk.streaming import counts, housing, housing_charts, incidents, statuses
from tests.support import (
    RULES,
    assert_same_table,
    check,
    capture_executed_plans,
    incident,
    make_metro_month,
    query,
    request,
    rows,
    write_table,
    write_tables,
)
from tests.test_against_sql import STATEMENTS

RELEASES = [date(2025, month, 4) for month in (8, 9, 10)]
STATIC_TABLES = {
    "topic_rules": RULES,
    "metro_panel": [
        make_metro_month("202507", no, release=day) for no, day in enumerate(RELEASES)
    ],
    "county_panel": [],
}


def _make_request_version(id, month, status):
    return request(
        f"2025-0{id}-05", id=id, loaded=f"2025-0{month}-09", status_description=status
    )


_REQUEST = _make_request_version(1, 1, "Open")
_INCIDENT = incident("2025-10-01")

# Three nights' rows of each stream table; a later night also repeats an earlier row.
NIGHTLY_BATCHES = {
    "service_requests": [
        [_REQUEST, _make_request_version(2, 2, "Open")],
        [
            _REQUEST,
            _make_request_version(1, 3, "Closed"),
            _make_request_version(3, 3, None),
        ],
        [
            _REQUEST,
            _make_request_version(2, 4, "Closed"),
            _make_request_version(4, 4, "Open"),
        ],
    ],
    "incidents": [
        [_INCIDENT],
        [_INCIDENT, incident("2025-10-03")],
        [_INCIDENT, incident("2025-10-08")],
    ],
    "source_checks": [[check(str(day), str(day), None, day)] for day in RELEASES],
}
STREAM_TABLES = {
    counts.stream_monthly_counts: "service_requests",
    counts.stream_rolling_day_counts: "service_requests",
    statuses.stream_status_changes: "service_requests",
    incidents.stream_recent_points: "incidents",
    incidents.stream_dedupe_incidents: "incidents",
    housing.housing_refresh_on_change: "source_checks",
    housing_charts.housing_feed_to_charts: "source_checks",
}


def three_nights(spark, job, folder):
    """The job's result after a second file is added to its table, and after a third."""
    table = STREAM_TABLES[job]
    first, second, third = NIGHTLY_BATCHES[table]
    for name, fixed in STATIC_TABLES.items():
        write_table(f"{folder}/in/{name}.parquet", name, fixed)
    results = []
    for file, given in (("a", first), ("b c", second), ("0", third)):
        write_table(f"{folder}/in/{table}.parquet/{file}.parquet", table, given)
        results.append(job(spark, f"{folder}/in", f"{folder}/out").toArrow())
    return results[1:]


@pytest.fixture(scope="module")
def reruns(spark, tmp_path_factory):
    # PySpark sets up its callbacks on the first foreachBatch, which must not happen twice at once.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)
    with ThreadPoolExecutor(len(STREAM_TABLES)) as pool:
        folders = {job: tmp_path_factory.mktemp("nights") for job in STREAM_TABLES}
        return {
            job: pool.submit(three_nights, spark, job, folders[job]) for job in folders
        }


@pytest.mark.parametrize("job", STREAM_TABLES)
def test_a_rerun_takes_up_the_rows_added_since(reruns, tmp_path, job):
    table = STREAM_TABLES[job]
    for n_nights, found in enumerate(reruns[job].result(), start=2):
        whole = write_tables(
            tmp_path / str(n_nights),
            **STATIC_TABLES,
            **{table: sum(NIGHTLY_BATCHES[table][:n_nights], [])},
        )
        assert found.num_rows > 0
        assert_same_table(found, query(STATEMENTS[job], whole))


def test_an_unchanged_input_is_not_read_and_a_rewritten_one_is_refused(
    spark, input_of, output
):
    given = input_of(incidents=NIGHTLY_BATCHES["incidents"][1])
    incidents.stream_dedupe_incidents(spark, given, output)
    plans = capture_executed_plans(
        spark, lambda: incidents.stream_dedupe_incidents(spark, given, output)
    )
    assert "Scan parquet" not in plans
    write_table(
        f"{given}/incidents.parquet", "incidents", NIGHTLY_BATCHES["incidents"][2]
    )
    with pytest.raises(InputError, match="has changed"):
        incidents.stream_dedupe_incidents(spark, given, output)


@pytest.mark.parametrize("extension", ["csv", "json", "parquet"])
def test_a_stream_follows_a_partitioned_table_of_any_format(
    spark, input_of, tmp_path, extension
):
    given = os.path.relpath(tmp_path / "in put")
    for n_landed, night in enumerate(NIGHTLY_BATCHES["incidents"][:2], start=1):
        added = InputTables(spark, input_of(incidents=night)).read("incidents")
        writer = (
            added.write.format(extension)
            .option("header", True)
            .partitionBy("incident_category")
        )
        writer.save(f"{given}/incidents.{extension}", mode="append")
        landed = incidents.stream_dedupe_incidents(spark, given, str(tmp_path))
        assert rows(landed, "incident_category") == [("Robbery",)] * n_landed


@pytest.fixture(scope="module")
def after_two_nights(spark, tmp_path_factory):
    """Makes a job's folder as two nights left it, less or with damage to one entry."""
    first_runs = {}

    def damaged(job, entry, is_lost, output):
        table = STREAM_TABLES[job]
        files_per_batch = 2 if table == "source_checks" else 1
        if job not in first_runs:
            first_runs[job] = folder = tmp_path_factory.mktemp("first")
            for name, fixed in STATIC_TABLES.items():
                write_table(folder / f"in/{name}.parquet", name, fixed)
            for no, night in enumerate(NIGHTLY_BATCHES[table]):
                if no == 2:
                    job(spark, str(folder / "in"), str(folder / "out"), files_per_batch)
                write_table(folder / f"in/{table}.parquet/{no}.parquet", table, night)
        source = first_runs[job] / "out" / job.__name__
        target = Path(output, job.__name__)
        [hit] = sorted(source.glob(entry))[-1:]

        def is_hit(parent, names):
            return [hit.name, f".{hit.name}.crc"] if Path(parent) == hit.parent else []

        copytree(source, target, ignore=is_hit)
        if not is_lost:
            # The damage is made up: a file that was cut off.
            (target / hit.relative_to(source)).write_text('{"cut": ')
        return str(first_runs[job] / "in")

    return damaged


COMMON_CORRUPTION_CASES = [
    ("progress", True),
    ("progress/offsets", True),
    ("progress/sources", True),
    ("progress/offsets/[0-9]", False),
    ("progress/metadata", False),
    ("marks/0*.json", False),
]


@pytest.mark.parametrize(
    ("entry", "is_lost"),
    [
        *COMMON_CORRUPTION_CASES,
        *((entry, True) for entry in ("log/commits", "log/data", "versions")),
        ("log/commits/0*.json", False),
    ],
)
def test_the_housing_refresh_starts_afresh(
    spark, after_two_nights, output, entry, is_lost
):
    job = housing.housing_refresh_on_change
    table = "source_checks"
    given = after_two_nights(job, entry, is_lost, output)
    whole = write_tables(
        Path(output, "whole"),
        **STATIC_TABLES,
        source_checks=sum(NIGHTLY_BATCHES[table], []),
    )
    assert_same_table(
        job(spark, given, output).toArrow(), query(STATEMENTS[job], whole)
    )
    current = InputTables(spark, f"{output}/{job.__name__}/current").read("metro_panel")
    assert rows(current, "release_date") == [(RELEASES[-1],)]


@pytest.mark.parametrize(
    ("job", "entry", "is_lost"),
    [
        *(
            (incidents.stream_dedupe_incidents, *damage)
            for damage in COMMON_CORRUPTION_CASES
        ),
        (incidents.stream_dedupe_incidents, "incidents/commits/0*.json", True),
        (incidents.stream_recent_points, "points/commits/0*.json", False),
        (counts.stream_rolling_day_counts, "progress", True),
        (counts.stream_monthly_counts, "counts", True),
        (statuses.stream_status_changes, "latest", True),
    ],
)
def test_other_streams_refuse_to_go_on(
    spark, after_two_nights, output, job, entry, is_lost
):
    given = after_two_nights(job, entry, is_lost, output)
    with pytest.raises(StateError):
        job(spark, given, output)
