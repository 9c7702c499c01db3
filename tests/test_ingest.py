"""Tests for raw data ingestion and quarantine. The malformed response bodies are synthetic."""

from datetime import date
from itertools import permutations

import pytest
from pyspark.sql.functions import dayofmonth

from citydesk.plans.ingest import listings, loads, pages
from citydesk.plans.quality import profiles
from citydesk.sources.datasets import CITY_DATASETS, REQUESTS
from citydesk.sources.tables import InputTables
from tests.support import (
    RULES,
    at,
    make_listing_file,
    make_page_fetch,
    request,
    rows,
    stopping_before,
)


def test_unreadable_pages_are_quarantined_with_a_reason(spark, input_of, output):
    malformed = [None, "", '[{"a": "1"', "[{}] x", "[{}],[{}]"]
    malformed += ["[{},]", "[{'a': 1}]", '[{"a": NaN}]', '{"results": [], "a": }']
    malformed += [
        '[{"record_id":"4"}]], "x": [[]',
        '[]], "bare": [[]',
        "[], []]}",
        '[{"a": "',
    ]
    non_record_json = [
        "[1]",
        "[{}, null]",
        '"text"',
        '{"error": true}',
        '{"results": {}}',
    ]
    attempts = [make_page_fetch(body) for body in malformed + non_record_json]
    attempts += [
        make_page_fetch([], status=500),
        make_page_fetch([], status=None),
        make_page_fetch([{"source": "Web"}]),
    ]
    input_dir = input_of(portal_pages=attempts)
    for _ in range(2):
        pages.land_request_pages(spark, input_dir, output)

    quarantined_df = spark.read.parquet(f"{output}/land_request_pages/quarantine")
    assert [row[1:] for row in rows(quarantined_df, "page_id", "body", "reason")] == [
        *((body, "malformed_json") for body in malformed),
        *((body, "not_a_record_array") for body in non_record_json),
        ("[]", "http_error"),
        ("[]", "no_response"),
    ]
    assert rows(
        spark.read.parquet(f"{output}/land_request_pages/records"), "source"
    ) == [("Web",)]


def test_invalid_nested_value_affects_only_its_own_field(spark, input_of):
    body = """[{"record_id": "1", "location": {"type": "a", "type": "b", "coordinates": [1.5, 2]}},
               {"record_id": "2", "location": {"coordinates": [{"a": 1, "a": 2}, 2]}}]"""
    landed_df = pages.land_permit_responses(
        spark, input_of(portal_pages=[make_page_fetch(body, dataset="permits")])
    )
    assert rows(landed_df, "record_id", "longitude", "latitude") == [
        (1, 1.5, 2),
        (2, None, None),
    ]


def test_pull_completeness_is_checked_across_offset_ranges(
    spark, input_of, monkeypatch
):
    monkeypatch.setattr("citydesk.sources.pages._OFFSETS_PER_RUN", 4)
    sizes_by_pull = {
        1: [2, 2, 2, 2, 1],
        2: [2, 1, 2, 2, 1],
        3: [2, 2, None, None, 0],
        4: [2, 2],
    }
    attempts = [
        make_page_fetch([{}] * size, offset=2 * page_index, pull=pull_id)
        for pull_id, sizes in sizes_by_pull.items()
        for page_index, size in enumerate(sizes)
        if size is not None
    ]
    report_df = pages.pull_completeness(spark, input_of(portal_pages=attempts))
    assert rows(report_df.where("complete"), "pull_id", "n_pages", "n_records") == [
        (1, 5, 9)
    ]


def test_rejected_files_and_lines_are_quarantined_with_a_reason(
    spark, input_of, output
):
    header = "note,cbsa_code,month_date_yyyymm"
    long_note = '"' + 'a,""b""' * 20_000 + '"'
    files = [
        make_listing_file(
            f"{header}\r\n{long_note},1,202501\r\n\r\n,x,202501\r\nThe end\r\n"
        ),
        make_listing_file(f"{header}\n\n"),
        make_listing_file("cbsa_code\n1\n"),
    ]
    loaded_df = listings.scan_listing_csv(spark, input_of(listing_files=files), output)
    assert rows(loaded_df, "line_no", "cbsa_code", "date") == [(2, 1, date(2025, 1, 1))]
    quarantined_df = spark.read.parquet(f"{output}/scan_listing_csv/shelf=quarantined")
    assert [
        row[1:] for row in rows(quarantined_df, "file_id", "line_no", "reason", "line")
    ] == [
        (4, "invalid_metro_code", ",x,202501"),
        (5, "invalid_month", "The end"),
        (None, "empty", None),
        (None, "missing_columns", None),
    ]


def test_union_of_quarantined_and_mappable_rows_equals_input(spark, odd_dir, output):
    profiles.coordinate_quarantine(spark, odd_dir, output)
    for dataset in CITY_DATASETS:
        mappable_df, quarantined_df = (
            spark.read.parquet(
                f"{output}/coordinate_quarantine/{dataset.name}/shelf={partition}"
            )
            for partition in ("mappable", "quarantined")
        )
        output_df = mappable_df.where("reason IS NULL").union(
            quarantined_df.where("reason IS NOT NULL")
        )
        input_df = InputTables(spark, odd_dir).read(dataset.name)
        assert output_df.count() == input_df.count()
        assert input_df.exceptAll(output_df.drop("reason")).isEmpty()


@pytest.fixture
def nightly_loads(spark, input_of):
    """Return three batches and the topics. Request 1 changes topic and month, then gets a null status."""
    large_id, tree_service = 10**7, "Tree Maintenance"
    requests = [
        request("2025-01-05", id=1, loaded="2025-03-01", status_description="Open"),
        request(
            "2025-02-05", id=large_id, loaded="2025-03-01", status_description="Open"
        ),
        request(
            "2025-02-05",
            tree_service,
            id=1,
            loaded="2025-03-02",
            status_description="X",
        ),
        *[request("2025-02-05", tree_service, id=1, loaded="2025-03-03")] * 2,
    ]
    tables = InputTables(spark, input_of(service_requests=requests, topic_rules=RULES))
    history_df = tables.read(REQUESTS.name)
    batches = [history_df.where(dayofmonth("loaded_at") == day) for day in (1, 2, 3)]
    return batches, tables.topics(REQUESTS)


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_upsert_is_order_independent_and_idempotent(
    spark, nightly_loads, output, order
):
    batches, _ = nightly_loads
    for i in (*order, order[0]):
        loads.CurrentRequests(spark, output).apply(batches[i])
    stored_df = loads.CurrentRequests(spark, output).table.read()
    assert rows(stored_df, "status_description", "loaded_at", "first_loaded_at") == [
        (None, at("2025-03-03"), at("2025-03-01")),
        ("Open", at("2025-03-01"), at("2025-03-01")),
    ]


def test_upsert_recovers_from_crash_without_rewriting_files(
    spark, nightly_loads, output, monkeypatch
):
    batches, _ = nightly_loads

    def read_table():
        return loads.CurrentRequests(spark, output).table.read()

    loads.CurrentRequests(spark, output).apply(batches[0])
    rows_before = rows(read_table())
    files_before = set(read_table().inputFiles())
    with stopping_before(monkeypatch, "commits"):
        loads.CurrentRequests(spark, output).apply(batches[1])
    assert rows(read_table()) == rows_before

    current_requests = loads.CurrentRequests(spark, output)
    current_requests.apply(batches[1])
    assert rows(read_table(), "status_description") == [("Open",), ("X",)]
    assert files_before < set(read_table().inputFiles())
    assert len(current_requests.table.superseded_folders()) == 1


def test_sparse_updates_write_only_changed_rows_and_compaction_limits_file_count(
    spark, input_of, output, monkeypatch
):
    monkeypatch.setattr("citydesk.sinks.kept_table.MAX_FOLDERS", 3)
    ids = [bucket * 262_144 + i for bucket in range(4) for i in range(50)]
    versions = [request("2025-01-05", id=id, loaded="2025-03-01") for id in ids]
    for day in range(2, 6):
        versions += [
            request("2025-02-05", id=id, loaded=f"2025-03-0{day}")
            for id in ids[day::50]
        ]
    tables = InputTables(spark, input_of(service_requests=versions, topic_rules=RULES))
    counts = loads.MonthlyRequestCounts(spark, output, tables.topics(REQUESTS))

    written_row_counts, active_file_counts = [], []
    for day in range(1, 6):
        counts.apply(tables.read(REQUESTS.name).where(dayofmonth("loaded_at") == day))
        stored_df = spark.read.parquet(
            f"{output}/ledger/data", recursiveFileLookup=True
        )
        written_row_counts.append(stored_df.count() - sum(written_row_counts))
        active_file_counts.append(len(counts.ledger.read().inputFiles()))
    assert written_row_counts == [200, 4, 4 + 200, 4, 4 + 200]
    assert active_file_counts == [4, 8, 4, 8, 4]
    assert rows(counts.table.read(), "n_requests") == [(16,), (184,)]


@pytest.mark.parametrize("stopped_table", ["ledger", "counts"])
def test_counts_reflect_corrections_after_crash(
    spark, nightly_loads, output, monkeypatch, stopped_table
):
    batches, topics = nightly_loads

    def apply_batch(batch_df):
        counts = loads.MonthlyRequestCounts(spark, output, topics)
        counts.apply(batch_df)
        return [
            (topic, month.month, *totals)
            for topic, month, *totals in rows(counts.table.read())
        ]

    assert apply_batch(batches[0]) == [("graffiti", 1, 1, 1), ("graffiti", 2, 1, 1)]
    with stopping_before(monkeypatch, f"{stopped_table}/commits"):
        apply_batch(batches[1])
    for batch_df in (batches[2], batches[0]):
        assert apply_batch(batch_df) == [("graffiti", 2, 1, 1), ("trees", 2, 1, 0)]
