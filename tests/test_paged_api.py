"""Tests for the paginated API source. All services are fakes; no test opens a connection."""

import io
import json
import operator
import random
import subprocess
import sys
from collections import Counter
from itertools import pairwise
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark import TaskContext, cloudpickle
from pyspark.sql.functions import col
from pyspark.sql.datasource import DataSourceRegistration
from citydesk.plans.ingest.portal import Portal
from citydesk.sources import schemas
from citydesk.sources.datasets import PERMITS
from citydesk.sources.page_client import (
    Condition,
    HttpTransport,
    PagedQuery,
    paginate_by_key,
    find_range_boundaries,
)
from citydesk.sources.paged_api import PagedTable
from citydesk.sources.tables import InputTables
from tests.support import at, make_permit, rows, make_fake_transport

COMPARISON_OPERATORS = {
    "=": operator.eq,
    ">": operator.gt,
    ">=": operator.ge,
    "<=": operator.le,
}


def make_list_transport(keys, after_request=lambda: None, longest_page=None):
    """Return a fake transport serving one record per item in `keys`, which may change between requests."""

    def transport(query, offset):
        predicates = [
            (COMPARISON_OPERATORS[condition.operator], int(condition.value))
            for condition in query.where
        ]
        matching_keys = [
            key
            for key in sorted(keys)
            if all(compare(key, value) for compare, value in predicates)
        ]
        page = [
            {"id": str(key)}
            for key in matching_keys[offset:][: query.page_size][:longest_page]
        ]
        after_request()
        return json.dumps({"results": page} if offset else page)

    return transport


def scan_keys_by_range(transport, page_size=10, n_lanes=3):
    """Scan each key range and return one list of keys per range."""
    query = PagedQuery(("id",), "id", page_size=page_size)
    boundaries = find_range_boundaries(transport, query, n_lanes)
    range_queries = (
        query.keyed(">", lower).keyed("<=", upper)
        for lower, upper in pairwise([None, *boundaries, None])
    )
    return [
        [
            int(record["id"])
            for page in paginate_by_key(transport, range_query)
            for record in page
        ]
        for range_query in range_queries
    ]


@pytest.mark.parametrize(
    ("n_records", "page_size", "n_lanes"),
    [(0, 10, 3), (95, 10, 3), (60, 10, 1), (25, 1000, 8), (7, 1, 2)],
)
def test_scan_reads_every_record_once(n_records, page_size, n_lanes):
    keys_by_range = scan_keys_by_range(
        make_list_transport(range(n_records)), page_size, n_lanes
    )
    assert (
        sum(keys_by_range, []) == [*range(n_records)] and len(keys_by_range) <= n_lanes
    )


def test_ranges_are_balanced_for_skewed_keys():
    requests = []
    transport = make_list_transport(
        [-(10**18), *range(5_000), 10**18], lambda: requests.append(1)
    )
    boundaries = find_range_boundaries(
        transport, PagedQuery(("id",), "id", page_size=10), 8
    )
    assert (
        list(map(int, boundaries)) == [*range(638, 5_000, 640)] and len(requests) < 40
    )


@pytest.mark.parametrize("longest_page", [None, 3])
def test_scan_is_complete_with_duplicate_keys_and_short_pages(longest_page):
    keys = sorted([*range(40), *[9] * 35, *[10] * 9, 19, 39])
    assert (
        sum(
            scan_keys_by_range(make_list_transport(keys, longest_page=longest_page)), []
        )
        == keys
    )


@pytest.mark.parametrize("seed", range(20))
def test_concurrent_changes_do_not_duplicate_or_skip_unchanged_records(seed):
    rng = random.Random(seed)
    keys = set(range(0, 400, 2)) | set(range(1, 400, 4))

    def mutate_keys():
        keys.symmetric_difference_update(rng.sample(range(-21, 421, 2), 15))

    key_counts = Counter(
        sum(
            scan_keys_by_range(
                make_list_transport(keys, mutate_keys), rng.choice([1, 2, 10])
            ),
            [],
        )
    )
    assert set(key_counts.values()) == {1} and set(key_counts) >= set(range(0, 400, 2))


@pytest.mark.parametrize(
    "answer",
    [
        '[{"id": "4',
        '{"error": true}',
        "[{}]",
        json.dumps([{"id": "50"}] * 11),
        '[{"id": "1"}]',
    ],
)
def test_scan_fails_on_invalid_page(answer):
    def transport(query, offset):
        inject_invalid_page = query.where and not offset
        return (
            answer
            if inject_invalid_page
            else make_list_transport(range(95))(query, offset)
        )

    with pytest.raises((ValueError, KeyError)):
        scan_keys_by_range(transport, n_lanes=1)


@pytest.fixture
def permits(input_of):
    timestamps = [
        "2019-12-31 23:59:59.999999",
        "2020-01-01",
        "2025-03-09 02:30:00.123456",
        None,
    ]
    texts = ["", None, "O'Hara's 100% new kitchen", "a_b " * 9, "é😀" * 10]
    return input_of(
        permits=[
            make_permit(
                timestamps[i % 4],
                record_id=i,
                description=texts[i % 5],
                status=f"s{i % 3}",
            )
            | ({} if i % 7 else {"location": None})
            for i in range(60)
        ]
    )


def with_request_logging(log_path, transport):
    def logging_transport(query, offset):
        with Path(log_path).open("a") as log_file:
            log_file.write(json.dumps(query.parameters(offset)) + "\n")
        return transport(query, offset)

    return logging_transport


def read_request_log(log_path):
    return [json.loads(line) for line in log_path.read_text().splitlines()]


def test_only_supported_filters_are_pushed_down(spark, permits, tmp_path):
    transport = with_request_logging(
        tmp_path / "log", make_fake_transport(permits, "permits")
    )
    operators = ("<=", ">", ">=", "=", "!=", "IS NOT NULL", "IS NULL", "LIKE")
    table = PagedTable(
        transport, schemas.PERMITS, "record_id", page_size=4, operators=operators
    )
    condition = """issued_date >= TIMESTAMP_NTZ '2020-01-01' AND completed_date IS NULL
        AND record_id != 2 AND status IN ('s0', 's2') AND status < 't' AND record_id % 11 > 0
        AND contains(description, "'s") AND contains(description, '100%')"""
    expected = rows(InputTables(spark, permits).read("permits").where(condition))
    assert rows(table.open(spark).where(condition)) == expected != []
    for request in read_request_log(tmp_path / "log"):
        predicates = set(request["$where"].split(" AND "))
        assert not any(literal in request["$where"] for literal in ("s0", "'t'", "100"))
        assert predicates >= {
            "issued_date >= '2020-01-01T00:00:00'",
            "completed_date IS NULL",
            "record_id != '2'",
            "description LIKE '%''s%'",
        }


def test_pushed_filters_do_not_leak_between_actions(spark, permits):
    permits_df = PagedTable(
        make_fake_transport(permits, "permits"), schemas.PERMITS, "record_id"
    ).open(spark)
    assert permits_df.where(col("status").isin("s0", "s1", None)).count() == 40
    assert rows(permits_df) == rows(InputTables(spark, permits).read("permits"))


def test_data_source_unpickles_without_citydesk_installed(spark, tmp_path, monkeypatch):
    pickled_sources = []
    original_register = DataSourceRegistration.register

    def pickle_and_register(registry, source):
        pickled_sources.append(cloudpickle.dumps(source))
        original_register(registry, source)

    monkeypatch.setattr(DataSourceRegistration, "register", pickle_and_register)
    PagedTable(
        HttpTransport("https://portal.invalid/"), schemas.PERMITS, "record_id"
    ).open(spark)
    worker_script = "import pickle, sys; sys.modules['citydesk'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", worker_script],
        input=pickled_sources[0],
        cwd=tmp_path,
        check=True,
    )


def test_portal_requests_run_only_on_executors(spark, permits):
    transport = make_fake_transport(permits, "permits")
    tables = InputTables(spark, permits)

    def executor_only_transport(query, offset):
        if TaskContext.get() is None:
            raise RuntimeError("A request was made outside a task")
        return transport(query, offset)

    portal = Portal(
        {"permits": executor_only_transport}, tables, page_size=4, n_lanes=3
    )
    filters = [(Condition("status", "=", status),) for status in ("s0", "s2")]
    result_df = portal.fetch(
        PERMITS, ("description", "issued_date", "location"), filters
    )
    expected = rows(tables.read("permits").where("status != 's1'"), *result_df.columns)
    assert rows(result_df) == expected and len(expected) == 40


@pytest.mark.parametrize(
    ("statuses", "succeeds"),
    [([503, 429, 200], True), ([503] * 3, False), ([404], False)],
)
def test_http_transport_retries_only_transient_errors(statuses, succeeds):
    sent_params = []

    def opener(request, timeout):
        sent_params.append(dict(parse_qsl(urlsplit(request.full_url).query)))
        if (status := statuses[len(sent_params) - 1]) != 200:
            raise HTTPError(request.full_url, status, "", {}, None)
        return io.BytesIO(b"[]")

    transport = HttpTransport(
        "https://portal.invalid/permits", pauses=(0, 0), opener=opener
    )
    query = PagedQuery(
        ("a",), order_by="a", where=(Condition("name", "=", "O'Hara & Co"),)
    )
    if succeeds:
        assert transport(query, 2000) == "[]"
    else:
        with pytest.raises(HTTPError):
            transport(query, 2000)
    assert len(sent_params) == len(statuses)
    assert (sent_params[-1]["$where"], sent_params[-1]["$offset"]) == (
        "name = 'O''Hara & Co'",
        "2000",
    )
