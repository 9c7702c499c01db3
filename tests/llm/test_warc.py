"""All pages and archives in these tests, including the corrupt ones, are synthetic."""

import gzip
import random
import re
import zlib
from collections import Counter
from datetime import datetime
from hashlib import sha256
from pathlib import Path

import pytest

from citydesk.llm.queries import archive_and_list_pages
from citydesk.llm.sql import ARCHIVED_PAGES
from citydesk.llm.warc_captures import assemble_captures, with_originals
from citydesk.llm.warc_format import gzip_member, parse_http_message, parse_records
from citydesk.llm.warc_reader import read_records
from citydesk.llm.warc_writer import write_archives
from tests.llm.support import (
    to_multiset,
    query_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_table, settings

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(
    record_type, record_id, *concurrent_ids, block=b"", refers_to=None
):
    fields = [
        f"WARC-Type: {record_type}",
        f"warc-record-id: <{record_id}>",
        f"Content-Length: {len(block)}",
    ]
    fields += [
        f"WARC-Concurrent-To:\r\n <{concurrent_id}>" for concurrent_id in concurrent_ids
    ]
    fields += [f"WARC-Refers-To: <{refers_to}>"] if refers_to else []
    return "\r\n".join(["WARC/1.0", *fields, "", ""]).encode() + block + b"\r\n\r\n"


def iter_gzip_members(path):
    remaining = path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(remaining)
        assert decompressor.eof
        remaining = decompressor.unused_data


def names(records):
    return [record.record_id.strip("<>") for record in records]


def test_writes_each_record_as_spec_compliant_gzip_member(spark, output):
    html = "<p>é</p>" * 20
    rows = [(2, "http://u:p@b.example/x y\r\nWARC-Type: forged", html), (1, None, html)]
    write_archives(
        spark.createDataFrame(rows, PAGE_SCHEMA), output, datetime(2025, 3, 9, 2, 30)
    )
    records = {}
    for member in (
        data
        for path in Path(output).glob("*.warc.gz")
        for data in iter_gzip_members(path)
    ):
        header, block = re.fullmatch(
            rb"WARC/1.1\r\n(.*?)\r\n\r\n(.*)\r\n\r\n", member, re.S
        ).groups()
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n"))
        assert int(fields["Content-Length"]) == len(block)
        assert fields["WARC-Date"] == "2025-03-09T02:30:00Z"
        assert re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", fields["WARC-Record-ID"])
        records[fields["WARC-Type"], fields["WARC-Target-URI"]] = fields, block

    target_uri = "http://u:p@b.example/x%20y%0D%0AWARC-Type:%20forged"
    response, block = records["response", "about:blank"]
    revisit, _ = records["revisit", target_uri]
    assert len({fields["WARC-Record-ID"] for fields, _ in records.values()}) == 6
    assert block.endswith(b"Content-Length: 180\r\n\r\n" + html.encode())
    assert revisit["WARC-Refers-To"] == response["WARC-Record-ID"]
    assert (
        revisit["WARC-Payload-Digest"] == f"sha256:{sha256(html.encode()).hexdigest()}"
    )
    assert (
        records["request", target_uri][0]["WARC-Concurrent-To"]
        == revisit["WARC-Record-ID"]
    )
    assert records["request", target_uri][1].endswith(b"Host: b.example\r\n\r\n")
    assert records["metadata", target_uri][1] == b"page-id: 2\r\n"


def test_large_gzip_member_ends_with_zero_byte():
    payload = bytes(1 << 24)
    assert (
        gzip_member(payload, 1).endswith(b"\0")
        and gzip.decompress(gzip_member(payload, 1)) == payload
    )


def test_reads_arbitrary_bytes_from_compressed_and_uncompressed_files(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        b"\r",
        b"\n",
        b"\r\n",
        b"\r\n\r\n",
        b"\xff\x00",
        make_warc_record("response", "inner"),
    ]
    blocks = [
        b"".join(rng.choices(parts, k=rng.choice([0, 1, 3, 900]))) for _ in range(300)
    ]
    records = [
        make_warc_record("resource", i, block=block) for i, block in enumerate(blocks)
    ]
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[:100]))
    )
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records[100:200])))
    (tmp_path / "plain.warc").write_bytes(b"".join(records[200:]))
    (tmp_path / "index.cdx").write_text("not an archive")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        actual = to_multiset(
            read_records(spark, str(tmp_path)), "record_id", "payload", "fault"
        )
    assert actual == Counter((f"<{i}>", block, None) for i, block in enumerate(blocks))


def test_parser_reports_corrupt_records_and_continues():
    valid_record = make_warc_record("response", "a", block=b"text")
    data = (
        b"noise\r\n\r\n"
        + valid_record.replace(b"Length: 4", b"Length: 2")
        + valid_record
        + valid_record[:-6]
    )
    chunks = (data[offset : offset + 3] for offset in range(0, len(data), 3))
    assert [record.fault for record in parse_records(chunks)] == [
        "not_a_record",
        "wrong_length",
        "not_a_record",
        None,
        "wrong_length",
    ]


@pytest.mark.parametrize(
    "body", [b"2;x\r\nab\r\nA\r\n\r\n23456789\r\n0\r\n\r\n", b"ab\r\n23456789"]
)
def test_payload_excludes_chunk_size_lines(body):
    message = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n" + body
    assert parse_http_message(message)[2] == b"ab\r\n23456789"


def test_assembles_captures_across_files_regardless_of_link_direction(spark, tmp_path):
    records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("response", "A", block=b"page"),
        make_warc_record("request", "a-request", "A"),
        make_warc_record("metadata", "a-by-request", "a-request"),
        make_warc_record("metadata", "a-by-metadata", "a-by-request"),
        make_warc_record("revisit", "B", "b-request", refers_to="A"),
        make_warc_record("request", "b-request"),
        make_warc_record("metadata", "both", "A", "B", "B"),
        make_warc_record("revisit", "C", refers_to="elsewhere"),
        make_warc_record("request", "unanswered", "missing"),
        make_warc_record("resource", "crowded"),
        *(make_warc_record("metadata", i, "crowded") for i in range(60)),
    ]
    for name, file_records in {
        "1": records[::2],
        "2": records[1::2],
        "3-copy": records[:9],
    }.items():
        (tmp_path / f"{name}.warc").write_bytes(b"".join(file_records))
    captures = assemble_captures(
        read_records(spark, str(tmp_path)), companions_per_row=10
    )
    rows = with_originals(captures).collect()
    split_rows = [row for row in rows if row.capture_id == "<crowded>"]
    assert sorted(int(name) for row in split_rows for name in names(row.metadata)) == [
        *range(60)
    ]
    assert sorted((row.part, bool(row.response)) for row in split_rows) == [
        (part, part == 0) for part in range(6)
    ]
    assert sorted(
        (
            row.capture_id,
            row.response and row.response.record_type,
            names(row.requests),
            names(row.metadata),
            row.original and row.original.response.payload,
        )
        for row in rows
        if row not in split_rows
    ) == [
        (
            "<A>",
            "response",
            ["a-request"],
            ["a-by-metadata", "a-by-request", "both"],
            None,
        ),
        ("<B>", "revisit", ["b-request"], ["both"], b"page"),
        ("<C>", "revisit", [], [], None),
        ("<unanswered>", None, ["unanswered"], [], None),
    ]


def test_edge_case_pages_round_trip(spark, tmp_path, either_join):
    long_html = f"{generate_text(1, 200_000)}\r\n\r\nWARC/1.1\r\n\0"
    threshold_html = "é" * 50
    short_html = "x" * 99
    pages = [
        *((page_id, long_html, 3) for page_id in (10, None, 3, 5, 5)),
        *((page_id, short_html, None) for page_id in (20, 21, 21)),
        *[(3, long_html, None), (-1, threshold_html, None), (7, threshold_html, -1)],
        *[(30, None, None), (31, "", None), (None, "<p>its own</p>", None)],
    ]
    pages_df = spark.createDataFrame(
        [(page_id, None, html) for page_id, html, _ in pages], PAGE_SCHEMA
    )
    with_conflicting_columns(pages_df).coalesce(2).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = Counter(
        (page_id, len(payload), sha256(payload).hexdigest(), record_type, original_id)
        for page_id, html, original_id in pages
        for payload, record_type in [
            ((html or "").encode(), "revisit" if original_id else "response")
        ]
    )
    assert to_multiset(archive_and_list_pages(spark, str(tmp_path))) == expected


def test_handles_empty_table(spark, tmp_path):
    spark.createDataFrame([], PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert archive_and_list_pages(spark, str(tmp_path)).collect() == []


def test_sample_pages_match_sql(spark, sample_dir):
    expected = query_corpus(ARCHIVED_PAGES, sample_dir, "pages")
    assert_same_table(archive_and_list_pages(spark, sample_dir).toArrow(), expected)
