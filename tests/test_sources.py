"""Tests for reading file and database sources. No test opens an external connection."""

import json
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from citydesk.errors import InputError
from citydesk.plans.charts.trends import service_request_trend
from citydesk.plans.maps.points import PERMIT_MAPS, service_request_points
from citydesk.sources import schemas, tables
from citydesk.sources.datasets import REQUESTS
from tests.support import (
    RULES,
    at,
    capture_executed_plans,
    make_permit,
    request,
    rows,
    write_table,
)

DERBY_OPTIONS = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_sparse_json_records_are_cast_to_declared_schema(spark, tmp_path):
    records = [
        {
            "record_id": "7",
            "issued_date": "2025-03-09T02:30:00.000",
            "unknown": {"a": 1},
        },
        {
            "record_id": "tmp-8",
            "status": "",
            "location": {"coordinates": [-122.4, 37.7]},
        },
    ]
    (tmp_path / "permits.json").write_text(json.dumps(records))
    permits_df = tables.InputTables(spark, str(tmp_path)).read("permits")
    assert permits_df.columns == list(schemas.PERMITS)
    assert rows(
        permits_df, "record_id", "issued_date", "status", "location.coordinates"
    ) == [
        (None, None, "", [-122.4, 37.7]),
        (7, at("2025-03-09 02:30"), None, None),
    ]


def test_parquet_columns_are_read_by_name_with_declared_types(spark, tmp_path):
    raw_columns = {"remark": ["new"], "month_date_yyyymm": ["202510"]}
    raw_columns["cbsa_code"] = pa.array([7], pa.int32())
    pq.write_table(pa.table(raw_columns), tmp_path / "metro_panel.parquet")
    source = tables.InputTables(spark, str(tmp_path))
    panel_df = source.read("metro_panel")
    assert panel_df.dtypes == [("cbsa_code", "bigint"), ("month_date_yyyymm", "string")]
    assert rows(panel_df) == [(7, "202510")]
    assert source.read_raw("metro_panel").columns == list(raw_columns)


def test_column_missing_from_older_file_is_read_from_newer_file(spark, tmp_path):
    table_dir = tmp_path / "service_requests.parquet"
    write_table(
        table_dir / "0.parquet",
        REQUESTS.name,
        [request("2020-01-01")],
        without=["source"],
    )
    write_table(
        table_dir / "1.parquet", REQUESTS.name, [request("2025-11-09", source="Web")]
    )
    write_table(tmp_path / "topic_rules.parquet", "topic_rules", RULES)
    assert rows(service_request_points(spark, str(tmp_path)), "source") == [("Web",)]


@pytest.mark.parametrize(
    ("table", "row", "column"),
    [
        *(
            (REQUESTS.name, request(None), name)
            for name in ("requested_datetime", "lat", "address")
        ),
        *(("permits", make_permit(None), name) for name in ("record_id", "location")),
        ("topic_rules", RULES[0], "in_trend"),
    ],
)
def test_required_column_must_be_in_every_parquet_file(
    spark, tmp_path, table, row, column
):
    def read():
        return tables.InputTables(spark, str(tmp_path)).read(table, [column])

    for file_stem in ("0", "a + b 100%"):
        write_table(tmp_path / f"{table}.parquet/{file_stem}.parquet", table, [row])
    assert read().count() == 2
    write_table(
        tmp_path / f"{table}.parquet/new file.parquet", table, [row], without=[column]
    )
    with pytest.raises(
        InputError, match=f"file.parquet lacks required columns: {column}"
    ):
        read()


def test_required_columns_are_validated_on_hadoop_only_filesystem(spark, tmp_path):
    write_table(tmp_path / "permits.parquet/0.parquet", "permits", [make_permit(None)])
    write_table(
        tmp_path / "permits.parquet/1.parquet",
        "permits",
        [make_permit(None)],
        ["location"],
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.city.link./in", tmp_path.as_uri()
    )
    source = tables.InputTables(spark, "viewfs://city/in")
    assert source.read("permits", ["issued_date"]).count() == 2
    with pytest.raises(InputError, match="1.parquet lacks required columns: location"):
        source.read("permits", ["location"])


def test_column_validation_reads_parquet_footers_once_per_run(spark, tmp_path):
    for year in range(2018, 2026):
        path = tmp_path / f"permits.parquet/{year} + 100%.parquet"
        write_table(path, "permits", [make_permit(f"{year}-11-01")])
        # Corrupt the data pages but keep the footer, so that reading any row would fail.
        content = path.read_bytes()
        footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
        path.write_bytes(b"PAR1".ljust(len(content) - len(footer), b"\xff") + footer)
    shared_tables = tables.InputTables(spark, str(tmp_path))

    def read_twice():
        shared_tables.read("permits", ["issued_date"])
        PERMIT_MAPS.read(shared_tables)

    plans = capture_executed_plans(spark, read_twice)
    assert plans.count("== Physical Plan ==") == 1 and "Scan parquet" not in plans


def test_required_key_must_be_in_at_least_one_json_record(spark, tmp_path, output):
    record = {"service_name": "Graffiti", "service_subtype": "wall"}
    (tmp_path / "service_requests.json").write_text(json.dumps([record]))
    write_table(tmp_path / "topic_rules.parquet", "topic_rules", RULES)
    with pytest.raises(InputError, match="lacks required columns: requested_datetime$"):
        service_request_trend(spark, str(tmp_path), output)
    assert not (tmp_path / "output").exists()


def test_missing_table_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="No table permits"):
        tables.InputTables(spark, str(tmp_path)).read("permits")


def test_topic_rules_above_compile_limit_raise_instead_of_truncating(
    spark, input_of, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_CONFIGURATION_ROWS", len(RULES) - 1)
    with pytest.raises(InputError, match="more than 3 rows"):
        tables.InputTables(spark, input_of(topic_rules=RULES)).topics(REQUESTS)
