"""Test data builders and helpers for inspecting results. All rows are synthetic."""

import csv
import json
import math
from contextlib import contextmanager
from datetime import date, datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from citydesk.sources import schemas
from citydesk.storage import Folder

ARROW_TYPES = {
    schemas.TEXT: pa.string(),
    schemas.BIGINT: pa.int64(),
    schemas.DOUBLE: pa.float64(),
    schemas.TIMESTAMP_NTZ: pa.timestamp("us"),
    schemas.POINT: pa.struct(
        {"type": pa.string(), "coordinates": pa.list_(pa.float64())}
    ),
    "int": pa.int32(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
}

LATITUDE, LONGITUDE = 37.77, -122.42
RELEASE = date(2025, 11, 6)

_id_counter = count(1)


def at(value):
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def point(*coordinates):
    return {"type": "Point", "coordinates": list(coordinates)}


def request(time, service="Graffiti", *, id=None, loaded="2025-11-10 02:00", **others):
    return {
        "service_request_id": next(_id_counter) if id is None else id,
        "requested_datetime": at(time),
        "service_name": service,
        "lat": LATITUDE,
        "long": LONGITUDE,
        "loaded_at": at(loaded),
        **others,
    }


def incident(time, category="Robbery", **others):
    time = at(time)
    return {
        "row_id": next(_id_counter),
        "incident_datetime": time,
        "incident_date": time and datetime(time.year, time.month, time.day),
        "report_datetime": time,
        "incident_category": category,
        "latitude": LATITUDE,
        "longitude": LONGITUDE,
        **others,
    }


def make_permit(issued, completed=None, **others):
    return {
        "record_id": next(_id_counter),
        "issued_date": at(issued),
        "completed_date": at(completed),
        "location": point(LONGITUDE, LATITUDE),
        **others,
    }


def make_business(started, founded=None, city="San Francisco", **others):
    return {
        "location_id": next(_id_counter),
        "location_start_date": at(started),
        "dba_start_date": at(founded or started),
        "city": city,
        "location": point(LONGITUDE, LATITUDE),
        **others,
    }


def make_metro_month(month, price=1000.0, metro=41860, release=RELEASE, **others):
    return {
        "cbsa_code": metro,
        "month_date_yyyymm": month,
        "release_date": release,
        "median_listing_price": price,
        **others,
    }


def make_county_month(
    month, name="napa, ca", price="1000", per_sqft="10", release=RELEASE
):
    return {
        "county_name": name,
        "month_date_yyyymm": month,
        "release_date": release,
        "median_listing_price": price,
        "median_listing_price_per_square_foot": per_sqft,
    }


def make_page_fetch(
    body, offset=0, limit=2, pull=1, status=200, fetched="2025-11-10", **others
):
    """Build a row for one page fetch attempt. A non-string `body` is serialised as JSON."""
    return {
        "page_id": next(_id_counter),
        "pull_id": pull,
        "dataset": "service_requests",
        "page_offset": offset,
        "page_limit": limit,
        "fetched_at": at(fetched),
        "http_status": status,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **others,
    }


def make_listing_file(body, received="2025-11-01"):
    return {"file_id": next(_id_counter), "received_at": at(received), "body": body}


def check(time, etag, modified, release=RELEASE, feed="metro"):
    return {
        "check_id": next(_id_counter),
        "feed": feed,
        "checked_at": at(time),
        "etag": etag,
        "last_modified": modified,
        "release_date": release,
    }


def make_topic_rule(topic, category=None, dataset="service_requests", **others):
    return {
        "rule_id": next(_id_counter),
        "dataset": dataset,
        "topic": topic,
        "in_trend": True,
        "is_pattern": False,
        "category": category,
        **others,
    }


def make_closure(id, time):
    return {"service_request_id": id, "closed_datetime": at(time)}


def wording(kind, topic, caption=None, tooltip=None, dataset="service_requests"):
    return {
        "product_id": next(_id_counter),
        "kind": kind,
        "dataset": dataset,
        "topic": topic,
        "caption_template": caption,
        "tooltip_template": tooltip,
    }


RULES = [
    make_topic_rule("graffiti", "Graffiti"),
    make_topic_rule("trees", "Tree Maintenance"),
    make_topic_rule("violent_crime", "Robbery", "incidents"),
    make_topic_rule("drugs", "Drug Offense", "incidents"),
]


def write_table(path, table, rows, without=()):
    columns = schemas.TABLES[table].items()
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in columns if name not in without}
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder, without=(), **tables):
    """Write all input tables as Parquet, omitting columns in `without`, and return the folder."""
    for table in schemas.TABLES:
        write_table(f"{folder}/{table}.parquet", table, tables.get(table, []), without)
    return str(folder)


def query(statement, folder):
    """Run a DuckDB query over the tables in `folder` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in schemas.TABLES:
            connection.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        return pa.table(connection.sql(statement))


def make_fake_transport(folder, table):
    """Return a fake paginated API transport that runs the request parameters as a SQL query."""

    def fetch_page(api_request, offset):
        statement = "SELECT {$select} FROM '{path}' WHERE {$where} ORDER BY {$order}"
        statement += " LIMIT {$limit} OFFSET {$offset}"
        params = {**api_request.parameters(offset), "path": f"{folder}/{table}.parquet"}
        with duckdb.cursor() as connection:
            page = connection.sql(statement.format_map(params)).fetchall()
        records = (
            {k: v for k, v in zip(api_request.columns, row) if v is not None}
            for row in page
        )
        return json.dumps(
            [
                {k: v if k == "location" else str(v) for k, v in record.items()}
                for record in records
            ]
        )

    return fetch_page


def to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, with nulls first."""
    collected = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_table(actual, expected):
    """Assert that schemas and rows match, ignoring row order and small floating-point errors."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_doubles_last = sorted(
        actual.schema, key=lambda field: field.type == pa.float64()
    )
    order = [(field.name, "ascending") for field in fields_doubles_last]
    for left, right in zip(
        to_tuples(actual.sort_by(order)), to_tuples(expected.sort_by(order))
    ):
        assert left == right or all(
            map(_is_close, left, right)
        ), f"{left} is not {right}"


def list_csv_files(folder):
    return sorted(Path(folder).rglob("*.csv"))


def read_csv(folder):
    """Parse the only CSV file in `folder` with `csv.reader` and return its header and rows."""
    [path] = list_csv_files(folder)
    with path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def read_manifest(folder):
    [path] = Path(folder).rglob("_manifest.json")
    return json.loads(path.read_text(encoding="utf-8"))


def get_file_mtimes(folder):
    """Map each file under `folder` to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def get_final_plan(df):
    """Execute `df` and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_before(monkeypatch, path_part, nth=1):
    """Fail the `nth` call to `Folder.promote` whose destination path contains `path_part`."""
    promote, attempts = Folder.promote, count(1)

    def promote_or_fail(folder, staging, name):
        if path_part in f"{folder.path}/{name}" and next(attempts) == nth:
            raise Stopped("Stopped")
        promote(folder, staging, name)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="Stopped"):
        patch.setattr(Folder, "promote", promote_or_fail)
        yield


def capture_executed_plans(spark, action):
    """Call `action` and return the physical plans of all queries it executes."""
    store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList()
        return (executions.apply(i) for i in reversed(range(executions.size())))

    last_id = next((execution.executionId() for execution in iter_executions()), -1)
    action()
    plans = []
    for execution in iter_executions():
        if execution.executionId() <= last_id:
            break
        plans.append(execution.physicalPlanDescription())
    return "\n".join(plans)
