"""Tests for schema drift detection in portal records."""

import pytest

from citydesk.errors import InputError
from citydesk.plans.ingest.drift import portal_schema_drift
from tests.support import make_page_fetch, rows

# Synthetic records with a duplicate key, keys that differ only by case, and a key containing a dot.
BODY = """{"results": [
    {"lat": "37.7", "source": 1, "source": "Web", "votes": 3, "a": {"b": {"c": true}}, "a.b": {}},
    {"lat": 37.5, "source": null, "Source": "App", "tags": [{"x": 1}], "": "", "position": "top"}
]}"""


def test_reports_and_ingests_new_fields_and_type_changes(spark, input_of, output):
    superseded_page = make_page_fetch([{"old": "1"}], fetched="2025-11-01")
    input_dir = input_of(
        portal_pages=[
            make_page_fetch(BODY),
            superseded_page,
            make_page_fetch('[{"cut": ', offset=2),
        ]
    )
    portal_schema_drift(spark, input_dir, output)
    report_df = portal_schema_drift(spark, input_dir, output)
    assert rows(report_df, "state", "path", "json_type", "n_records") == [
        ("declared", "lat", "string", 1),
        ("declared", "source", "null", 1),
        ("declared", "source", "string", 1),
        ("new", "", "string", 1),
        ("new", "Source", "string", 1),
        ("new", "a", "object", 1),
        ("new", "a.b", "object", 1),
        ("new", "a.b.c", "boolean", 1),
        ("new", "position", "string", 1),
        ("new", "tags", "array", 1),
        ("new", "votes", "number", 1),
        ("retyped", "lat", "number", 1),
    ]
    assert spark.read.parquet(f"{output}/portal_schema_drift/changes").count() == 9
    ingested_df = spark.read.parquet(f"{output}/portal_schema_drift/service_requests")
    exprs = "position source Source_ position_ votes to_json(lat) to_json(a) to_json(tags)".split()
    assert sorted(map(tuple, ingested_df.selectExpr(*exprs).collect())) == [
        (0, "Web", None, None, 3, '"37.7"', '{"b":{"c":true}}', None),
        (1, None, "App", "top", None, "37.5", None, '[{"x":1}]'),
    ]


def test_exceeding_max_keys_raises_instead_of_truncating(spark, input_of, monkeypatch):
    monkeypatch.setattr("citydesk.sources.json_fields.MAX_KEYS", 3)
    with pytest.raises(InputError, match="more than 3 different keys"):
        portal_schema_drift(spark, input_of(portal_pages=[make_page_fetch(BODY)]))
