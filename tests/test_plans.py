"""Tests for physical plan properties that affect performance on a large cluster."""

import re
from datetime import date

import pytest

from citydesk.plans.charts.trends import REQUEST_CHARTS
from citydesk.plans.housing import national
from citydesk.plans.ingest.pages import land_request_pages
from citydesk.plans.maps.points import INCIDENT_MAPS
from citydesk.plans.records import addresses, exports, summaries
from citydesk.settings import RUN_DATE
from citydesk.sources.datasets import INCIDENTS
from citydesk.sources.listing_csv import parse_lines
from citydesk.sources.tables import InputTables
from tests.support import capture_executed_plans, get_final_plan, settings


@pytest.fixture
def tables(spark, sample_dir):
    return InputTables(spark, sample_dir)


@pytest.fixture
def plan_of(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield lambda df: df._jdf.queryExecution().executedPlan().toString()


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall("ReadSchema: (.*)", plan)
    ]


def get_pushed_filters(plan):
    return " ".join(re.findall("PushedFilters: (.*), ReadSchema", plan))


def test_trend_topics_and_anchor_date_share_one_pruned_scan(tables, plan_of):
    plan = plan_of(REQUEST_CHARTS.monthly_counts(tables, RUN_DATE))
    assert get_scanned_columns(plan) == [
        {"requested_datetime", "service_name", "service_subtype"}
    ]
    assert "GreaterThanOrEqual(requested_datetime,2020-01-01" in get_pushed_filters(
        plan
    )
    assert "Join" not in plan and "SinglePartition" not in plan


def test_map_date_filters_are_pushed_down_without_shuffle(tables, plan_of):
    incidents_df = INCIDENT_MAPS.read(tables)
    plan = plan_of(
        INCIDENT_MAPS.points(incidents_df, tables.topics(INCIDENTS), RUN_DATE)
    )
    assert (
        f"GreaterThanOrEqual(incident_date,{date(2025, 11, 2)}"
        in get_pushed_filters(plan)
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_topic_tagging_has_no_join_or_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(exports.tag_topics(spark, sample_dir))
    assert "Exchange" not in plan and "Join" not in plan


def test_all_breakdowns_share_one_scan(spark, sample_dir):
    plan = get_final_plan(summaries.count_breakdowns(spark, sample_dir))
    assert plan.partition("Initial Plan")[0].count("FileScan") == 1


def test_seasonal_polish_reads_one_release_and_shuffles_once(
    spark, sample_dir, plan_of
):
    plan = plan_of(national.metro_seasonal_polish(spark, sample_dir))
    assert "EqualTo(release_date,ScalarSubquery" in get_pushed_filters(plan)
    assert plan.count("Exchange hashpartitioning") == 1


def test_top_addresses_apply_group_limit_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(addresses.top_addresses_by_topic(spark, sample_dir))
    assert len(re.findall("WindowGroupLimit .* Partial", plan)) == 2


def test_page_ingestion_scans_and_parses_once_without_shuffling_records(
    spark, sample_dir
):
    plans = capture_executed_plans(
        spark, lambda: land_request_pages(spark, sample_dir).count()
    )
    assert len(re.findall("Location: .*portal_pages", plans)) == 1
    assert (
        len(re.findall(r"from_json\(StructField\(bare,ArrayType\(ArrayType", plans))
        == 1
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plans)
    assert shuffle_inputs and not any(
        re.search(r"\brecords?#", columns) for columns in shuffle_inputs
    )
    assert all("reason#" in columns for columns in shuffle_inputs if "body#" in columns)


def test_listing_files_are_parsed_once_and_never_shuffled(tables, plan_of):
    plan = plan_of(parse_lines(tables.read("listing_files")))
    assert plan.count("split(") == 1 and plan.count("regexp_extract_all") == 2
    assert "Exchange" not in plan
