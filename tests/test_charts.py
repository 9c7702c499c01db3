"""Tests for the charts published by the trend jobs."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from citydesk.errors import InputError
from citydesk.plans.charts import trends
from citydesk.sources.tables import InputTables
from tests.support import (
    RULES,
    make_business,
    incident,
    make_permit,
    read_csv,
    read_manifest,
    request,
    rows,
    make_topic_rule,
)

MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


def test_writes_one_csv_per_topic_with_its_own_year_columns(spark, input_of, output):
    requests = [
        *map(
            request,
            [
                "2019-12-31",
                "2020-01-01",
                "2020-01-31 23:59",
                "2022-03-05",
                "2026-02-28",
            ],
        ),
        request("2021-12-01", "Tree Maintenance"),
        request("2026-03-31", "Any other service"),
    ]
    input_dir = input_of(
        service_requests=requests,
        topic_rules=[*RULES, make_topic_rule("quiet", "Pay Phone")],
    )
    result_df = trends.service_request_trend(spark, input_dir, output)

    charts_dir = Path(output, "service_request_trend")
    assert sorted(path.name for path in charts_dir.glob("product=*")) == [
        "product=graffiti",
        "product=trees",
    ]
    graffiti_rows = read_csv(charts_dir / "product=graffiti")
    assert [row[0] for row in graffiti_rows[1:]] == MONTHS
    assert graffiti_rows[:4] == [
        ["month", "2020", "2022", "2026"],
        ["Jan", "2", "", ""],
        ["Feb", "", "", "1"],
        ["Mar", "", "1", ""],
    ]
    assert read_csv(charts_dir / "product=trees")[::12] == [
        ["month", "2021"],
        ["Dec", "1"],
    ]
    manifest = read_manifest(charts_dir / "product=graffiti")
    assert manifest["note"] == "Data updated on Nov. 10, 2025"
    assert manifest["line_slots"] == {"2026": 0, "2022": 1, "2020": 2}
    assert (result_df.columns[-1], result_df.count()) == ("y2025", 24)


def test_rerun_overwrites_chart(spark, input_of, output):
    permits = [make_permit("2024-01-10"), make_permit("2024-02-10")]
    trends.permit_trend(spark, input_of(permits=permits), output)
    updated_dir = input_of(
        permits=[*permits, make_permit("2025-01-10"), make_permit("2025-02-01")]
    )
    trends.permit_trend(spark, updated_dir, output, date(2025, 9, 5))

    chart_dir = f"{output}/permit_trend/product=permits_issued"
    assert read_csv(chart_dir)[:3] == [
        ["month", "2024", "2025"],
        ["Jan", "1", "1"],
        ["Feb", "1", ""],
    ]
    assert read_manifest(chart_dir)["note"] == "Data updated on Sept. 5, 2025"
    assert read_manifest(chart_dir)["line_slots"] == {"2025": 0, "2024": 2}


def test_missing_column_fails_before_writing_output(spark, input_of, output):
    input_dir = input_of(businesses=[make_business("2024-01-01")], without=["city"])
    with pytest.raises(InputError, match="businesses lacks required columns: city"):
        trends.business_trend(spark, input_dir, output)
    assert not Path(output).exists()


def collect_monthly_counts(spark, charts, input_dir, run_date=date(2025, 11, 10)):
    counts_df = charts.monthly_counts(InputTables(spark, input_dir), run_date)
    return [
        (f"{month:%Y-%m}", n_rows)
        for month, n_rows in rows(counts_df, "month_start", "n_rows")
    ]


def test_incident_charts_use_five_year_lookback_from_run_date(spark, input_of):
    incidents = [incident(time) for time in ("2021-12-31", "2022-01-01", "2022-02-01")]
    input_dir = input_of(incidents=incidents, topic_rules=RULES)
    assert collect_monthly_counts(
        spark, trends.INCIDENT_CHARTS, input_dir, date(2027, 6, 1)
    ) == [("2022-01", 1)]


def test_completed_permit_cutoff_uses_latest_issue_date(spark, input_of):
    completions = [make_permit(None, "2025-10-31"), make_permit(None, "2025-11-01")]
    assert collect_monthly_counts(
        spark, trends.PERMIT_CHARTS, input_of(permits=completions)
    ) == [("2025-10", 1)]
    old_issue_dir = input_of(permits=[*completions, make_permit("2019-05-05")])
    assert collect_monthly_counts(spark, trends.PERMIT_CHARTS, old_issue_dir) == []


def test_business_chart_ignores_future_dates_and_other_cities(spark, input_of):
    sf_businesses = [make_business("2025-09-30"), make_business("2025-10-01")]
    other_city_dir = input_of(
        businesses=[*sf_businesses, make_business("2025-11-01", city="Oakland")]
    )
    assert collect_monthly_counts(spark, trends.BUSINESS_CHARTS, other_city_dir) == [
        ("2025-09", 1)
    ]
    future_date_dir = input_of(
        businesses=[
            *sf_businesses,
            make_business("2025-11-01"),
            make_business("2099-01-01"),
        ]
    )
    assert collect_monthly_counts(spark, trends.BUSINESS_CHARTS, future_date_dir) == [
        ("2025-09", 1),
        ("2025-10", 1),
    ]


@pytest.fixture
def month_ends(input_of):
    times = [
        "2025-01-31 09:00",
        "2025-02-28 00:00",
        "2025-02-28 09:00",
        "2025-03-31 23:00",
    ]
    return input_of(
        service_requests=[request(time) for time in times], topic_rules=RULES
    )


def test_midnight_cutoff_truncates_only_last_month(spark, month_ends):
    assert collect_monthly_counts(spark, trends.REQUEST_CHARTS, month_ends) == [
        ("2025-01", 1),
        ("2025-02", 2),
    ]
    charts = replace(trends.REQUEST_CHARTS, midnight_cut=True)
    assert collect_monthly_counts(spark, charts, month_ends) == [
        ("2025-01", 1),
        ("2025-02", 1),
    ]


def test_by_clock_includes_month_after_five_day_grace_period(spark, month_ends):
    charts = replace(trends.REQUEST_CHARTS, by_clock=True)
    assert collect_monthly_counts(spark, charts, month_ends, date(2025, 4, 5))[-1] == (
        "2025-02",
        2,
    )
    assert collect_monthly_counts(spark, charts, month_ends, date(2025, 4, 6))[-1] == (
        "2025-03",
        1,
    )
