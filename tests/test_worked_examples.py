"""Tests for reports on small inputs, with hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from citydesk.plans.charts import reports as chart_reports
from citydesk.plans.housing import national, releases
from citydesk.plans.ingest import listings, pages
from citydesk.plans.maps import reports as map_reports
from citydesk.plans.records import backlog, resolution, summaries
from citydesk.plans.spatial import overviews
from tests.support import (
    at,
    make_closure,
    incident,
    make_listing_file,
    make_metro_month,
    make_page_fetch,
    request,
    rows,
    make_topic_rule,
)


def test_keeps_latest_requests_from_complete_pulls_only(result_of):
    def make_record(request_id, source):
        return {"service_request_id": request_id, "source": source}

    attempts = [
        make_page_fetch(
            [make_record("1", "old"), make_record("2", "kept")],
            pull=1,
            fetched="2025-11-01",
        ),
        make_page_fetch(
            [make_record("x", "no id")], offset=2, pull=1, fetched="2025-11-01"
        ),
        make_page_fetch([make_record("1", "new")], pull=2, fetched="2025-11-02"),
        make_page_fetch(
            [make_record("2", "cut off"), make_record("3", "cut off")],
            pull=3,
            fetched="2025-11-03",
        ),
    ]
    result_df = result_of(pages.requests_from_complete_pulls, portal_pages=attempts)
    assert rows(result_df, "service_request_id", "source") == [(1, "new"), (2, "kept")]


def test_fills_absent_columns_and_missing_values_differently(result_of):
    attempts = [
        make_page_fetch([{"source": None}, {"service_name": ""}], pull=1),
        make_page_fetch([{"service_details": "a"}], pull=2),
    ]
    result_df = result_of(pages.fill_absent_columns, portal_pages=attempts)
    assert rows(
        result_df, "pull_id", "position", "source", "service_name", "service_details"
    ) == [
        (1, 0, "N/A", "N/A", "Not Available"),
        (1, 1, "N/A", "", "Not Available"),
        (2, 0, "Not Available", "Not Available", "a"),
    ]


def test_prefers_latest_listing_file_and_flags_restated_values(result_of):
    header = "cbsa_code,month_date_yyyymm,median_listing_price\n"
    files = [
        make_listing_file(header + "1,202501,11\n1,202502,20\n", received="2025-03-02"),
        make_listing_file(
            header + "1,202501,10\n1,202502,20\n2,202501,5\n2,bad,6\n",
            received="2025-03-01",
        ),
    ]
    result_df = result_of(listings.consolidate_listing_files, listing_files=files)
    assert rows(
        result_df, "cbsa_code", "date", "median_listing_price", "n_lines", "restated"
    ) == [
        (1, date(2025, 1, 1), 11, 2, True),
        (1, date(2025, 2, 1), 20, 2, False),
        (2, date(2025, 1, 1), 5, 1, False),
    ]


def test_backlog_tracks_opened_closed_and_recategorized_requests(result_of):
    def make_version(request_id, day, status, service="Graffiti"):
        return request(
            "2025-01-01",
            service,
            id=request_id,
            loaded=f"2025-01-0{day}",
            status_description=status,
        )

    versions = [make_version(1, 1, "Open")] * 2 + [
        make_version(2, 1, "Open"),
        make_version(1, 2, "Open"),
    ]
    versions += [
        make_version(1, 3, "Closed"),
        make_version(2, 4, "Open", "Tree Maintenance"),
    ]
    result_rows = rows(
        result_of(backlog.open_request_backlog, service_requests=versions)
    )
    assert [(topic, day.day, *counts) for topic, day, *counts in result_rows] == [
        ("graffiti", 1, 2, 2),
        ("graffiti", 3, -1, 1),
        ("graffiti", 4, -1, 0),
        ("trees", 4, 1, 1),
    ]


def test_resolution_times_and_deadlines_over_a_weekend(result_of):
    friday = "2025-11-07 02:00"
    monday = "2025-11-10 02:00"
    requests = [request(friday, "Sewer", id=request_id) for request_id in (1, 2, 3, 4)]
    requests += [
        request("2025-11-08 03:01", "Sewer", id=5),
        request(friday, "Noise", id=6),
    ]
    requests += [request("2025-01-01", "Noise", id=1, loaded="2025-01-02")]
    closures = [
        make_closure(1, "2025-11-07 03:00"),
        make_closure(1, "2025-11-07 12:00"),
        make_closure(1, "2099-01-01"),
    ]
    closures += [
        make_closure(2, monday),
        make_closure(3, "2025-11-10 03:00"),
        make_closure(4, "2025-11-07"),
    ]
    result_df = result_of(
        resolution.request_resolution_times,
        service_requests=requests,
        request_closures=closures,
        topic_rules=[
            make_topic_rule("sewage", "Sewer"),
            make_topic_rule("noise", "Noise"),
        ],
    )
    assert rows(result_df) == [
        ("noise", date(2025, 11, 1), 1, 0, None, None, None, None),
        ("sewage", date(2025, 11, 1), 5, 3, 72, pytest.approx(72.8), 4, 2),
    ]


def test_closure_curves_treat_open_requests_as_right_censored(result_of):
    requests = [request("2025-11-01", id=i) for i in (1, 2, 3)] + [
        request("2025-11-08", id=4)
    ]
    closures = [make_closure(1, "2025-11-01 23:59"), make_closure(2, "2025-11-06")]
    result_df = result_of(
        resolution.request_closure_curves,
        service_requests=requests,
        request_closures=closures,
    )
    assert rows(result_df) == [
        ("graffiti", 0, 4, 1, 3 / 4),
        ("graffiti", 5, 2, 1, 3 / 8),
    ]


def test_audit_classifies_each_closure_once(result_of):
    times = [
        None,
        "2099-01-01",
        "2025-11-01 11:59",
        "2025-11-01 12:00",
        "2025-11-01 12:00",
    ]
    result_df = result_of(
        resolution.closure_log_audit,
        service_requests=[request("2025-11-01 12:00", id=1)],
        request_closures=[
            make_closure(2, None),
            *(make_closure(1, time) for time in times),
        ],
    )
    assert rows(result_df) == [
        (None, "no_time", 1, 0),
        (None, "unknown_request", 1, 0),
        (date(2025, 11, 1), "before_request", 1, 0),
        (date(2025, 11, 1), "plausible", 2, 1),
        (date(2099, 1, 1), "in_future", 1, 0),
    ]


def test_year_over_year_counts_empty_months_as_zero(result_of):
    requests = (
        [request("2024-01-31")] * 2
        + [request("2025-01-01")] * 3
        + [request("2025-03-01", "Other")]
    )
    result_rows = rows(
        result_of(chart_reports.topic_year_over_year, service_requests=requests)
    )
    assert len(result_rows) == 14
    assert [row[2:] for row in (result_rows[0], *result_rows[-2:])] == [
        (date(2024, 1, 1), 2, None, None, 2, 2),
        (date(2025, 1, 1), 3, 2, 1.5, 3, 0.25),
        (date(2025, 2, 1), 0, 0, None, 3, 0.25),
    ]


def test_alerts_only_above_double_or_below_half_of_baseline(result_of):
    volumes = [10] * 28 + [20, 21, 5]
    days = (
        datetime(2025, 1, 1) + timedelta(i)
        for i, n in enumerate(volumes)
        for _ in range(n)
    )
    result_df = result_of(
        chart_reports.daily_volume_alerts, service_requests=list(map(request, days))
    )
    assert rows(result_df, "day", "baseline", "alert") == [
        (date(2025, 1, 29), 10, "none"),
        (date(2025, 1, 30), pytest.approx(290 / 28), "spike"),
        (date(2025, 1, 31), pytest.approx(301 / 28), "drop"),
    ]


def test_restatements_count_by_load_date(result_of):
    load_times = ["2025-02-01 23:59", "2025-02-02", "2025-03-03 23:59", "2025-03-04"]
    requests = [request("2025-01-15", loaded=loaded_at) for loaded_at in load_times]
    result_df = result_of(
        chart_reports.late_arrival_restatements, service_requests=requests
    )
    assert rows(result_df) == [
        ("graffiti", date(2025, 1, 1), 1, 3, 4, at("2025-03-04"))
    ]


def test_map_backfill_uses_eight_day_window(result_of):
    incidents = [
        incident(f"2025-10-{day:02}", intersection=name)
        for day, name in [(1, "A"), (8, "A"), (9, "B")]
    ]
    incidents.append(incident("2025-10-08", intersection="C", latitude=None))
    result_rows = rows(result_of(map_reports.daily_map_backfill, incidents=incidents))
    assert [(day.day, *counts) for _, day, *counts in result_rows] == [
        (1, 1, 1, 1),
        (8, 3, 2, 1),
        (9, 3, 2, 2),
    ]


def test_coverage_distinguishes_unmatched_filter_from_missing_coordinates(result_of):
    result_df = result_of(
        map_reports.topic_coverage,
        service_requests=[
            request(None),
            request("2025-11-08"),
            request("2025-11-09", lat=None),
        ],
        incidents=[incident(f"2025-11-0{day}") for day in (1, 2, 9)],
    )
    assert [row[1:] for row in rows(result_df)] == [
        ("drugs", None, 0, 0, 0, "dead"),
        ("violent_crime", date(2025, 11, 9), 3, 2, 2, "ok"),
        ("graffiti", date(2025, 11, 9), 3, 1, 0, "unmapped"),
        ("trees", None, 0, 0, 0, "dead"),
    ]


def test_flags_low_volume_below_ten_points_and_staleness_above_48_hours(result_of):
    requests = [request("2025-11-08 03:00")] * 10
    requests += [request("2025-11-08 02:30", "Tree Maintenance")] * 9
    result_df = result_of(map_reports.check_volume_freshness, service_requests=requests)
    assert rows(result_df, "topic", "n_points", "age_hours", "low_volume", "stale")[
        :3
    ] == [
        ("drugs", 0, None, True, False),
        ("graffiti", 10, 48, False, False),
        ("trees", 9, 48.5, True, True),
    ]


def test_median_polish_isolates_outlier_in_residual(result_of):
    counts_by_year = {2023: (10, 20, 30), 2024: (110, 120, 130), 2025: (210, 220, 730)}
    panel = [
        make_metro_month(f"{year}0{month}", active_listing_count=count)
        for year in counts_by_year
        for month, count in enumerate(counts_by_year[year], start=1)
    ]
    result_df = result_of(national.metro_seasonal_polish, metro_panel=panel)
    assert rows(result_df, "year_effect", "month_effect", "residual") == [
        (year_effect, month_effect, 500 * ((year_effect, month_effect) == (220, 10)))
        for year_effect in (20, 120, 220)
        for month_effect in (-10, 0, 10)
    ]


def test_revisions_between_two_releases(result_of):
    before = {"202501": 1, "202502": 2, "202503": 3}
    after = {"202501": 1, "202502": 5, "202504": 4}
    panel = [
        make_metro_month(*item, release=date(2025, 5, 1)) for item in before.items()
    ]
    panel += [
        make_metro_month(*item) for item in (after | {"202505": float("nan")}).items()
    ]
    result_df = result_of(releases.housing_release_revisions, metro_panel=panel)
    assert rows(result_df, "month_date_yyyymm", "old_value", "new_value", "change") == [
        ("202502", 2, 5, "revised"),
        ("202503", 3, None, "withdrawn"),
        ("202504", None, 4, "added"),
    ]


def test_counts_distinct_cases_per_period(result_of):
    first = incident("2025-01-31", incident_id=1, incident_number=7)
    incidents = [first, first, incident("2025-01-31", incident_id=1, incident_number=7)]
    incidents.append(incident("2025-02-01", incident_id=2, incident_number=7))
    result_df = result_of(summaries.incident_case_counts, incidents=incidents)
    assert [row[1:] for row in rows(result_df)] == [
        ("2025", 4, 3, 2, 1),
        ("2025-01", 3, 2, 1, 1),
        ("2025-02", 1, 1, 1, 1),
        ("all", 4, 3, 2, 1),
    ]


def test_marker_clusters_split_at_higher_zoom_levels(result_of):
    # At zoom 11, pixel x is 83,856.95 and 83,871.52. Both share a 50-pixel cell below zoom 13.
    incidents = [
        incident("2025-01-01", longitude=lon) for lon in (-122.42, -122.41, -100)
    ]
    result_rows = rows(
        result_of(overviews.marker_cluster_cells, incidents=incidents),
        "zoom",
        "cell_x",
        "longitude",
    )
    assert len(result_rows) == 2 + 4 * 2
    assert result_rows[:4] == [
        (11, 1677, pytest.approx(-122.415)),
        (12, 3354, pytest.approx(-122.415)),
        (13, 6708, -122.42),
        (13, 6709, -122.41),
    ]
