"""Tests for profiles and summaries on small synthetic inputs, with hand-calculated results."""

import math
from datetime import date

from citydesk.plans.charts import reports as chart_reports
from citydesk.plans.housing import county
from citydesk.plans.maps import reports as map_reports
from citydesk.plans.quality import profiles, vocabulary
from citydesk.plans.records import exports, permits, summaries
from citydesk.plans.spatial import overviews
from tests.support import (
    LATITUDE,
    LONGITUDE,
    at,
    make_business,
    make_county_month,
    incident,
    make_permit,
    point,
    request,
    rows,
)


def test_null_profile_counts_nan_but_not_empty_strings(result_of):
    requests = [
        request("2025-11-01", address="", lat=math.nan),
        request("2025-11-01", address="Not Available", lat=None),
        request("2025-11-01", address="1 Oak St", lat=0.0),
        request("2025-11-01"),
    ]
    permit_rows = [
        make_permit(None, location=None),
        make_permit(None, location=point()),
    ]
    result_df = result_of(
        profiles.profile_nulls, service_requests=requests, permits=permit_rows
    )
    profile = {row[:2]: row[2:] for row in rows(result_df)}
    assert profile["service_requests", "lat"] == (4, 2, 0.5)
    assert profile["service_requests", "address"] == (4, 1, 0.25)
    assert profile["permits", "location"] == (2, 1, 0.5)
    assert profile["incidents", "row_id"] == (0, 0, None)


def test_duplicates_match_on_all_columns_with_nans_equal(result_of):
    nan_row = request(None, id=1, lat=math.nan)
    base_row = request("2025-11-01", id=2)
    variants = [
        base_row | {"loaded_at": at("2025-11-11")},
        base_row | {"service_name": "graffiti"},
    ]
    requests = [nan_row] * 3 + [base_row] * 2 + variants
    assert rows(
        result_of(profiles.count_duplicate_rows, service_requests=requests)
    ) == [
        ("businesses", 0, 0, 0),
        ("incidents", 0, 0, 0),
        ("permits", 0, 0, 0),
        ("service_requests", 7, 3, 2),
    ]


def test_dedupe_keeps_first_permit_record_including_nulls(result_of):
    records = [
        (5, "A", "late"),
        (2, "A", None),
        (3, "a", "own"),
        (9, None, "x"),
        (7, None, "y"),
    ]
    permit_rows = [
        make_permit(None, record_id=i, permit_number=key, status=status)
        for i, key, status in records
    ]
    result_df = result_of(exports.dedupe_first_by_key, permits=permit_rows)
    assert rows(result_df, "record_id", "permit_number", "status", "n_dropped") == [
        (2, "A", None, 1),
        (3, "a", "own", 0),
        (7, None, "y", 1),
    ]


def test_recency_skips_missing_years_and_caps_slot_at_five(result_of):
    times = ["2019-12-31", "2021-05-01", "2024-01-01", "2024-12-31 23:59", "2025-01-20"]
    incidents = [incident(f"{year}-02-01") for year in range(2020, 2026)] + [
        incident("2025-03-01")
    ]
    result_df = result_of(
        chart_reports.series_recency_slots,
        service_requests=list(map(request, times)),
        incidents=incidents,
    )
    assert rows(
        result_df, "topic", "year", "n_rows", "recency", "is_newest", "slot"
    ) == [
        ("graffiti", 2021, 1, 1, False, 1),
        ("graffiti", 2024, 2, 0, True, 0),
        ("violent_crime", 2020, 1, 5, False, 5),
        ("violent_crime", 2021, 1, 4, False, 5),
        ("violent_crime", 2022, 1, 3, False, 4),
        ("violent_crime", 2023, 1, 2, False, 3),
        ("violent_crime", 2024, 1, 1, False, 2),
        ("violent_crime", 2025, 1, 0, True, 0),
    ]


def test_parses_only_plain_unsigned_decimals_as_costs(result_of):
    costs_by_issue_date = {
        "2025-03-01 23:59": ["10", "2.", ".75", "1,000", "1e3", " 7"],
        "2025-03-02": ["-5", ""],
        None: ["9"],
    }
    permit_rows = [
        make_permit(issue_date, permit_type_definition="sign", estimated_cost=cost)
        for issue_date, costs in costs_by_issue_date.items()
        for cost in costs
    ]
    untyped_permit = make_permit("2025-03-01", estimated_cost="9")
    assert rows(
        result_of(permits.daily_permit_costs, permits=[*permit_rows, untyped_permit])
    ) == [
        (date(2025, 3, 1), "sign", 6, 3, 12.75, 4.25),
        (date(2025, 3, 2), "sign", 2, 0, 0.0, None),
    ]


def test_reporting_delay_uses_wall_clock_time_and_may_be_negative(result_of):
    incidents = [
        incident(
            "2025-03-09 01:00",
            report_datetime=at("2025-03-09 05:00"),
            filed_online="true",
        ),
        incident(
            "2025-03-31 12:00", report_datetime=at("2025-03-31 11:00"), resolution=""
        ),
        incident("2025-03-01", report_datetime=None, filed_online="TRUE"),
        incident("2025-04-01", report_datetime=None),
        incident("2025-04-01", category=None),
        incident(None),
    ]
    assert rows(result_of(summaries.category_month_summary, incidents=incidents)) == [
        ("Robbery", "2025-03", 3, 1, 1, 1.5),
        ("Robbery", "2025-04", 1, 0, 0, None),
    ]


def test_renamed_category_is_reported_as_untagged(result_of):
    requests = [
        request("2023-01-05 08:00", service_subtype="wall"),
        request("2024-06-30 23:59", service_subtype="wall"),
        request(None, service_subtype="pole"),
        request("2024-07-01", "Graffiti Removal"),
        request(None, None),
    ]
    result_df = result_of(vocabulary.category_vocabulary, service_requests=requests)
    assert {row.category: row[2:] for row in result_df.collect()} == {
        "Graffiti": (3, 0, 2, date(2023, 1, 5), date(2024, 6, 30)),
        "Graffiti Removal": (1, 1, 0, date(2024, 7, 1), date(2024, 7, 1)),
        None: (1, 1, 0, None, None),
    }


def test_windows_clamp_future_anchor_and_fall_back_to_run_date(result_of):
    result_df = result_of(
        map_reports.anchor_windows, service_requests=[request("2025-11-07 09:00")]
    )
    formatted_rows = [
        " ".join([topic, *(f"{day:%m-%d}" if day else "none" for day in days)])
        for _, topic, *days in result_df.where("dataset = 'service_requests'").collect()
    ]
    assert sorted(formatted_rows) == [
        "graffiti 11-05 11-05 11-05 11-05 10-29 11-05 10-31",
        "graffiti 11-10 11-07 11-07 11-07 10-31 11-07 10-31",
        "trees 11-05 none 11-03 11-04 10-29 11-05 09-30",
        "trees 11-10 none 11-08 11-09 11-03 11-10 10-31",
    ]


def test_county_key_is_trimmed_and_lowercased_but_keeps_inner_whitespace(result_of):
    names = [
        "san mateo, ca",
        "\tSan Mateo, CA\xa0",
        "san  mateo, ca",
        "o'dell, qa",
        " ",
    ]
    panel = [make_county_month("202510", name) for name in names] + [
        make_county_month("202509", names[0])
    ]
    assert rows(result_of(county.county_label_lookup, county_panel=panel)) == [
        ("", "", False, 1, 1),
        ("o'dell, qa", "O'Dell, Qa", False, 1, 1),
        ("san  mateo, ca", "San  Mateo, Ca", False, 1, 1),
        ("san mateo, ca", "San Mateo County", True, 3, 2),
    ]


def test_event_has_both_coordinates_or_neither(result_of):
    result_df = result_of(
        exports.civic_events_union,
        service_requests=[
            request("2025-01-01", id=1, status_description="Open", lat=math.nan)
        ]
        * 2,
        incidents=[incident("2025-01-02 10:30", row_id=2, resolution="Unfounded")],
        permits=[
            make_permit(None, record_id=3, status="filed", location=point(LONGITUDE))
        ],
        businesses=[
            make_business(
                "2025-01-04", "1999-01-01", location_id=4, location=point(1, 2, 3)
            )
        ],
    )
    columns = "record_id event_time category status latitude longitude".split()
    assert rows(result_df, *columns) == [
        *[(1, at("2025-01-01"), "Graffiti", "Open", None, None)] * 2,
        (2, at("2025-01-02 10:30"), "Robbery", "Unfounded", LATITUDE, LONGITUDE),
        (3, None, None, "filed", None, None),
        (4, at("2025-01-04"), None, None, 2.0, 1.0),
    ]


def test_dense_cells_connect_diagonally_but_not_through_sparse_cells(result_of):
    # With 24 points across 12 cells, the density threshold is 4 points per cell.
    dense_cells = dict.fromkeys([(0, 2), (1, 1), (2, 1), (2, 3)], 4)
    sparse_cells = dict.fromkeys([(2, 2), *((9, col) for col in range(7))], 1)
    incidents = [
        incident(
            "2025-01-01",
            latitude=(18_880.5 + row) / 500,
            longitude=(col - 61_209.5) / 500,
        )
        for (row, col), n_points in (dense_cells | sparse_cells).items()
        for _ in range(n_points)
    ]
    result_df = result_of(overviews.hotspot_regions, incidents=incidents)
    assert rows(result_df.drop("topic", "year")) == [
        (18_880, -61_208, 4, 18_880, -61_208, 3, 12),
        (18_881, -61_209, 4, 18_880, -61_208, 3, 12),
        (18_882, -61_209, 4, 18_880, -61_208, 3, 12),
        (18_882, -61_207, 4, 18_882, -61_207, 1, 4),
    ]
