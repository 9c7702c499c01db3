"""Tests for the outputs and input validation of the housing jobs."""

import math
from datetime import date
from pathlib import Path

import pytest

from citydesk.errors import InputError
from citydesk.plans.housing import county, metro, national, releases
from tests.support import (
    make_county_month,
    list_csv_files,
    get_file_mtimes,
    make_metro_month,
    read_csv,
    read_manifest,
    rows,
)

OLD_RELEASE = date(2025, 10, 2)


def test_series_use_row_based_window_and_are_sorted_by_date(spark, input_of, output):
    prices = {"202203": 20e6, "201912": 10e6, "202001": math.nan}
    panel = [make_metro_month(month, price) for month, price in prices.items()]
    panel += [
        make_metro_month("202013", metro=1),
        make_metro_month("201001", release=OLD_RELEASE),
    ]
    metro.metro_metric_matrix(spark, input_of(metro_panel=panel), output)

    assert read_csv(
        f"{output}/metro_metric_series/series/metric=median_listing_price"
    ) == [
        ["date", "value", "value_rolling_12m"],
        ["2019-12-01", "10000000.0", "10000000.0"],
        ["2020-01-01", "", "10000000.0"],
        ["2022-03-01", "20000000.0", "15000000.0"],
    ]
    assert spark.read.parquet(f"{output}/metro_metric_series/rows").count() == 3
    chart_dir = f"{output}/metro_metric_matrix/product=median_listing_price"
    assert read_csv(chart_dir)[:4:3] == [
        ["month", "2020", "2022"],
        ["Mar", "", "20000000.0"],
    ]
    assert read_manifest(chart_dir)["note"] == "Data updated on Nov. 10, 2025"


def test_downloaded_csv_is_read_by_column_name(spark, tmp_path, output):
    (tmp_path / "metro_panel.csv").write_text(
        "active_listing_count,cbsa_title,month_date_yyyymm,cbsa_code\n"
        '5636,"A-B, ""CA""",202007,41860\n'
        "5514.0,,202008,41860\n"
        "N/A,,202009,41860\n"
        "9,,202007,1\n"
        "a footnote\n"
    )
    series_df = metro.metro_metric_series(spark, str(tmp_path), output)
    assert rows(series_df.where("metric = 'active_listing_count'").drop("metric")) == [
        (date(2020, 7, 1), 5636, 5636),
        (date(2020, 8, 1), 5514, 5575),
        (date(2020, 9, 1), None, 5575),
    ]
    assert series_df.count() == 3
    with pytest.raises(InputError, match="No saved series for median_days_on_market"):
        metro.metro_metric_matrix(spark, str(tmp_path), output, rebuild=False)


def test_metro_charts_reject_duplicate_months(spark, tmp_path):
    header = ",".join(["cbsa_code", "month_date_yyyymm", *metro.METRO_MEASURES])
    (tmp_path / "metro_panel.csv").write_text(
        f"{header}\n" + "41860,202101,1,2,3,4\n" * 2
    )
    with pytest.raises(InputError, match="2 rows for metric .*, date 2021-01-01"):
        metro.metro_metric_matrix(spark, str(tmp_path))


def test_metro_charts_require_rows_in_chart_date_range(spark, input_of):
    with pytest.raises(InputError, match="from 2020-01-01 has no rows"):
        metro.metro_metric_matrix(
            spark, input_of(metro_panel=[make_metro_month("201912")])
        )


@pytest.mark.parametrize(
    ("job", "panel", "problem"),
    [
        (
            metro.metro_metric_series,
            [
                make_metro_month("202001", release=OLD_RELEASE),
                make_metro_month("202001", metro=1),
            ],
            "has no rows",
        ),
        (
            metro.metro_metric_series,
            [make_metro_month("202001"), make_metro_month("2020-2")],
            "valid date",
        ),
        (
            county.county_comparison,
            [make_county_month("202001", "other, ca")],
            "has no rows",
        ),
        (
            county.county_comparison,
            [make_county_month("201813", price="", per_sqft="")],
            "valid date",
        ),
        (
            county.county_comparison,
            [make_county_month("202001"), make_county_month("202001", "Napa, CA ")],
            "2 rows for county Napa County",
        ),
    ],
)
def test_invalid_panels_fail_before_writing_output(
    spark, input_of, output, job, panel, problem
):
    table_name = "metro_panel" if job is metro.metro_metric_series else "county_panel"
    with pytest.raises(InputError, match=problem):
        job(spark, input_of(**{table_name: panel}), output)
    assert not Path(output).exists()


def test_county_matrices_ignore_duplicates_excluded_from_charts(
    spark, input_of, output
):
    panel = [
        make_county_month("202002", price="5d"),
        make_county_month("202001", "\tMARIN, CA\xa0", price=" 4.5e+05 "),
        make_county_month("202001", "marin, ca", price="N/A", per_sqft=None),
        make_county_month("201812"),
        make_county_month("201812", "Napa, CA"),
    ]
    county.county_chart_matrices(spark, input_of(county_panel=panel), output)

    csv_rows = read_csv(f"{output}/county_comparison/median_price")
    assert csv_rows[0][:4] == [
        "month",
        "Alameda County",
        "Contra Costa County",
        "Marin County",
    ]
    assert [row[:5] for row in csv_rows[1:]] == [
        ["2020-01-01", "", "", "450000.0", ""],
        ["2020-02-01", "", "", "", ""],
    ]
    chart_dir = f"{output}/county_chart_matrices/product=median_price"
    assert read_csv(chart_dir) == csv_rows
    assert read_manifest(chart_dir)["n_rows"] == 2
    assert spark.read.parquet(f"{output}/county_comparison/prices").count() == 2


def test_county_charts_allow_empty_matrix_but_reject_missing_matrix(
    spark, input_of, output
):
    input_dir = input_of(county_panel=[make_county_month("201812")])
    with pytest.raises(InputError, match="No saved matrix"):
        county.county_chart_matrices(spark, input_dir, output, rebuild=False)
    assert county.county_chart_matrices(spark, input_dir, output).count() == 0


def test_all_metro_series_overwrite_each_metric_partition(spark, input_of, output):
    for month in ("202001", "202002"):
        input_dir = input_of(metro_panel=[make_metro_month(month, metro=7)])
        national.all_metro_rolling_series(spark, input_dir, output)
    series_dir = Path(output, "all_metro_rolling_series")
    assert [
        len(list_csv_files(metric_dir)) for metric_dir in series_dir.glob("metric=*")
    ] == [1, 1, 1, 1]
    assert read_csv(series_dir / "metric=median_listing_price") == [
        ["cbsa_code", "date", "value", "value_rolling_12m", "n_values"],
        ["7", "2020-02-01", "1000.0", "1000.0", "1"],
    ]


def test_archive_appends_snapshots_without_rewriting_existing_ones(
    spark, input_of, output
):
    old_records = [
        make_county_month("2020-1", " Napa\t", price="", release=OLD_RELEASE)
    ]
    releases.archive_raw_snapshots(spark, input_of(county_panel=old_records), output)
    snapshot_dir = f"{output}/archive_raw_snapshots/county/snapshot_id=20251002T000000Z"
    mtimes_before = get_file_mtimes(snapshot_dir)

    input_dir = input_of(
        county_panel=[
            *old_records,
            make_county_month("202001"),
            make_county_month("202002"),
        ]
    )
    for _ in range(2):
        snapshots_df = releases.archive_raw_snapshots(spark, input_dir, output)
        assert rows(snapshots_df, "snapshot_id", "n_rows") == [
            ("20251002T000000Z", 1),
            ("20251106T000000Z", 2),
        ]
    assert get_file_mtimes(snapshot_dir) == mtimes_before
    assert [
        row.asDict() for row in spark.read.parquet(snapshot_dir).collect()
    ] == old_records
