"""End-to-end tests for publishing portal products, housing feed charts and the catalog."""

from datetime import date

import pytest

from citydesk.errors import IncompleteScanError
from citydesk.plans.catalog import publish_product_catalog
from citydesk.plans.ingest.portal import publish_from_portal
from citydesk.plans.sql import CITY_POINTS_AND_CELLS
from citydesk.sources.datasets import CITY_DATASETS
from citydesk.streaming.housing import check_log_table
from citydesk.streaming.housing_charts import housing_feed_to_charts
from tests.support import (
    RULES,
    assert_same_table,
    check,
    make_county_month,
    get_file_mtimes,
    incident,
    make_metro_month,
    make_permit,
    query,
    read_csv,
    read_manifest,
    request,
    rows,
    make_topic_rule,
    make_fake_transport,
    stopping_before,
    wording,
    write_table,
)


def make_fake_services(input_dir, failing_table=None):
    """Build a fake service per dataset. The one for `failing_table` fails after its first page."""

    def make_service(table):
        transport = make_fake_transport(input_dir, table)

        def fetch_page(page_query, offset):
            if (
                table == failing_table
                and f"{page_query.key} >" in page_query.parameters(offset)["$where"]
            ):
                raise OSError("The service is down")
            return transport(page_query, offset)

        return fetch_page

    return {dataset.name: make_service(dataset.name) for dataset in CITY_DATASETS}


def test_portal_products_match_sql_over_source_tables(spark, sample_dir, output):
    published_df = publish_from_portal(
        spark,
        make_fake_services(sample_dir),
        sample_dir,
        output,
        page_size=700,
        n_lanes=2,
    )
    assert_same_table(published_df.toArrow(), query(CITY_POINTS_AND_CELLS, sample_dir))
    bundle_dir = f"{output}/incident_points/product=drugs"
    n_points = published_df.where("kind = 'map' AND topic = 'drugs'").count()
    assert (
        len(read_csv(bundle_dir)) - 1
        == read_manifest(bundle_dir)["n_rows"]
        == n_points
        > 0
    )


def test_rules_exceeding_pushdown_limit_are_applied_after_fetch(
    spark, input_of, output
):
    request_args = [
        (f"2025-{month}-0{i + 1}", f"Kind {i}") for month in (10, 11) for i in range(4)
    ]
    input_dir = input_of(
        service_requests=[
            request(*args) for args in [*request_args, ("2025-11-09", "Other")]
        ],
        incidents=[incident("2025-10-01"), incident("2025-11-09")],
        topic_rules=[
            *RULES,
            *(make_topic_rule(f"topic{i % 3}", f"Kind {i}") for i in range(6_000)),
        ],
    )
    published_df = publish_from_portal(
        spark, make_fake_services(input_dir), input_dir, output, n_lanes=1
    )
    assert_same_table(published_df.toArrow(), query(CITY_POINTS_AND_CELLS, input_dir))
    assert published_df.where("dataset = 'service_requests'").count() == 6


def test_failed_page_blocks_only_dependent_products(spark, input_of, output):
    def run_publish(n_rows, failing_table=None):
        input_dir = input_of(
            incidents=[incident("2025-11-09") for _ in range(n_rows)],
            permits=[make_permit("2025-11-09") for _ in range(n_rows)],
            topic_rules=RULES,
        )
        publish_from_portal(
            spark,
            make_fake_services(input_dir, failing_table),
            input_dir,
            output,
            page_size=2,
            n_lanes=1,
        )

    run_publish(1)
    with pytest.raises(IncompleteScanError, match="Not published: permit_points$"):
        run_publish(3, failing_table="permits")
    assert (
        read_manifest(f"{output}/permit_points/product=permits_issued")["n_rows"] == 1
    )
    assert (
        read_manifest(f"{output}/incident_points/product=violent_crime")["n_rows"] == 3
    )


def test_catalog_lists_published_products_with_captions(spark, input_of, output):
    input_dir = input_of(
        service_requests=[
            request("2024-02-03"),
            request("2025-10-01"),
            request("2025-11-09"),
        ],
        county_panel=[make_county_month("202509", per_sqft="N/A")],
        topic_rules=RULES,
        product_texts=[wording("chart", "graffiti", 'Tags, "by" month')],
    )
    publish_product_catalog(spark, input_dir, output)
    catalog_dir = f"{output}/publish_product_catalog"
    note = "Data updated on Nov. 10, 2025"
    assert ["|".join(line) for line in read_csv(catalog_dir)] == [
        "kind|dataset|topic|n_values|first_date|last_date|caption|note",
        f"chart|county_panel|median_price|1|2025-09-01|2025-09-01||{note}",
        f"chart|county_panel|price_per_sqft|0||||{note}",
        f'chart|service_requests|graffiti|2|2024-02-01|2025-10-01|Tags, "by" month|{note}',
        "map|service_requests|graffiti|1|2025-11-09|2025-11-09|"
        f"Showing 1 reports from Nov. 9, 2025.|{note}",
    ]
    manifest = read_manifest(catalog_dir)
    assert (manifest["n_rows"], manifest["by_kind"]) == (4, {"chart": 3, "map": 1})
    assert manifest["by_dataset"] == {"service_requests": 2, "county_panel": 2}
    assert read_manifest(f"{output}/service_request_trend")["source"].startswith(
        "City open data"
    )


def test_invalid_release_leaves_charts_and_change_markers_unchanged(
    spark, input_of, output, monkeypatch
):
    valid_release, malformed_release, outdated_release, latest_release = (
        date(2025, month, 4) for month in (7, 8, 9, 10)
    )
    panel = [
        make_metro_month("201912", 10, release=valid_release),
        make_metro_month("202001", 30, release=valid_release),
    ]
    panel += [
        make_metro_month("202013", release=malformed_release),
        make_metro_month("201912", release=outdated_release),
    ]
    input_dir = input_of(
        metro_panel=[*panel, make_metro_month("202002", 50, release=latest_release)]
    )
    job_dir = f"{output}/housing_feed_to_charts"
    checks = []

    def run_with_checks(*new_checks):
        for etag, release_date in new_checks:
            checks.append(check(f"2025-10-1{len(checks)}", etag, None, release_date))
            path = f"{output}/in/source_checks.parquet/{len(checks)}.parquet"
            write_table(path, "source_checks", checks[-1:])
        cells_df = housing_feed_to_charts(
            spark, input_dir, output, stream_dir=f"{output}/in"
        )
        return rows(cells_df, "date", "value", "value_rolling_12m", "release_date")

    assert run_with_checks(("a", valid_release)) == [
        (date(2020, 1, 1), 30, 20, valid_release)
    ]
    mtimes_before = get_file_mtimes(f"{job_dir}/products")
    assert run_with_checks(
        ("b", malformed_release), ("c", outdated_release), ("a", latest_release)
    ) == [(date(2020, 1, 1), 30, 20, valid_release)]
    assert get_file_mtimes(f"{job_dir}/products") == mtimes_before
    with stopping_before(monkeypatch, "edition=", nth=3):
        run_with_checks(("b", latest_release))
    assert run_with_checks() == [(date(2020, 2, 1), 50, 50, latest_release)]

    log = rows(check_log_table(spark, job_dir).read(), "checked_at", "action", "reason")
    assert [action for _, action, _ in log] == [
        "ingest",
        "fail",
        "fail",
        "skip",
        "ingest",
    ]
    assert "without a valid date" in log[1][2] and "has no rows" in log[2][2]
