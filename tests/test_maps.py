"""Tests for the published outputs and tooltips of the map jobs."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from citydesk.errors import InputError
from citydesk.plans.maps import points, tooltips
from citydesk.sinks.bundles import read_bundles, read_manifests
from citydesk.sources.tables import InputTables
from tests.support import (
    RULES,
    make_business,
    get_file_mtimes,
    incident,
    make_permit,
    read_csv,
    read_manifest,
    request,
    rows,
    make_topic_rule,
    settings,
    stopping_before,
    wording,
)


def column(csv_rows, name):
    return [row[csv_rows[0].index(name)] for row in csv_rows[1:]]


def test_points_are_written_newest_first_with_text_preserved(spark, input_of, output):
    texts = [' say "hi", \\', "line\nbreak", "carriage\rreturn\r\n", "", "茶 é "]
    permits = [
        make_permit(f"2025-11-0{day} 10:00", description=text)
        for day, text in zip("53142", texts)
    ]
    points.permit_points(spark, input_of(permits=permits), output)

    bundle_dir = f"{output}/permit_points/product=permits_issued"
    assert column(read_csv(bundle_dir), "description") == [
        texts[i] for i in (0, 3, 1, 4, 2)
    ]
    manifest = read_manifest(bundle_dir)
    assert manifest["caption"] == "Showing 5 permits from Oct. 29 - Nov. 5, 2025."
    assert (manifest["n_rows"], manifest["anchor_date"]) == (5, "2025-11-05")
    assert manifest["note"] == "Data updated on Nov. 10, 2025"
    assert manifest["columns"] == read_csv(bundle_dir)[0]


def test_range_partitioned_map_is_written_as_single_sorted_file(
    spark, input_of, output
):
    start = datetime(2025, 11, 9)
    requests = [request(start + timedelta(seconds=i), id=i) for i in range(12_345)]
    input_dir = input_of(
        service_requests=[*requests, request(start, "Tree Maintenance")],
        topic_rules=RULES,
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        points.service_request_points(spark, input_dir, output)

    bundle_dir = f"{output}/service_request_points/product=graffiti"
    ids = list(map(int, column(read_csv(bundle_dir), "service_request_id")))
    assert ids == list(reversed(range(12_345)))
    assert (
        read_manifest(bundle_dir)["caption"]
        == "Showing 12,345 reports from Nov. 9, 2025."
    )
    assert len(read_csv(f"{output}/service_request_points/product=trees")) == 2


def test_map_without_points_keeps_previous_output(spark, input_of, output):
    initial_incidents = [incident("2025-10-01"), incident("2025-10-01", "Drug Offense")]
    points.incident_points(
        spark, input_of(incidents=initial_incidents, topic_rules=RULES), output
    )
    mtimes_before = get_file_mtimes(f"{output}/incident_points/product=drugs")

    all_incidents = [
        *initial_incidents,
        incident("2025-11-09"),
        incident("2025-11-09", "Drug Offense", latitude=None),
    ]
    points_df = points.incident_points(
        spark, input_of(incidents=all_incidents, topic_rules=RULES), output
    )
    assert rows(points_df, "topic") == [("violent_crime",)]
    assert get_file_mtimes(f"{output}/incident_points/product=drugs") == mtimes_before
    manifests = read_manifests(spark, f"{output}/incident_points")
    assert (
        manifests["violent_crime"]["caption"]
        == "Showing 1 incidents from Nov. 2-9, 2025."
    )


def test_inactive_topic_uses_its_latest_record_for_anchor_date(spark, input_of):
    permits = [
        make_permit("2025-11-09", "2020-01-01"),
        make_permit("2021-01-01", "2022-06-30"),
    ]
    points_df = points.permit_points(spark, input_of(permits=permits))
    assert rows(points_df, "topic", "anchor_date", "record_id") == [
        ("permits_completed", date(2022, 6, 30), permits[1]["record_id"]),
        ("permits_issued", date(2025, 11, 9), permits[0]["record_id"]),
    ]


@pytest.mark.parametrize(
    ("step", "n_points"),
    [("data.csv", 1), ("_manifest", 1), ("edition=", 1), ("_superseded", 2)],
)
def test_bundle_stays_consistent_after_crash_and_empty_run(
    spark, input_of, output, monkeypatch, step, n_points
):
    def run_job(*requests):
        input_dir = input_of(service_requests=list(requests), topic_rules=RULES)
        points.service_request_points(spark, input_dir, output)

    def get_verified_row_counts():
        job_dir = f"{output}/service_request_points"
        counts_df = (
            read_bundles(spark, job_dir, {"status": "string"})
            .groupBy("product")
            .count()
        )
        manifest_counts = [
            (name, manifest["n_rows"])
            for name, manifest in read_manifests(spark, job_dir).items()
        ]
        assert rows(counts_df) == manifest_counts
        return manifest_counts

    run_job(request("2025-11-06"))
    with stopping_before(monkeypatch, f"/{step}"):
        run_job(*[request("2025-11-07")] * 2)
    run_job(request("2025-11-08", lat=None))
    assert get_verified_row_counts() == [("graffiti", n_points)]
    run_job(*[request("2025-11-09")] * 3)
    assert len(read_csv(f"{output}/service_request_points/product=graffiti")) == 1 + 3


def test_business_caption_includes_relocations_and_excludes_future_dates(
    spark, input_of, output
):
    businesses = [
        make_business("2025-11-10 18:00"),
        make_business("2025-11-03", founded="2001-01-01"),
        make_business("2025-11-02 23:59"),
        make_business("2099-01-01"),
    ]
    points.business_points(spark, input_of(businesses=businesses), output)
    bundle_dir = f"{output}/business_points/product=business_activity"
    assert column(read_csv(bundle_dir), "activity_type") == [
        "New Business",
        "Business Relocation",
    ]
    assert (
        read_manifest(bundle_dir)["caption"]
        == "Showing 2 new businesses from Nov. 3-10, 2025."
    )


def test_topic_caption_overrides_default(spark, input_of):
    requests = [request("2025-09-05"), request("2025-09-05", "Tree Maintenance")]
    tables = InputTables(spark, input_of(service_requests=requests, topic_rules=RULES))
    maps = replace(
        points.REQUEST_MAPS, topic_captions={"trees": "On {date}, trees: {count}"}
    )
    assert rows(maps.summaries(tables, date(2025, 9, 6)), "topic", "caption") == [
        ("graffiti", "Showing 1 reports from Sept. 5, 2025."),
        ("trees", "On Sept. 5, 2025, trees: 1"),
    ]


def test_missing_column_fails_only_if_required(spark, input_of):
    tables = {"service_requests": [request("2025-11-09")], "topic_rules": RULES}
    points_df = points.service_request_points(
        spark, input_of(**tables, without=["source"])
    )
    assert rows(points_df, "source", "district") == [("Not Available", "N/A")]
    with pytest.raises(InputError, match="lacks required columns: lat"):
        points.service_request_points(spark, input_of(**tables, without=["lat"]))


def test_midnight_cutoff_excludes_rest_of_anchor_day(spark, input_of):
    input_dir = input_of(
        permits=[make_permit("2025-11-09 00:00"), make_permit("2025-11-09 09:00")]
    )
    points_df = replace(points.PERMIT_MAPS, midnight_cut=True).run(
        spark, input_dir, None, date(2025, 11, 10)
    )
    assert rows(points_df, "issued_datetime") == [("November 09, 2025 12:00 AM",)]


def test_each_product_has_its_own_tooltip(spark, input_of, sample_dir):
    timestamp = "2025-11-09 15:00"
    input_dir = input_of(
        service_requests=[
            request(
                timestamp,
                service_details="on_<wall>",
                address="1 A ST",
                status_description="Closed",
            ),
            request(timestamp, "Pay Phone"),
        ],
        incidents=[incident(timestamp, intersection="A ST \\ B & C")],
        permits=[
            make_permit(
                timestamp,
                timestamp,
                estimated_cost="1234.5",
                status="issued",
                street_name="OAK",
            )
        ],
        businesses=[make_business(timestamp, dba_name="AL'S")],
        topic_rules=[*RULES, make_topic_rule("phones", "Pay Phone")],
        product_texts=pq.read_table(f"{sample_dir}/product_texts.parquet").to_pylist(),
    )
    html = dict(
        rows(tooltips.all_product_tooltips(spark, input_dir), "topic", "tooltip")
    )

    assert html["graffiti"] == (
        "<b>On &lt;wall&gt;</b><br><b>Location:</b><br>1 A St<br><b>Neighborhood:</b><br>N/A"
        '<br><b>Status:</b> <span style="color:#4a4">Closed</span>'
        "<br><b>Reported:</b> Nov. 9, 2025, 3 p.m."
    )
    assert html["phones"] == ""
    assert "<b>Violent Crime: Robbery</b>" in html["violent_crime"]
    assert "A St \\ B &amp; C" in html["violent_crime"]
    assert (
        "<b>Building Permit Issued</b><br><b>Address:</b> Oak" in html["permits_issued"]
    )
    assert (
        "ISSUED<br><b>Completed:</b> November 09, 2025 03:00 PM"
        in html["permits_completed"]
    )
    assert "<b>Cost:</b> $1,234<br>" in html["permits_completed"]
    assert "<b>New Business</b><br><b>Business:</b> Al'S" in html["business_activity"]


def test_published_map_has_custom_caption_and_escaped_tooltips(spark, input_of, output):
    template = '<i title="{status}">{status:upper}</i> {hours_ago} {address} {none} 5% {status:odd}'
    input_dir = input_of(
        service_requests=[request("2025-11-09 22:00", status_description='"a" <b>')],
        topic_rules=RULES,
        product_texts=[
            wording("map", "graffiti", "{count} on {date}; {count}!", template)
        ],
    )
    points.service_request_points(spark, input_dir, output)
    bundle_dir = f"{output}/service_request_points/product=graffiti"
    assert read_manifest(bundle_dir)["caption"] == "1 on Nov. 9, 2025; 1!"
    [html] = column(read_csv(bundle_dir), "tooltip")
    assert '<i title="&quot;a&quot; &lt;b&gt;">"A" &lt;B&gt;</i> 2.0  {none}' in html
    assert html.endswith("{none} 5% {status:odd}")
    [[report_html]] = rows(tooltips.all_product_tooltips(spark, input_dir), "tooltip")
    assert report_html == html.replace("&quot;", '"')


def test_every_point_has_a_tooltip(spark, odd_dir):
    tooltips_df = tooltips.all_product_tooltips(spark, odd_dir).where(
        "tooltip IS NOT NULL"
    )
    assert dict(rows(tooltips_df.groupBy("dataset").count())) == {
        "service_requests": points.service_request_points(spark, odd_dir).count(),
        "incidents": points.incident_points(spark, odd_dir).count(),
        "permits": points.permit_points(spark, odd_dir).count(),
        "businesses": points.business_points(spark, odd_dir).count(),
    }
