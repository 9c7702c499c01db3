"""Tests for publishing maps with quality checks, date partitions and custom definitions."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from citydesk import cli
from citydesk.errors import StateError
from citydesk.plans.custom import publish_custom_products, read_rejections
from citydesk.plans.maps.checked import publish_checked_maps
from citydesk.plans.maps.dated import publish_maps_by_date, store_events_by_date
from citydesk.sinks.measured import stage_with_metrics
from tests.support import (
    RULES,
    at,
    capture_executed_plans,
    get_file_mtimes,
    incident,
    make_permit,
    read_csv,
    read_manifest,
    request,
    rows,
    stopping_before,
)

NIGHTS = [at(f"2025-11-{day:02d} 03:00") for day in (8, 9, 10)]
METRIC_COLUMNS = (
    "topic",
    "n_points",
    "n_null_addresses",
    "n_duplicates",
    "verdict",
    "live_points",
)


def test_stages_data_and_collects_metrics_in_one_job(spark):
    numbers_df = spark.range(10).withColumn("kind", expr("if(id < 7, 'a', 'b')"))
    result = []

    def build_metrics(in_group):
        return {"n": count_if(in_group), "top": F.max(when(in_group, col("id")))}

    plans = capture_executed_plans(
        spark,
        lambda: result.extend(
            stage_with_metrics(numbers_df, "kind", "abc", build_metrics)
        ),
    )
    assert plans.count("== Physical Plan ==") == 1 and "Exchange" not in plans
    assert result[1] == {"a": (7, 6), "b": (3, 9), "c": (0, None)}
    assert rows(result[0]) == rows(numbers_df)


@pytest.fixture
def three_nights(input_of):
    first_load = {"loaded": "2025-11-08 03:00"}
    return input_of(
        service_requests=[
            *[request("2025-11-07 09:00:01", id=1, **first_load)] * 2,
            request("2025-11-07 09:00:02", id=1, loaded="2025-11-08 01:00"),
            request("2025-11-08 09:00", address="1 A ST", loaded="2025-11-08 03:00:01"),
            request("2025-11-09 09:00", lat=None),
            *(
                request("2025-11-07 03:00", "Tree Maintenance", **first_load)
                for _ in range(2)
            ),
        ],
        topic_rules=RULES,
    )


def test_map_failing_checks_keeps_last_published_version(
    spark, three_nights, output, monkeypatch
):
    def run_publish(*run_times):
        return rows(
            publish_checked_maps(spark, three_nights, output, run_times, 2),
            *METRIC_COLUMNS,
        )

    graffiti_dir = f"{output}/publish_checked_maps/maps/product=graffiti"
    with stopping_before(monkeypatch, "/log/"):
        run_publish(NIGHTS[0])
    first_metrics = run_publish(NIGHTS[0])
    assert first_metrics == [
        ("graffiti", 3, 3, 2, "ok", 3),
        ("trees", 2, 2, 0, "ok", 2),
    ]
    assert (
        read_manifest(graffiti_dir)["caption"] == "Showing 3 reports from Nov. 7, 2025."
    )
    mtimes_before = get_file_mtimes(graffiti_dir)
    assert run_publish(NIGHTS[1]) == [
        ("graffiti", 1, 0, 0, "thin", 3),
        ("trees", 2, 2, 0, "ok", 2),
    ]
    assert run_publish(NIGHTS[2]) == [
        ("graffiti", 0, 0, 0, "empty", 3),
        ("trees", 2, 2, 0, "stale", 2),
    ]
    assert (
        run_publish(NIGHTS[0]) == first_metrics
        and get_file_mtimes(graffiti_dir) == mtimes_before
    )
    with pytest.raises(StateError):
        run_publish(at("2025-11-08 12:00"))


def test_warn_only_rerun_publishes_and_is_logged_once(spark, three_nights, output):
    arguments = ["publish_checked_maps", "--input", three_nights, "--output", output]
    for hold_flag in ("--hold", "--no-hold"):
        assert cli.main([*arguments, "--clocks", "2025-11-10T03:00", hold_flag]) == 0
    assert rows(
        spark.read.parquet(f"{output}/publish_checked_maps/log"), *METRIC_COLUMNS
    ) == [
        ("graffiti", 0, 0, 0, "empty", None),
        ("trees", 2, 2, 0, "thin", 2),
    ]


@pytest.mark.parametrize("rules", ["compiled", "indexed"])
def test_prunes_partitions_outside_date_windows(
    spark, input_of, output, monkeypatch, rules
):
    if rules == "indexed":
        monkeypatch.setattr("citydesk.sources.tables.MAX_COMPILED_RULES", 0)
    days = ["2019-05-01", "2025-11-01", "2025-11-02", "2025-11-05"]
    history = [
        *map(incident, days),
        incident("2021-03-04", "Drug Offense"),
        incident(None),
    ]
    store_events_by_date(spark, input_of(incidents=history), output, by_day=True)
    table_dir = Path(output, "store_events_by_date/incidents_by_day/rows")
    # Corrupt files outside the next run's date windows so that reading any of them would fail.
    pruned_files = [
        path
        for path in table_dir.glob("*/*.parquet")
        if path.parent.name[7:] in days[:2]
    ]
    for path in pruned_files:
        path.write_bytes(b"ruined")

    input_dir = input_of(
        incidents=[*history, incident("2025-11-09")], topic_rules=RULES
    )
    stored_df = store_events_by_date(
        spark, input_dir, output, recent_days=5, by_day=True
    )
    points_df = publish_maps_by_date(
        spark, input_dir, output, by_day=True, rebuild=False
    )
    assert len(pruned_files) == 2 and rows(stored_df, "n_rows") == [(1,)] * 7
    assert rows(points_df, "topic", "anchor_date") == [
        ("drugs", date(2021, 3, 4)),
        *[("violent_crime", date(2025, 11, 9))] * 3,
    ]
    assert read_manifest(f"{output}/incident_points/product=drugs")["n_rows"] == 1


def product(name, condition, date_column="completed_date", table="permits"):
    return {
        "name": name,
        "table": table,
        "date_column": date_column,
        "condition": condition,
    }


def test_invalid_definitions_do_not_block_valid_products(
    spark, input_of, output, tmp_path
):
    completed_dates = [
        "2024-02-03",
        "2025-02-04",
        "2025-11-03",
        "2025-11-10 23:00",
        "2099-01-01",
    ]
    input_dir = input_of(
        permits=[make_permit(None, day, status="complete") for day in completed_dates]
    )
    invalid_definitions = [
        product("misspelt", "statos = 1"),
        product("unparsable", "status = = 1"),
        product("failing on a row", "CAST(status AS INT) > 0"),
        product("not a date", "true", "status"),
        product("no such table", "true", table="trees"),
        *[product("twice", "true", "incident_date", "incidents")] * 2,
        {"name": "incomplete"},
    ]
    definitions_path = tmp_path / "products.json"
    definitions_path.write_text(
        json.dumps([product("done/100%", "status LIKE 'comp%'"), *invalid_definitions])
    )
    arguments = [
        "--input",
        input_dir,
        "--output",
        output,
        "--definitions",
        str(definitions_path),
    ]
    assert (
        cli.main(["publish_custom_products", *arguments, "--run-date", "2025-11-10"])
        == 1
    )
    assert rows(read_rejections(spark, output), "product") == sorted(
        (definition["name"],) for definition in invalid_definitions
    )

    maps_dir, charts_dir = (
        f"{output}/publish_custom_products/{kind}" for kind in ("maps", "charts")
    )
    assert read_csv(charts_dir)[:3] == [
        ["month", "2024", "2025"],
        ["Jan", "", ""],
        ["Feb", "1", "1"],
    ]
    assert read_manifest(charts_dir)["note"] == "Data updated on Nov. 10, 2025"
    assert (
        read_manifest(maps_dir)["caption"] == "Showing 2 records from Nov. 3-10, 2025."
    )
    assert [line[-1] for line in read_csv(maps_dir)[1:]] == [
        f"Category: Unknown<br>Neighborhood: N/A<br>Dated: Nov. {day}, 2025"
        for day in (10, 3)
    ]

    mtimes_before = get_file_mtimes(maps_dir) | get_file_mtimes(charts_dir)
    publish_custom_products(
        spark, input_dir, output, definitions=[product("done/100%", "false")]
    )
    assert (
        get_file_mtimes(maps_dir) | get_file_mtimes(charts_dir) == mtimes_before
        and read_rejections(spark, output).isEmpty()
    )
