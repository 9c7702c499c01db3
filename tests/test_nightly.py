"""Tests for the nightly refresh and the CLI."""

import json
from datetime import date
from pathlib import Path

import pytest

from citydesk import cli
from citydesk.plans.nightly import nightly_refresh
from tests.support import (
    RULES,
    make_county_month,
    make_metro_month,
    make_permit,
    read_manifest,
    request,
    rows,
)


def read_products(output):
    """Return sorted (product or table path, text) pairs for all non-superseded CSVs and manifests."""
    files = [*Path(output).rglob("*.csv"), *Path(output).rglob("_manifest.json")]
    return sorted(
        (str(path.parent).partition("/edition=")[0], path.read_text(encoding="utf-8"))
        for path in files
        if "_superseded" not in path.parts
    )


def test_failed_job_blocks_only_its_downstream_job(spark, input_of, output):
    input_dir = input_of(
        metro_panel=[make_metro_month("not a month")],
        county_panel=[make_county_month("202001")],
        permits=[make_permit("2025-11-01")],
        without=["city"],
    )
    exit_code = cli.main(["nightly_refresh", "--input", input_dir, "--output", output])

    [summary_path] = Path(output, "nightly_refresh").glob("run_date=*/*.json")
    outcomes = [json.loads(line) for line in summary_path.read_text().splitlines()]
    errors = {
        outcome["job"]: outcome["error"]
        for outcome in outcomes
        if not outcome["succeeded"]
    }
    assert (exit_code, len(outcomes)) == (1, 12)
    assert errors == {
        "business_points": "InputError: businesses lacks required columns: city",
        "business_trend": "InputError: businesses lacks required columns: city",
        "metro_metric_series": "InputError: Metro 41860 has 1 rows without a valid date",
        "metro_metric_matrix": "metro_metric_series failed",
    }
    assert (
        read_manifest(f"{output}/county_chart_matrices/product=median_price")["n_rows"]
        == 1
    )


def test_nightly_refresh_is_idempotent(spark, sample_dir, output):
    nightly_refresh(spark, sample_dir, output, date(2025, 11, 11))
    first_run_products = read_products(output)
    arguments = ["--input", sample_dir, "--output", output, "--run-date", "2025-11-11"]
    assert cli.main(["nightly_refresh", *arguments]) == 0
    assert read_products(output) == first_run_products


def test_report_accepts_cli_options_and_writes_parquet(spark, input_of, output):
    input_dir = input_of(
        service_requests=[request("2030-01-01 12:00")], topic_rules=RULES
    )
    arguments = [
        "--input",
        input_dir,
        "--output",
        output,
        "--clock",
        "2030-01-03T00:00",
    ]
    assert cli.main(["clock_window_counts", *arguments]) == 0
    assert rows(spark.read.parquet(f"{output}/clock_window_counts")) == [
        ("Graffiti", 0, 1, 1, 1)
    ]


def test_invalid_input_returns_nonzero_exit_code(spark, empty_dir, output):
    arguments = ["--input", empty_dir, "--output", output, "--no-rebuild"]
    assert cli.main(["metro_metric_matrix", *arguments]) == 1


@pytest.mark.parametrize("job", cli.discover_jobs())
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert "--input" in capsys.readouterr().out
