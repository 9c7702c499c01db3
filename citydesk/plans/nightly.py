"""The nightly refresh of all charts and maps."""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from citydesk.operators.frames import create_literal_table
from citydesk.plans.charts import trends
from citydesk.plans.housing.county import county_chart_matrices, county_comparison
from citydesk.plans.housing.metro import metro_metric_matrix, metro_metric_series
from citydesk.plans.maps import points
from citydesk.session import run_concurrently
from citydesk.settings import RUN_DATE
from citydesk.sources.tables import InputTables
from citydesk.storage import job_folder, new_scratch_folder

_log = logging.getLogger(__name__)

_SUMMARY_SCHEMA = {
    "job": "string",
    "succeeded": "boolean",
    "n_rows": "bigint",
    "error": "string",
}

# Each housing job, paired with the downstream chart job that reads its output.
HOUSING_JOBS = (
    (metro_metric_series, metro_metric_matrix),
    (county_comparison, county_chart_matrices),
)
CITY_JOBS = (
    points.incident_points,
    trends.incident_trend,
    points.service_request_points,
    trends.service_request_trend,
    points.permit_points,
    trends.permit_trend,
    points.business_points,
    trends.business_trend,
)


class Outcome(NamedTuple):
    job: str
    succeeded: bool
    n_rows: int | None = None
    error: str | None = None


def _run_in_turn(jobs: Sequence[partial]) -> list[Outcome]:
    """Run dependent jobs in order. On failure, record the error and skip the downstream jobs."""
    results: list[Outcome] = []
    for job in jobs:
        name = job.func.__name__
        if results and not results[-1].succeeded:
            results.append(Outcome(name, False, error=f"{results[-1].job} failed"))
            continue
        try:
            results.append(Outcome(name, True, job().count()))
        except Exception as error:
            _log.exception("Job %s failed", name)
            results.append(
                Outcome(name, False, error=f"{type(error).__name__}: {error}")
            )
    return results


def nightly_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run all twelve product jobs and report whether each one `succeeded`.

    Independent jobs run concurrently, and a failed job blocks only its downstream job. The summary
    is also written as JSON, including the error messages.
    """
    output_dir = output_dir or new_scratch_folder(spark)

    def bind_job(job: Callable, **options: object) -> partial:
        return partial(job, spark, input_dir, output_dir, **options)

    shared_tables = InputTables(spark, input_dir)
    chains = [
        [partial(job, spark, shared_tables, output_dir, run_date)] for job in CITY_JOBS
    ]
    for data_job, chart_job in HOUSING_JOBS:
        chains.append(
            [bind_job(data_job), bind_job(chart_job, run_date=run_date, rebuild=False)]
        )
    results = [
        result
        for chain in run_concurrently(spark, _run_in_turn, chains)
        for result in chain
    ]
    summary_df = create_literal_table(spark, results, _SUMMARY_SCHEMA)
    folder = job_folder(spark, output_dir, "nightly_refresh")
    summary_df.coalesce(1).write.mode("overwrite").json(
        f"{folder}/run_date={run_date.isoformat()}"
    )
    return summary_df.drop("error")
