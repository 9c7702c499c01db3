"""Command-line interface: `python -m citydesk JOB --input DIR --output DIR`."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from citydesk.errors import IncompleteScanError, InputError, StateError
from citydesk.plans import catalog, custom, nightly
from citydesk.plans.charts import forecast, trends
from citydesk.plans.charts import reports as chart_reports
from citydesk.plans.housing import county, metro, national, releases
from citydesk.plans.ingest import (
    csv_export,
    drift,
    listings,
    loads,
    pages,
    portal,
    remote,
)
from citydesk.plans.maps import checked, dated, points, tooltips
from citydesk.plans.maps import reports as map_reports
from citydesk.plans.quality import profiles, vocabulary
from citydesk.plans.records import (
    addresses,
    backlog,
    businesses,
    exports,
    permits,
    resolution,
    selections,
    summaries,
)
from citydesk.plans.spatial import neighbours, overviews
from citydesk.session import build_session
from citydesk.sources.datasets import CITY_DATASETS, PERMITS
from citydesk.sources.page_client import HttpTransport
from citydesk.storage import job_folder, save_table
from citydesk.streaming import counts, housing, housing_charts, incidents, statuses

_log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

# Jobs that read from a remote API. The portal job's input directory holds only rules and texts.
PORTAL_JOB = "portal_to_products"
LIVE_TABLE_JOB = "land_live_portal_table"

# Jobs registered explicitly because their input is not just a directory of tables.
_EXTRA_JOBS = {
    PORTAL_JOB: portal.publish_from_portal,
    LIVE_TABLE_JOB: remote.land_live_permits,
    "land_permit_csv_export": csv_export.land_permit_csv_export,
}

_JOB_MODULES = (
    nightly,
    catalog,
    custom,
    trends,
    chart_reports,
    forecast,
    points,
    tooltips,
    checked,
    dated,
    map_reports,
    metro,
    county,
    national,
    releases,
    pages,
    drift,
    listings,
    loads,
    profiles,
    vocabulary,
    exports,
    summaries,
    permits,
    businesses,
    addresses,
    backlog,
    resolution,
    selections,
    neighbours,
    overviews,
    counts,
    incidents,
    statuses,
    housing,
    housing_charts,
)


def discover_jobs() -> dict[str, Job]:
    """Return jobs by name: public functions whose first parameters are `spark` and `input_dir`."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


def _json_file(path: str) -> object:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a job's keyword argument.

    Dates and timestamps default to the current date or time, overriding the job's own default.
    """
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, int | str):
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )
    elif isinstance(default, datetime):
        now = datetime.now()
        parser.add_argument(
            flag, type=datetime.fromisoformat, default=now, help="default: now"
        )
    elif isinstance(default, date):
        today = date.today()
        parser.add_argument(
            flag, type=date.fromisoformat, default=today, help="default: today"
        )
    elif isinstance(default, tuple) and isinstance(default[0], dict):
        parser.add_argument(
            flag, type=_json_file, default=default, help="a JSON file with a list"
        )
    elif isinstance(default, tuple) and isinstance(default[0], datetime):
        parser.add_argument(
            flag, type=datetime.fromisoformat, nargs="+", default=[datetime.now()]
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, type=date.fromisoformat, nargs="+", default=[date.today()]
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="citydesk", description="Run one job.")
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (discover_jobs() | _EXTRA_JOBS).items():
        docstring = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        if name != LIVE_TABLE_JOB:
            command.add_argument(
                "--input", required=True, help="folder of tables, or the export"
            )
        command.add_argument(
            "--output", required=True, help="folder that gets a subfolder per job"
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(command, parameter)
    for name in (PORTAL_JOB, LIVE_TABLE_JOB):
        commands.choices[name].add_argument(
            "--service",
            required=True,
            help="the datasets' URL, with {table} for each one's name",
        )
    return parser


def run_job(
    spark: SparkSession,
    name: str,
    input_dir: str | None,
    output_dir: str,
    **options: object
) -> DataFrame:
    """Run a job, saving its result as a Parquet table unless the job writes its own output."""
    if name in (PORTAL_JOB, LIVE_TABLE_JOB):
        url = options.pop("service")
        transports = {
            ds.name: HttpTransport(url.format(table=ds.name)) for ds in CITY_DATASETS
        }
        if name == LIVE_TABLE_JOB:
            return remote.land_live_permits(
                spark, transports[PERMITS.name], output_dir, **options
            )
        return portal.publish_from_portal(
            spark, transports, input_dir, output_dir, **options
        )
    job = (discover_jobs() | _EXTRA_JOBS)[name]
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, input_dir, output_dir, **options)
    return save_table(
        job(spark, input_dir, **options), job_folder(spark, output_dir, name)
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code: 1 if any job or product failed, otherwise 0."""
    options = vars(build_parser().parse_args(argv))
    name, input_dir, output_dir = (
        options.pop(key, None) for key in ("job", "input", "output")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result_df = run_job(build_session(), name, input_dir, output_dir, **options)
    except (InputError, IncompleteScanError, StateError) as error:
        _log.error("%s failed: %s", name, error)
        return 1
    _log.info("%s finished; see %s", name, output_dir)
    if name == custom.publish_custom_products.__name__:
        return (
            0
            if custom.read_rejections(result_df.sparkSession, output_dir).isEmpty()
            else 1
        )
    if name != nightly.nightly_refresh.__name__:
        return 0
    result_df.show(truncate=False)
    return 0 if result_df.where("NOT succeeded").isEmpty() else 1
