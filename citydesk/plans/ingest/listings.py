"""Validate and load downloaded housing files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, struct

from citydesk.operators.versions import latest_per_key
from citydesk.sinks.quarantine import save_with_quarantine
from citydesk.sources.listing_csv import inspect_files, parse_lines
from citydesk.sources.schemas import METRO_MEASURES
from citydesk.sources.tables import InputTables
from citydesk.storage import job_folder


def check_required_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each downloaded housing file has the required columns and any data rows."""
    files = InputTables(spark, input_dir).read("listing_files")
    return inspect_files(files).select(
        "file_id", "missing_required", "missing_measures", "n_lines", "verdict"
    )


def scan_listing_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load housing files with differing headers into one table; quarantine invalid files and lines.

    Both outputs are written in a single pass, to the `shelf=loaded` and `shelf=quarantined`
    partitions.
    """
    lines = parse_lines(InputTables(spark, input_dir).read("listing_files"))
    folder = job_folder(spark, output_dir, "scan_listing_csv")
    loaded, _ = save_with_quarantine(lines.drop("received_at"), folder, "loaded")
    return loaded.drop("line")


def consolidate_listing_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate overlapping housing files into one row per metro and month.

    All values for a key come from its last line in the most recently received file. `n_lines`
    counts all lines for the key, and `restated` flags whether their measures differ.
    """
    files = InputTables(spark, input_dir).read("listing_files")
    measures = struct(*METRO_MEASURES)
    key_columns = ["cbsa_code", "date"]
    order_columns = ["received_at", "file_id", "line_no"]
    latest_rows = latest_per_key(
        parse_lines(files).select(
            *key_columns, *METRO_MEASURES, *order_columns, "reason"
        ),
        key_columns,
        *order_columns,
        n_lines=count("*"),
        restated=F.min(measures) < F.max(measures),
    )
    # Rejected lines lack a key, so they are grouped separately from valid ones. Filtering them out
    # any earlier would make Spark parse every line a second time.
    return latest_rows.where(isnull("reason")).drop("received_at", "line_no", "reason")
