"""Land the raw pages of the open-data portal as typed tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, isnotnull, map_contains_key, when

from citydesk.functions.text import NOT_AVAILABLE, fill_null
from citydesk.operators.joins import join_summary, exclude_ids
from citydesk.operators.versions import latest_per_key
from citydesk.sources import pages, schemas
from citydesk.sources.datasets import PERMITS, REQUESTS, Dataset
from citydesk.sources.tables import InputTables
from citydesk.storage import job_folder, materialize, save_table

REQUEST_RECORD_SCHEMA = {
    name: data_type
    for name, data_type in schemas.SERVICE_REQUESTS.items()
    if name != "loaded_at"
}
PERMIT_RECORD_SCHEMA = schemas.subset_schema(
    schemas.PERMITS,
    (
        "record_id",
        "permit_number",
        "permit_type_definition",
        "description",
        "status",
        "issued_date",
        "completed_date",
        "estimated_cost",
    ),
)

# Request columns that a response may omit, with the default shown for an individual missing value.
SPARSE_REQUEST_DEFAULTS = {
    "neighborhoods_sffind_boundaries": "N/A",
    "supervisor_district": "N/A",
    "service_name": "N/A",
    "service_subtype": "",
    "service_details": "",
    "source": "N/A",
    "agency_responsible": "N/A",
}

# Columns that locate a record in the raw pages.
_POSITION_COLUMNS = ("page_id", "position")


def _read_fetch_attempts(
    spark: SparkSession, input_dir: str, dataset: Dataset
) -> DataFrame:
    attempts = InputTables(spark, input_dir).read("portal_pages")
    return attempts.where(col("dataset") == dataset.name)


def _land_records(
    attempts: DataFrame, fields: Sequence[Column], folder: str
) -> DataFrame:
    validated_pages = pages.validate_pages(attempts)
    save_table(
        pages.unreadable_pages(validated_pages).hint("rebalance"),
        f"{folder}/quarantine",
    )
    records = pages.explode_latest_records(validated_pages).select(
        *_POSITION_COLUMNS, *fields
    )
    return save_table(records, f"{folder}/records")


def land_request_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land pages of service requests as a typed table and quarantine unreadable pages."""
    folder = job_folder(spark, output_dir, "land_request_pages")
    return _land_records(
        _read_fetch_attempts(spark, input_dir, REQUESTS),
        pages.record_fields(REQUEST_RECORD_SCHEMA),
        folder,
    )


def land_permit_responses(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land pages of building permits with their coordinates and quarantine unreadable pages."""
    fields = [
        *pages.record_fields(PERMIT_RECORD_SCHEMA),
        *pages.record_point("location").columns(),
    ]
    folder = job_folder(spark, output_dir, "land_permit_responses")
    return _land_records(
        _read_fetch_attempts(spark, input_dir, PERMITS), fields, folder
    )


def pull_completeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag pulls that are missing a page or ended early, and so must not be published."""
    attempts = InputTables(spark, input_dir).read("portal_pages")
    return pages.pull_report(pages.validate_pages(attempts, keep_records=False))


def fill_absent_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fill missing values in sparse request records for display.

    The portal omits null values. A key missing from every record of a pull is filled with
    `Not Available`; a value missing from only some records gets its column's default.
    """
    attempts = _read_fetch_attempts(spark, input_dir, REQUESTS)
    column_names = list(SPARSE_REQUEST_DEFAULTS)
    records = materialize(
        pages.explode_latest_records(pages.validate_pages(attempts)).select(
            *_POSITION_COLUMNS,
            "pull_id",
            *(pages.record_text(name).alias(name) for name in column_names),
            *(
                map_contains_key("record", name).alias(f"has_{name}")
                for name in column_names
            ),
        )
    )
    column_presence = records.groupBy("pull_id").agg(
        *(bool_or(f"has_{name}").alias(f"pull_has_{name}") for name in column_names)
    )
    filled_columns = (
        when(col(f"pull_has_{name}"), fill_null(name, default))
        .otherwise(NOT_AVAILABLE)
        .alias(name)
        for name, default in SPARSE_REQUEST_DEFAULTS.items()
    )
    return join_summary(records, column_presence, ["pull_id"]).select(
        *_POSITION_COLUMNS, "pull_id", *filled_columns
    )


def requests_from_complete_pulls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse raw pages into deduplicated, publishable requests, using only complete pulls.

    A request that appears on several pages is taken from the most recently fetched one. Records
    without a valid id cannot be deduplicated and are dropped.
    """
    attempts = _read_fetch_attempts(spark, input_dir, REQUESTS)
    validated_pages = pages.validate_pages(attempts)
    incomplete_pulls = pages.pull_report(validated_pages).where(~col("complete"))
    records = pages.explode_latest_records(
        exclude_ids(validated_pages, incomplete_pulls, "pull_id")
    ).select(
        *pages.record_fields(REQUEST_RECORD_SCHEMA),
        col("fetched_at").alias("loaded_at"),
        *_POSITION_COLUMNS,
    )
    records_with_id = records.where(isnotnull(REQUESTS.record_id))
    return latest_per_key(
        records_with_id, [REQUESTS.record_id], "loaded_at", *_POSITION_COLUMNS
    ).drop(*_POSITION_COLUMNS)
