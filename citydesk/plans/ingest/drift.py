"""Detect schema drift in portal records (new fields or changed types) without losing any values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from citydesk.functions.labels import lookup
from citydesk.operators.frames import union_all
from citydesk.session import run_concurrently, clone_session
from citydesk.sinks.editions import publish_table
from citydesk.sources import json_fields, pages, schemas
from citydesk.sources.datasets import PERMITS, REQUESTS, Dataset
from citydesk.sources.tables import InputTables
from citydesk.storage import materialize_for_session, job_folder, scratch_table

DECLARED = "declared"
NEW = "new"
RETYPED = "retyped"

# Columns that locate a record in the raw pages.
_POSITION_COLUMNS = ("pull_id", "page_id", "position")


def _declared_types(dataset: Dataset) -> dict[str, str]:
    """Map each declared path to its JSON type. The portal sends all but points as strings."""
    types = {}
    for name, data_type in schemas.TABLES[dataset.name].items():
        if data_type == schemas.POINT:
            types |= {
                name: "object",
                f"{name}.type": "string",
                f"{name}.coordinates": "array",
            }
        elif name != "loaded_at":
            types[name] = "string"
    return types


def _land_all_fields(attempts: DataFrame, dataset: Dataset, folder: str) -> DataFrame:
    latest_pages = pages.filter_to_latest_pages(
        attempts, pages.validate_pages(attempts, keep_records=False)
    )
    records = json_fields.explode_records(
        latest_pages.select("pull_id", "page_id", "body")
    )
    shapes = scratch_table(json_fields.group_by_shape(records, ["pull_id"]))
    publish_table(
        records.select(
            *_POSITION_COLUMNS, *json_fields.infer_columns(shapes, _POSITION_COLUMNS)
        ),
        folder,
    )

    declared_type = lookup("path", _declared_types(dataset))
    actual_type = col("json_type")
    state = when(declared_type.isNull(), NEW).when(
        (actual_type == declared_type) | (actual_type == "null"), DECLARED
    )
    return json_fields.count_fields(shapes, ["pull_id"]).select(
        lit(dataset.name).alias("dataset"), "*", state.otherwise(RETYPED).alias("state")
    )


def portal_schema_drift(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land portal records with all observed fields and report schema drift.

    Each dataset gets a table with a column for every top-level key of any record. The result counts
    the records of each pull by path and JSON type. A path is `new` if it is not declared, and
    `retyped` if its type is neither the declared type nor null; those rows are saved as `changes`.
    """
    parser_session = clone_session(spark, json_fields.PARSER_SETTINGS)
    attempts = InputTables(parser_session, input_dir).read("portal_pages")
    folder = job_folder(spark, output_dir, "portal_schema_drift")

    def land_dataset(dataset: Dataset) -> DataFrame:
        dataset_attempts = attempts.where(col("dataset") == dataset.name)
        return _land_all_fields(dataset_attempts, dataset, f"{folder}/{dataset.name}")

    fields = materialize_for_session(
        spark,
        union_all(run_concurrently(parser_session, land_dataset, (REQUESTS, PERMITS))),
    )
    publish_table(fields.where(col("state") != DECLARED), f"{folder}/changes")
    return fields
