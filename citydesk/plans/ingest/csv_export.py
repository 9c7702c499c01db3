"""Ingest a full table export delivered as a single large CSV file."""

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, raise_error, when

from citydesk.errors import InputError
from citydesk.functions.text import concat_text
from citydesk.operators.checks import require_columns
from citydesk.sinks.editions import publish_table
from citydesk.sources import schemas
from citydesk.sources.schemas import DOUBLE, TEXT, Schema
from citydesk.sources.split_csv import SPLIT_BYTES, read_csv_in_splits
from citydesk.storage import job_folder

# The export has flat longitude and latitude columns instead of the nested location.
PERMIT_EXPORT_SCHEMA: Schema = {
    **{
        name: data_type
        for name, data_type in schemas.PERMITS.items()
        if name != "location"
    },
    "longitude": DOUBLE,
    "latitude": DOUBLE,
}


def _strict_cast(name: str, data_type: str) -> Column:
    """Cast a column to `data_type`, failing on invalid values as exports are machine-generated."""
    raw_value = col(name)
    if data_type == TEXT:
        return raw_value
    cast_error = raise_error(
        concat_text(f"The export's {name} is not of type {data_type}: ", raw_value)
    )
    return when(
        raw_value != "", coalesce(raw_value.try_cast(data_type), cast_error)
    ).alias(name)


def land_csv_export(
    spark: SparkSession,
    path: str,
    schema: Schema,
    folder: str,
    piece_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Overwrite the table in `folder` with the export's `schema` columns, which are all required.

    A malformed record or value raises `InputError` and leaves the existing table unchanged.
    """
    raw_df = read_csv_in_splits(spark, path, piece_bytes)
    require_columns(raw_df, schema, path)
    typed_df = raw_df.select(
        *(_strict_cast(name, data_type) for name, data_type in schema.items())
    )
    try:
        return publish_table(typed_df, folder, reader=spark)
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise InputError(error.getMessageParameters()["errorMessage"]) from error


def land_permit_csv_export(
    spark: SparkSession,
    input_file: str,
    output_dir: str | None = None,
    piece_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Ingest a CSV export of building permits into a typed table, reading the file in splits.

    Descriptions contain quotes and line breaks. Each record is read intact and exactly once, even
    if a split boundary falls inside a description or a multibyte character.
    """
    folder = job_folder(spark, output_dir, "land_permit_csv_export")
    return land_csv_export(spark, input_file, PERMIT_EXPORT_SCHEMA, folder, piece_bytes)
