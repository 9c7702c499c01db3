"""CSV writers whose output is compatible with charting tools and spreadsheets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    to_csv,
    when,
)

from citydesk.functions.numbers import is_finite
from citydesk.operators.ordering import range_partition_and_sort
from citydesk.sources.files import CSV_DIALECT

# Preserve leading and trailing whitespace, which Spark trims by default.
_NO_TRIM_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Serialized lines are shuffled to the writer task in chunks of up to 2 ** _CHUNK_BITS lines.
_CHUNK_BITS = 10

# Java formats doubles of this magnitude or larger in scientific notation.
_SCIENTIFIC_NOTATION_THRESHOLD = 1e7


def _format_plain_decimal(col_name: str) -> Column:
    number = col(col_name)
    plain_decimal = call_function("format_number", number, lit("0.0#########"))
    is_large = (F.abs(number) >= _SCIENTIFIC_NOTATION_THRESHOLD) & is_finite(number)
    return when(is_large, plain_decimal).otherwise(number.cast("string"))


def _format_numeric_columns(rows: DataFrame) -> DataFrame:
    formatted_cols = {
        name: _format_plain_decimal(name)
        for name, dtype in rows.dtypes
        if dtype == "double"
    }
    return rows.withColumns(formatted_cols)


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode UTF-8 CSV writer with a header, ISO dates and untrimmed text."""
    writer = _format_numeric_columns(rows).write.format("csv").mode("overwrite")
    return writer.options(
        **CSV_DIALECT, **_NO_TRIM_OPTIONS, partitionOverwriteMode="static"
    )


def write_monthly_tables(
    rows: DataFrame,
    table: str,
    columns: Sequence[str],
    order: Sequence[Column | str],
    path: str,
) -> None:
    """Write one CSV per value of the `table` column, for small tables with one row per month."""
    sorted_rows = rows.repartition(table).sortWithinPartitions(table, *order)
    csv_writer(sorted_rows.select(table, *columns)).partitionBy(table).save(path)


def write_tables(
    rows: DataFrame,
    table: str,
    columns: Sequence[str],
    order: Sequence[Column | str],
    path: str,
) -> None:
    """Write one CSV of any size per value of the `table` column. `path` must not exist yet.

    Rows are range-partitioned, sorted and serialized in parallel. The task that writes each file
    only concatenates the serialized chunks under a single header.
    """
    csv_text = to_csv(struct(*columns), {**CSV_DIALECT, **_NO_TRIM_OPTIONS})
    line = struct(monotonically_increasing_id().alias("no"), csv_text.alias("text"))
    lines = _format_numeric_columns(
        range_partition_and_sort(rows, [table, *order])
    ).select(table, line.alias("line"))
    chunks = lines.groupBy(
        table, shiftright("line.no", _CHUNK_BITS).alias("chunk")
    ).agg(array_join(sort_array(collect_list("line"))["text"], "\n").alias("text"))
    header = to_csv(struct(*map(lit, columns)), CSV_DIALECT)
    headers = rows.select(table).distinct().select(table, lit(-1), header)
    sorted_chunks = (
        chunks.union(headers).repartition(table).sortWithinPartitions(table, "chunk")
    )
    sorted_chunks.drop("chunk").write.partitionBy(table).text(path)
