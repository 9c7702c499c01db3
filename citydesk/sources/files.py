"""Read Parquet, CSV and JSON files by column name, using a declared schema.

Each reader returns only the declared columns that exist in the files. Spark would fill the others
with nulls, and a product built on a silently empty column is worse than a failed job.
"""

import threading
from collections.abc import Collection, Sequence
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, count, from_json, regexp_replace

from citydesk.errors import InputError
from citydesk.functions.numbers import parse_measure
from citydesk.operators.checks import require_columns
from citydesk.sources.footers import UNREADABLE, find_files_missing_columns
from citydesk.sources.schemas import DOUBLE, TEXT, BIGINT, Schema, to_ddl
from citydesk.sources.split_csv import read_csv_in_splits
from citydesk.storage import Folder, materialize_for_session

# Standard CSV: quotes inside a field are doubled, and a backslash is a literal character.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def _intersect_schema(schema: Schema, df: DataFrame) -> Schema:
    columns = set(df.columns)
    return {name: dtype for name, dtype in schema.items() if name in columns}


def _try_cast_text(text: Column, dtype: str) -> Column:
    """Cast a string column to `dtype`, returning null for invalid values."""
    if dtype == TEXT:
        return text
    if dtype == DOUBLE:
        return parse_measure(text)
    if dtype == BIGINT:
        return regexp_replace(text, r"\.0*\z", "").try_cast(dtype)
    if dtype.startswith("struct"):
        return from_json(text, dtype)
    return text.try_cast(dtype)


def _cast_to_schema(raw_df: DataFrame, schema: Schema) -> DataFrame:
    columns = (
        _try_cast_text(raw_df[name], dtype).alias(name)
        for name, dtype in schema.items()
    )
    return raw_df.select(*columns)


class ParquetTable:
    """Parquet files whose schemas may differ; a column missing from a file is null in its rows.

    The file listing and the results of footer checks are cached, so jobs that share this object
    do not repeat that work.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._in_every_file: set[str] = set()
        self._lock = threading.Lock()

    @cached_property
    def _rows(self) -> DataFrame:
        """The table's DataFrame. Skips schema merging if one footer has every declared column."""
        inferred_df = self._spark.read.parquet(self._path)
        if _intersect_schema(self._schema, inferred_df) != self._schema:
            inferred_df = self._spark.read.parquet(self._path, mergeSchema=True)
        if read_schema := _intersect_schema(self._schema, inferred_df):
            return self._spark.read.schema(to_ddl(read_schema)).parquet(self._path)
        return inferred_df.select()

    @cached_property
    def _first_lacking(self) -> dict[str, str]:
        return find_files_missing_columns(self._spark, self._path, self._rows.columns)

    def read(self, required: Collection[str] = ()) -> DataFrame:
        """Read the table, raising an error if a `required` column exists in only some files."""
        with self._lock:
            unchecked = sorted(
                set(required) & set(self._rows.columns) - self._in_every_file
            )
            if unchecked and len(self._rows.inputFiles()) > 1:
                self._require_in_every_file(unchecked)
            self._in_every_file.update(unchecked)
            return self._rows

    def _require_in_every_file(self, columns: Sequence[str]) -> None:
        """Validate that every file contains `columns`.

        If tasks cannot read the footers, only files where one of them is entirely null are checked.
        """
        if UNREADABLE not in self._first_lacking:
            suspect_files = (
                self._first_lacking[name]
                for name in columns
                if name in self._first_lacking
            )
        else:
            n_values = array_min(array(*map(count, columns))).alias("n_values")
            counts_df = self._rows.groupBy("_metadata.file_path").agg(n_values)
            suspect_files = (
                row.file_path
                for row in counts_df.where("n_values = 0").toLocalIterator()
            )
        for uri in suspect_files:
            file_df = self._spark.read.option("basePath", self._path).parquet(
                unquote(uri)
            )
            require_columns(file_df, columns, uri)


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read CSV files with one record per line and a shared header, in any column order.

    The read fails if a file has a different header.
    """
    raw_df = spark.read.options(**CSV_DIALECT).csv(path, enforceSchema=False)
    return _cast_to_schema(raw_df, _intersect_schema(schema, raw_df))


def read_free_text_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Like `read_csv`, but allow line breaks in quoted fields. The files are parsed only once."""
    raw_df = read_csv_in_splits(spark, path)
    if not (read_schema := _intersect_schema(schema, raw_df)):
        raise InputError(f"{path} has none of the declared columns")
    return materialize_for_session(spark, _cast_to_schema(raw_df, read_schema))


def read_json(
    spark: SparkSession, path: str, schema: Schema, required: Collection[str] = ()
) -> DataFrame:
    """Read sparse JSON records, one object or array of objects per line, with scalars as strings.

    Records omit null values, so a `required` column is missing only if the input is non-empty and
    no record has it; the check stops at the first match. A malformed line fails the read.
    """
    raw_df = spark.read.schema(to_ddl(dict.fromkeys(schema, TEXT))).json(
        path, mode="FAILFAST"
    )
    missing = [
        name for name in sorted(set(required)) if raw_df.select(name).dropna().isEmpty()
    ]
    if missing and not raw_df.isEmpty():
        raise InputError(f"{path} lacks required columns: {', '.join(missing)}")
    return _cast_to_schema(raw_df, schema)


def stream_files(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int
) -> DataFrame:
    """Read a table's files as a stream. Each incoming CSV file is read by a single task."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a single file only as a glob pattern.
    pattern = f"{path[:-1]}[{path[-1]}]" if Folder(spark, path).is_file() else path
    if path.endswith(".parquet"):
        return reader.schema(to_ddl(schema)).parquet(pattern)
    if path.endswith(".json"):
        raw_df = reader.schema(to_ddl(dict.fromkeys(schema, TEXT))).json(
            pattern, mode="FAILFAST"
        )
        return _cast_to_schema(raw_df, schema)
    options = {**CSV_DIALECT, "multiLine": "true", "enforceSchema": "false"}
    static_df = spark.read.options(**options).csv(path)
    require_columns(static_df, schema, path)
    raw_df = (
        reader.options(**options)
        .schema(to_ddl(dict.fromkeys(static_df.columns, TEXT)))
        .csv(pattern)
    )
    return _cast_to_schema(raw_df, schema)
