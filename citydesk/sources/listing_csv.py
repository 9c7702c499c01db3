"""Parse downloaded housing CSV files with differing headers, stored as one file per row.

Spark's CSV reader applies one header to all files. Here each file's header is parsed once, and
fields are then extracted from its lines by column position, all without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    col,
    concat_ws,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    replace,
    split,
    struct,
    substr,
    transform,
    when,
)

from citydesk.functions.dates import parse_year_month
from citydesk.functions.numbers import parse_identifier, parse_measure
from citydesk.functions.text import concat_text, fill_null
from citydesk.sources.schemas import METRO_KEYS, METRO_MEASURES

_FILE_COLUMNS = ("file_id", "received_at")

# Matches a comma and the next field, which may start with a quoted section containing commas.
_FIELD_PATTERN = r',((?:"[^"]*+")*+[^,]*+)'


def _fields(line: Column) -> Column:
    return regexp_extract_all(concat_text(",", line), lit(_FIELD_PATTERN))


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def _missing_columns(columns: tuple[str, ...]) -> Column:
    missing = (when(col("places")[name] < 0, name) for name in sorted(columns))
    return concat_ws(",", *missing)


def inspect_files(files_df: DataFrame) -> DataFrame:
    """Return each file's data `lines`, known column positions (`places`) and status (`verdict`).

    Also adds `missing_required`, `missing_measures` and the non-empty line count `n_lines`.
    """
    header = transform(_fields(get("all_lines", 0)), _unquote)
    positions = (
        (array_position("header", name) - 1).cast("int").alias(name)
        for name in METRO_KEYS + METRO_MEASURES
    )
    status = (
        when(col("missing_required") != "", "missing_columns")
        .when(col("n_lines") == 0, "empty")
        .otherwise("ok")
    )
    return (
        files_df.withColumn("all_lines", split(fill_null("body", ""), r"\r?\n"))
        .withColumn("header", header)
        .select(
            *_FILE_COLUMNS,
            F.slice("all_lines", 2, array_size("all_lines")).alias("lines"),
            struct(*positions).alias("places"),
        )
        .withColumns(
            {
                "missing_required": _missing_columns(METRO_KEYS),
                "missing_measures": _missing_columns(METRO_MEASURES),
                "n_lines": array_size(array_remove("lines", "")).cast("bigint"),
            }
        )
        .withColumn("verdict", status)
    )


def parse_lines(files_df: DataFrame) -> DataFrame:
    """Parse each non-empty line into a typed row, with a rejection `reason` if it is invalid.

    A file that cannot be loaded produces one row with a null `line_no` and its `verdict` as the
    reason. Only rejected rows keep the raw `line` text.
    """
    raw_columns = {
        name: _unquote(get("fields", col("places")[name]))
        for name in METRO_KEYS + METRO_MEASURES
    }
    is_loadable = col("verdict") == "ok"
    lines = posexplode_outer(when(is_loadable, col("lines"))).alias("index", "line")
    reason = (
        when(~is_loadable, col("verdict"))
        .when(isnull("date"), "invalid_month")
        .when(isnull("cbsa_code"), "invalid_metro_code")
    )
    return (
        inspect_files(files_df)
        .select(*_FILE_COLUMNS, "places", "verdict", lines)
        .where(~col("line").eqNullSafe(""))
        .withColumn("fields", _fields(col("line")))
        .withColumns(raw_columns)
        .select(
            *_FILE_COLUMNS,
            (col("index") + 2).alias("line_no"),
            parse_identifier("cbsa_code").alias("cbsa_code"),
            parse_year_month("month_date_yyyymm").alias("date"),
            *(parse_measure(name).alias(name) for name in METRO_MEASURES),
            "verdict",
            "line",
        )
        .withColumn("reason", reason)
        .withColumn("line", when(isnotnull("reason"), col("line")))
        .drop("verdict")
    )
