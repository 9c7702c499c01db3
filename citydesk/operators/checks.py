"""Data quality checks that fail a job before it writes, and report-only profiling metrics."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

from citydesk.errors import InputError
from citydesk.functions.numbers import nan_as_null


def require_columns(df: DataFrame, required: Iterable[str], dataset_name: str) -> None:
    """Fail if a required column is missing. Only inspects the schema."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise InputError(f"{dataset_name} lacks required columns: {', '.join(missing)}")


def require_rows(df: DataFrame, dataset_name: str, valid: Sequence[str] = ()) -> int:
    """Return the row count; fail if `df` is empty or any column in `valid` contains a null."""
    n_rows, *non_null_counts = df.agg(count("*"), *map(count, valid)).first()
    if n_rows == 0:
        raise InputError(f"{dataset_name} has no rows")
    for name, n_non_null in zip(valid, non_null_counts):
        if n_non_null < n_rows:
            raise InputError(
                f"{dataset_name} has {n_rows - n_non_null} rows without a valid {name}"
            )
    return n_rows


def require_unique(df: DataFrame, keys: Sequence[str], dataset_name: str) -> None:
    """Fail on duplicate `keys`, which would give a pivot table multiple values for one cell."""
    duplicate = df.groupBy(*keys).count().where(col("count") > 1).first()
    if duplicate is not None:
        key_values = ", ".join(f"{key} {duplicate[key]}" for key in keys)
        raise InputError(
            f"{dataset_name} has {duplicate['count']} rows for {key_values}"
        )


def count_missing(df: DataFrame) -> DataFrame:
    """Count the null or NaN values per column in a single scan."""
    non_missing_counts = (
        count(nan_as_null(name) if dtype == "double" else name).alias(name)
        for name, dtype in df.dtypes
    )
    n_rows = col("_n_rows")
    n_missing = n_rows - col("n_filled")
    return (
        df.agg(count("*").alias("_n_rows"), *non_missing_counts)
        .unpivot("_n_rows", df.columns, "column_name", "n_filled")
        .select(
            "column_name",
            n_rows.alias("n_rows"),
            n_missing.alias("n_missing"),
            try_divide(n_missing, n_rows).alias("missing_share"),
        )
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return a single-row summary of exact duplicates.

    `n_rows` is the total row count, `n_duplicates` counts copies after the first occurrence, and
    `n_repeated` counts distinct rows that occur more than once.
    """
    n_rows = coalesce(F.sum("_copies"), lit(0))
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .agg(
            n_rows.alias("n_rows"),
            (n_rows - count("*")).alias("n_duplicates"),
            count_if(col("_copies") > 1).alias("n_repeated"),
        )
    )
