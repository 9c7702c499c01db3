"""Helpers for creating and unioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like `union_all`, but prepend a `label_column` holding each DataFrame's key."""
    return union_all(
        df.select(lit(key).alias(label_column), "*") for key, df in dfs.items()
    )


def create_literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small or empty DataFrame that is embedded in the query plan and needs no tasks."""
    if not rows:
        null_columns = (
            lit(None).cast(dtype).alias(name) for name, dtype in schema.items()
        )
        return spark.range(0).select(*null_columns).limit(0)
    df = spark.createDataFrame(pa.table(dict(zip(schema, zip(*rows)))))
    return df.select(*(df[name].cast(dtype) for name, dtype in schema.items()))


def ensure_columns(
    df: DataFrame, names: Iterable[str], default: str | None
) -> DataFrame:
    """Add any missing columns in `names` as string columns filled with `default`."""
    missing = {
        name: lit(default).cast("string") for name in names if name not in df.columns
    }
    return df.withColumns(missing) if missing else df


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
