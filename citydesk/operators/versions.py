"""Deduplicate rows by key. Partial aggregation reduces hot keys before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    select_row: Callable[[Column, Column], Column],
    order: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    sort_key = col(order[0]) if len(order) == 1 else struct(*order)
    return (
        df.groupBy(*keys)
        .agg(
            select_row(struct(*value_cols), sort_key).alias("_row"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select(*keys, "_row.*", *aggregates)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order: str, **aggregates: Column
) -> DataFrame:
    """Return each key's first row by the non-null `order` columns, plus per-key `aggregates`."""
    return _one_per_key(df, keys, min_by, order, aggregates)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], *order: str, **aggregates: Column
) -> DataFrame:
    """Return each key's latest row by the non-null `order` columns, plus per-key `aggregates`."""
    return _one_per_key(df, keys, max_by, order, aggregates)
