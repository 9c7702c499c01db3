"""Pivot data to wide format for charts. Data stays typed and in long format until this step."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
    when,
    year,
)

from citydesk.functions.dates import month_number
from citydesk.functions.news_style import AXIS_MONTHS


def pivot_by_year(
    df: DataFrame,
    keys: Sequence[str],
    month_column: str,
    value_column: str,
    years: Iterable[int],
    prefix: str,
) -> DataFrame:
    """Pivot to twelve rows per key (`month` Jan to Dec) and one column per year, e.g. `y2025`.

    `df` holds one row per key and month; missing months become null. Each key's values, at most
    twelve per year, are collected into a map. This takes one pass and one shuffle, whereas `pivot`
    would need a second pass and a join to fill in the missing months.
    """
    years = list(years)
    map_entry = when(
        year(month_column).isin(years), struct(month_number(month_column), value_column)
    )
    series = df.groupBy(*keys).agg(
        map_from_entries(collect_list(map_entry)).alias("cells")
    )
    months = series.select("*", posexplode(lit(AXIS_MONTHS)).alias("place", "month"))
    month_index = col("place")
    year_columns = (
        try_element_at("cells", month_index + 12 * y).alias(f"{prefix}{y}")
        for y in years
    )
    return months.select(*keys, "month", *year_columns)


def calendar_order(month_column: str = "month") -> Column:
    """Return a sort key that orders month labels from Jan to Dec."""
    return array_position(lit(AXIS_MONTHS), col(month_column))


def pivot_by_entity(
    df: DataFrame,
    month_column: str,
    entity_column: str,
    value_column: str,
    entities: Iterable[str],
) -> DataFrame:
    """Pivot to one row per input month (a string like `2025-10-01`), with sorted entity columns."""
    return (
        df.groupBy(col(month_column).cast("string").alias("month"))
        .pivot(entity_column, sorted(entities))
        .agg(F.max(value_column))
    )
