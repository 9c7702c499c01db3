"""Read and write year-over-year line charts as product bundles."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    make_date,
    sort_array,
    struct,
    when,
)

from citydesk.operators.frames import create_literal_table
from citydesk.operators.matrices import calendar_order, pivot_by_year
from citydesk.operators.series import assign_recency_slots
from citydesk.sinks.bundles import Bundle, publish, read_bundles, read_manifests
from citydesk.sinks.csv_files import write_monthly_tables
from citydesk.sources.schemas import DOUBLE, TEXT

# Line style slots, most recent year first; any older years share the last slot. SPACED_SLOTS
# skips the style adjacent to the most recent year's.
ALL_SLOTS = (0, 1, 2, 3, 4, 5)
SPACED_SLOTS = (0, 2, 3, 4, 5)

# Maps a product name to its caption, attribution and other metadata.
MetadataFn = Callable[[str], Mapping[str, Any]]


def chart_extent(month_start: Column, value: Column) -> Column:
    """Aggregate non-null values into a struct of `n_values`, `first_date` and `last_date`."""
    month_with_value = when(value.isNotNull(), month_start)
    return struct(
        count(value).alias("n_values"),
        F.min(month_with_value).alias("first_date"),
        F.max(month_with_value).alias("last_date"),
    )


def publish_year_charts(
    cells: DataFrame, folder: str, slots: Sequence[int], metadata_fn: MetadataFn
) -> None:
    """Pivot `month_start` and `value` into a month-by-year matrix per `product` and publish it.

    Each matrix has a column for every year in which the product has rows, and its manifest maps
    each year to a line style. Products with no rows are not written.
    """
    charts = (
        assign_recency_slots(
            cells.withColumn("year", F.year("month_start")), ["product"], slots
        )
        .groupBy("product")
        .agg(
            sort_array(collect_set(struct("year", "slot"))).alias("lines"),
            chart_extent(col("month_start"), col("value")),
        )
        .collect()
    )
    bundles = []
    for product, lines, extent in charts:
        line_slots = {str(year): slot for year, slot in lines}
        metadata = {**metadata_fn(product), **extent.asDict(), "line_slots": line_slots}
        bundles.append(
            Bundle(product, ("month", *line_slots), n_rows=12, metadata=metadata)
        )

    all_years = sorted({line.year for chart in charts for line in chart.lines})
    matrices = pivot_by_year(
        cells, ["product"], "month_start", "value", all_years, prefix=""
    )
    publish(matrices, bundles, [calendar_order()], folder, write_monthly_tables)


def read_year_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the charts in `folder`, unpivoted to `product`, `month_start` and non-null `value`."""
    manifests = read_manifests(spark, folder).values()
    years = sorted({year for manifest in manifests for year in manifest["line_slots"]})
    if not years:
        return create_literal_table(
            spark, [], {"product": TEXT, "month_start": "date", "value": DOUBLE}
        )
    month_start = make_date(
        col("year").cast("int"), calendar_order().cast("int"), lit(1)
    )
    return (
        read_bundles(spark, folder, {"month": TEXT, **dict.fromkeys(years, DOUBLE)})
        .unpivot(["product", "month"], years, "year", "value")
        .where(isnotnull("value"))
        .select("product", month_start.alias("month_start"), "value")
    )
