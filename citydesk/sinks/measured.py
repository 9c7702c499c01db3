"""Collect metrics during a write, so that quality checks see exactly what was stored."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql.functions import array, col, struct

from citydesk.storage import scratch_table

# Returns named aggregate expressions over the rows that match a condition.
MetricsFn = Callable[[Column], Mapping[str, Column]]


class StagedOutput(NamedTuple):
    """Rows that are staged but not yet published, with per-product metrics in `figures`."""

    rows: DataFrame
    figures: Mapping[str, Row]


def stage_with_metrics(
    df: DataFrame, product_column: str, products: Sequence[str], metrics_fn: MetricsFn
) -> StagedOutput:
    """Stage `df` and compute the metrics for each of `products` in the same job.

    Metrics are observed by the write tasks. Spark counts each such task once regardless of
    retries, so the metrics are exact. A product with no rows gets the metrics of an empty table.
    """
    if not products:
        return StagedOutput(scratch_table(df), {})

    def build_metrics(product: str) -> Column:
        metrics = metrics_fn(col(product_column) == product)
        return struct(*(aggregate.alias(name) for name, aggregate in metrics.items()))

    observation = Observation()
    staged_df = scratch_table(
        df.observe(observation, array(*map(build_metrics, products)).alias("all"))
    )
    return StagedOutput(staged_df, dict(zip(products, observation.get["all"])))
