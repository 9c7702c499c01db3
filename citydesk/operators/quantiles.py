"""Exact, linearly interpolated quantiles, without loading a whole group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, isnotnull, when

from citydesk.operators.joins import join_summary
from citydesk.operators.ordering import with_position


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, **probs: float
) -> DataFrame:
    """Compute `n_rows`, the non-null count `n_values` and each named quantile per group.

    Intended for low-cardinality columns, such as a number of days. Quantiles ignore nulls and are
    derived from a cumulative histogram.
    """
    group_window = Window.partitionBy(*keys)
    n_non_null = when(isnotnull(column), col("count")).otherwise(0)
    histogram = (
        df.groupBy(*keys, column)
        .count()
        .withColumns(
            {
                "n_values": F.sum(n_non_null).over(group_window),
                "n_through": F.sum(n_non_null).over(group_window.orderBy(column)),
            }
        )
    )

    def value_at(index: Column) -> Column:
        return F.min(when(col("n_through") > index, col(column)))

    def quantile(prob: float) -> Column:
        index = (col("n_values") - 1) * prob
        low = value_at(floor(index))
        high = value_at(ceil(index))
        return low + (high - low) * (index - floor(index))

    return histogram.groupBy(*keys, "n_values").agg(
        F.sum("count").alias("n_rows"),
        *(quantile(prob).alias(name) for name, prob in probs.items()),
    )


def ranked_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, **probs: float
) -> DataFrame:
    """Compute each named quantile per group, excluding rows with a null key or value.

    Intended for high-cardinality columns. Rows are ranked with a distributed sort, and each
    quantile is interpolated from the one or two rows at its position.
    """
    ranked = with_position(
        df.where(isnotnull(column)).select(*keys, column), [*keys, column]
    )
    groups = ranked.groupBy(*keys).agg(
        F.min("position").alias("start"), count("*").alias("n")
    )

    def quantile(prob: float) -> Column:
        distance = F.abs(col("position") - col("start") - (col("n") - 1) * prob)
        return F.sum(when(distance < 1, (1 - distance) * col(column)))

    return (
        join_summary(ranked, groups, keys)
        .groupBy(*keys)
        .agg(*(quantile(prob).alias(name) for name, prob in probs.items()))
    )
