"""Skew-resistant row numbering, ranking and lag operators.

A window function processes each group in a single task, which stalls the job when one key holds
a large share of the rows. These operators split such groups across tasks.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from citydesk.operators.joins import join_large
from citydesk.storage import materialize

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_INDEX_BITS = 33

# Number of salt buckets per group in the first stage of top-N selection.
_N_SALT_BUCKETS = 64


def range_partition_and_sort(
    df: DataFrame, order: Sequence[Column | str], n_partitions: int | None = None
) -> DataFrame:
    """Range-partition by `order` and sort within each partition.

    The source partition id breaks ties, so even heavily duplicated keys span multiple partitions.
    """
    partition_args = () if n_partitions is None else (n_partitions,)
    return (
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*partition_args, *order, "_source")
        .drop("_source")
        .sortWithinPartitions(*order)
    )


def with_position(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add `position`, a gapless global row number starting at 1. Ties get consecutive numbers.

    Rows are numbered within sorted partitions; only partition sizes are collected to the driver.
    """
    row_id = monotonically_increasing_id()
    sorted_df = materialize(
        range_partition_and_sort(df, order).withColumn("_serial", row_id)
    )
    partition_id = shiftright("_serial", _INDEX_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset = get(
        from_json(lit(json.dumps(list(offsets))), "array<bigint>"), partition_id
    )
    local_index = col("_serial").bitwiseAND((1 << _INDEX_BITS) - 1)
    return sorted_df.withColumn("position", offset + local_index).drop("_serial")


def pair_with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    previous: Mapping[str, str],
) -> DataFrame:
    """Add columns from the previous row per key, dropping null keys and each key's first row.

    `previous` maps new column names to their source columns. The self-join uses the global row
    number, which is evenly distributed regardless of key skew.
    """
    numbered = with_position(df, [*keys, *order])
    lagged = numbered.select(
        *keys,
        (col("position") + 1).alias("position"),
        *(col(source).alias(name) for name, source in previous.items()),
    )
    return join_large(numbered, lagged, [*keys, "position"]).drop("position")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows per group by a total `order`, with a 1-based rank in `place`.

    Spark keeps only each task's top rows before the shuffle. These are reduced within a fixed
    number of salt buckets and then per group, so the final stage stays small for any task count.
    """

    def select_top_n(candidates: DataFrame, *partition_keys: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order)
        )
        return candidates.withColumn("place", row_number).where(col("place") <= limit)

    salted = df.withColumn("_shortlist", spark_partition_id() % _N_SALT_BUCKETS)
    return select_top_n(
        select_top_n(salted, *keys, "_shortlist").drop("_shortlist", "place"), *keys
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    bucket: Column,
    rank_column: str,
) -> DataFrame:
    """Add a 1-based rank per group by descending `value_column`. Ties share a rank and leave gaps.

    `bucket` must be a coarse, non-decreasing function of the value. Rows are counted per distinct
    value, and each rank combines the running count in its bucket with the higher buckets' totals.
    """

    def count_greater(partition_keys: Sequence[str], order_column: str) -> Column:
        window = Window.partitionBy(*partition_keys).orderBy(desc(order_column))
        return F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
            "_n"
        )

    bucket_keys = [*keys, "_band"]
    value_counts = (
        df.groupBy(*keys, value_column)
        .agg(count("*").alias("_n"))
        .withColumn("_band", bucket)
    )
    bucket_counts = value_counts.groupBy(*bucket_keys).agg(F.sum("_n").alias("_n"))
    ranks = (
        value_counts.withColumn("_within", count_greater(bucket_keys, value_column))
        .join(
            bucket_counts.select(
                *bucket_keys, count_greater(keys, "_band").alias("_higher")
            ),
            bucket_keys,
        )
        .select(
            *keys,
            value_column,
            (col("_higher") + col("_within") + 1).alias(rank_column),
        )
    )
    return join_large(df, ranks, [*keys, value_column])
