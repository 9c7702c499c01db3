"""Approximate aggregations that use mergeable sketches to avoid shuffling raw values."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
)

# HyperLogLog uses 2**_REGISTER_BITS registers, for a standard error of 0.6%.
_REGISTER_BITS = 15

# Number of intermediate groups in the two-stage merge of per-partition frequency sketches.
_MERGE_GROUPS = 64


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate a group's values into a HyperLogLog sketch."""
    return hll_sketch_agg(column, _REGISTER_BITS)


def distinct_estimate(sketch: Column | str) -> Column:
    """Merge a group's sketches and estimate its distinct count.

    The estimate of an unmerged sketch depends on insertion order. Merging the sketch with itself
    makes the estimate depend only on the set of values.
    """
    merged = hll_union_agg(sketch)
    return hll_sketch_estimate(hll_union(merged, merged))


def frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Find values of the non-null `column` with an estimated row share of at least `min_support`.

    Returns each value's `n_estimate` and the exact `n_total`. The sketch error is at most
    3.5 * row count / capacity, and the capacity is sized to keep it below a fifth of the threshold.
    """
    capacity = math.ceil(5 * 3.5 / min_support)
    k = math.ceil(2 / min_support)
    sketch = call_function("approx_top_k_accumulate", col(column), lit(capacity))
    merged = call_function("approx_top_k_combine", col("sketch"), lit(capacity))
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(k))
    return (
        df.select(column, (spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(sketch.alias("sketch"), count("*").alias("n_total"))
        # Group by a constant so that empty input, which has no sketches to merge, yields no row.
        .groupBy(lit("all"))
        .agg(merged.alias("sketch"), F.sum("n_total").alias("n_total"))
        .select(inline(top_k), "n_total")
        .where(col("count") >= col("n_total") * min_support)
        .toDF(column, "n_estimate", "n_total")
    )
