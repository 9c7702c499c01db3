"""Join strategies for large tables, wide rows and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from citydesk.operators.frames import unique_column_name
from citydesk.storage import materialize

# Maximum number of ids to broadcast, equivalent to a hash table of about 300 MB.
MAX_BROADCAST_IDS = 5_000_000

# Maximum total row size for broadcasting any other table.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def _join_by_hash(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on the hash of `keys`, then the keys. The hash sorts far faster than composite keys."""
    key_hash = xxhash64(*keys)
    hash_column = unique_column_name(left, "_hash")
    left = left.withColumn(hash_column, key_hash)
    right = right.withColumn(hash_column, key_hash)
    return left.join(right, [hash_column, *keys], how).drop(hash_column)


def keys_equal(left: str, right: str) -> Column:
    """Build an equi-join condition on two composite keys, with hashes first for a fast sort."""
    return (xxhash64(left) == xxhash64(right)) & (col(left) == col(right))


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast when both sides grow with the data.

    Spark estimates size from the compressed source and ignores exploded rows, so it can mistake a
    gigabyte for a few megabytes.
    """
    return df.hint("merge")


def hint_lookup_join(lookup_df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Hint how to join a materialized lookup table to wide rows that are expensive to shuffle.

    The table's size is computed up front as the sum of `row_bytes`. It is broadcast if small and
    shuffled otherwise. Adaptive execution would only decide this after shuffling the wide side.
    """
    size_bytes = lookup_df.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return (
        broadcast(lookup_df)
        if size_bytes <= MAX_BROADCAST_BYTES
        else hint_shuffle_join(lookup_df)
    )


def join_large(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both grow with the data."""
    return _join_by_hash(left, hint_shuffle_join(right), keys, how)


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a `summary` aggregated by the same `keys`, which may be skewed.

    Adaptive execution splits skewed partitions only when both sides come directly from a shuffle,
    and a plain join would reuse the aggregation's partitioning. Adding the hash to the join keys
    forces a separate shuffle of the summary. If the summary is small, it is broadcast instead.
    """
    return _join_by_hash(df, summary, keys, how)


def exclude_ids(df: DataFrame, excluded_df: DataFrame, id_column: str) -> DataFrame:
    """Anti-join `df` against `excluded_df` on an integer id column.

    The ids are counted up front. A small set is broadcast to avoid shuffling `df`, which adaptive
    execution would only decide after the shuffle. Otherwise, both sides are shuffled.
    """
    ids = materialize(excluded_df.select(id_column))
    hinted_ids = (
        broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else hint_shuffle_join(ids)
    )
    return df.join(hinted_ids, id_column, "left_anti")
