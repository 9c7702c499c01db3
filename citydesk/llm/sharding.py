"""Bin-pack documents into shards using best-fit-decreasing, co-locating identical texts.

Groups of identical texts are ranked by size in a distributed sort. The packing plan is computed
from a bounded histogram of group sizes and maps rank ranges to shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    crc32,
    desc,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
)

from citydesk.llm.bin_packing import best_fit_decreasing, balanced_capacity
from citydesk.llm.columns import sanitize_text
from citydesk.operators.frames import unique_column_name
from citydesk.operators.joins import join_large, join_summary
from citydesk.operators.ordering import with_position
from citydesk.storage import scratch_table

# Per-document storage overhead in a shard, in addition to the text.
RECORD_OVERHEAD_BYTES = 16

# Group sizes are rounded up to this many significant bits for packing: exact up to 64 KiB and
# within 0.004% above that. This keeps the histogram under two million entries for any corpus.
_SIZE_BITS = 16


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _round_up_size(size: Column) -> Column:
    step = F.pow(2, greatest(length(F.bin(size)) - _SIZE_BITS, lit(0))).cast("bigint")
    return size + pmod(-size, step)


def _pack_groups(
    records: DataFrame, capacity: int | None, n_shards: int | None
) -> DataFrame:
    """Assign each `group` to a `shard`."""
    groups = records.groupBy("group").agg(_round_up_size(F.sum("size")).alias("size"))
    ranked = with_position(groups, [desc("size"), "group"])
    histogram = dict(ranked.groupBy("size").count().collect())
    capacity = capacity or balanced_capacity(histogram, n_shards)
    runs = np.fromiter(
        best_fit_decreasing(histogram, capacity, n_shards), (np.int64, 2)
    )
    plan = records.sparkSession.sparkContext.broadcast(
        (runs[:, 0], runs[:, 1].cumsum())
    )

    @arrow_udf("int")
    def lookup_shard(positions: pa.Array) -> pa.Array:
        shards, last_positions = plan.value
        return pa.array(
            shards[last_positions.searchsorted(positions.to_numpy())], pa.int32()
        )

    return ranked.select("group", lookup_shard("position").alias("shard"))


def assign_shards(
    docs: DataFrame,
    capacity: int | None = None,
    n_shards: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `size`, `text_crc32`, text digest (`group`), `shard` and `slot`.

    Pass either `capacity` in bytes, to use as few shards as the heuristic allows, or `n_shards`, to
    fill that many roughly evenly. Groups of identical texts are never split; a group that exceeds
    the capacity gets its own shard. Shards and slots are zero-based. Slots have no gaps, and each
    group's slots are consecutive and ordered by id.

    Returns one row per input row, including duplicates and null ids. Null text is treated as empty,
    and ties in group size are broken by digest. Other columns are ignored, and text is never
    shuffled, regardless of length. Empty input produces an empty result.
    """
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    text = sanitize_text(text_column)
    records = scratch_table(
        docs.select(
            col(id_column).alias("id"),
            (octet_length(text).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
            crc32(text).alias("text_crc32"),
            _digest(text).alias("group"),
        )
    )
    packed = join_summary(records, _pack_groups(records, capacity, n_shards), ["group"])
    ranked = with_position(packed, ["shard", "group", "id"])
    shard_offsets = ranked.groupBy("shard").agg(F.min("position").alias("start"))
    return join_summary(ranked, shard_offsets, ["shard"]).select(
        col("id").alias(id_column),
        *("size", "text_crc32", "group", "shard"),
        (col("position") - col("start")).alias("slot"),
    )


def write_shards(
    docs: DataFrame,
    assignments: DataFrame,
    path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write `docs` to the new directory `path` using the `assignments` from `assign_shards`.

    The output is Parquet, partitioned by `shard` and sorted by `slot`. Rows with the same id and
    text are written as copies of one of them. Existing `shard` and `slot` columns are replaced.
    """
    join_key = unique_column_name(docs, "document")

    def build_join_key(group: Column) -> Column:
        return struct(col(id_column).alias("id"), group.alias("group")).alias(join_key)

    keyed_assignments = assignments.select(
        build_join_key(col("group")), "shard", "slot"
    )
    distinct_docs = docs.withColumn(
        join_key, build_join_key(_digest(sanitize_text(text_column)))
    ).dropDuplicates([join_key])
    assigned_docs = join_large(
        distinct_docs.drop("shard", "slot"), keyed_assignments, [join_key]
    ).drop(join_key)
    sorted_docs = assigned_docs.repartitionByRange(
        "shard", "slot"
    ).sortWithinPartitions("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(path)
