"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

Fingerprints are deduplicated first. Their 64 bits are then split into `max_distance + 1` bands, so
any two fingerprints within that Hamming distance match on at least one band. Each band value
defines a shard with its own BK-tree, or several if the shard is large, and a fingerprint probes
only the trees of its shards. Trees are built on the executors and joined to their probes with a
broadcast join if the forest's measured size allows it, or a shuffle join otherwise.
"""

from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    xxhash64,
)

from citydesk.llm import bk_trees
from citydesk.llm.columns import DOCUMENT_KEY_BYTES, document_key, sanitize_text
from citydesk.operators.components import connected_components
from citydesk.operators.frames import unique_column_name
from citydesk.operators.joins import join_summary, hint_lookup_join
from citydesk.storage import scratch_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Approximate maximum number of fingerprints per tree.
TREE_SIZE = 16_384

# Number of shingle hashes unpacked into bits per batch.
_SHINGLE_BATCH_SIZE = 65_535


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash fingerprint of a UTF-8 text.

    A bit is set if it is set in more than half of the shingle hashes. ASCII letters are lowercased
    first. A text with fewer than `shingle_words` words forms one shingle, and a text with no words
    hashes to 0.
    """
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _fingerprint(text: Column, shingle_words: int) -> Column:
    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return compute_fingerprints(text.cast("binary"))


def _flatten_with_offsets(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the list offsets, including the final end offset."""
    return lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths()))


def _band_hashes(fingerprint: Column, max_distance: int) -> Column:
    boundaries = [64 * i // (max_distance + 1) for i in range(max_distance + 2)]
    bands = (
        shiftrightunsigned(shiftleft(fingerprint, low), 64 - (high - low))
        for low, high in pairwise(boundaries)
    )
    return array(*(xxhash64(lit(i), band) for i, band in enumerate(bands)))


def _build_lsh_forest(
    fingerprints: DataFrame, max_distance: int, tree_size: int
) -> DataFrame:
    """Build BK-trees, one per row, for shards with at least two of the distinct `fingerprints`."""

    @arrow_udf("array<bigint>")
    def build_branches(members: pa.Array) -> pa.Array:
        values, offsets = _flatten_with_offsets(members)
        return pa.ListArray.from_arrays(offsets, bk_trees.build_trees(values, offsets))

    shard = explode(_band_hashes(col("fingerprint"), max_distance)).alias("shard")
    sharded = fingerprints.select("fingerprint", shard)
    candidate_shards = sharded.groupBy("shard").count().where("count > 1")
    n_trees = ceil(col("count") / tree_size)
    tree_id = pmod(xxhash64("fingerprint"), n_trees)
    trees = (
        join_summary(sharded, candidate_shards, ["shard"])
        .groupBy("shard", n_trees.alias("n_trees"), tree_id.alias("tree"))
        .agg(collect_list("fingerprint").alias("members"))
    )
    return scratch_table(trees.withColumn("branches", build_branches("members")))


def _find_similar_pairs(forest: DataFrame, max_distance: int) -> DataFrame:
    """Return fingerprint pairs (`a`, `b`) within Hamming distance `max_distance`.

    Each tree's members probe that tree and all later trees in the same shard.
    """

    def search_trees(batches):
        for batch in batches:
            (nodes, offsets), (probes, probe_offsets) = _flatten_with_offsets(
                batch["members"]
            ), _flatten_with_offsets(batch["probes"])
            probe_tree_ids = np.repeat(
                np.arange(batch.num_rows), np.diff(probe_offsets)
            )
            branches = batch["branches"].flatten().to_numpy()
            matches = bk_trees.search(
                nodes, branches, offsets, probes, probe_tree_ids, max_distance
            )
            yield from (pa.record_batch({"a": a, "b": b}) for a, b in matches)

    tree_probes = forest.select(
        "shard",
        explode(sequence("tree", col("n_trees") - 1)).alias("tree"),
        col("members").alias("probes"),
    )
    trees = hint_lookup_join(forest, row_bytes=80 + 16 * size("members"))
    return tree_probes.join(trees, ["shard", "tree"]).mapInArrow(
        search_trees, "a bigint, b bigint"
    )


def _assign_duplicate_groups(
    docs: DataFrame,
    max_distance: int,
    shingle_words: int,
    tree_size: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's `document` key, `fingerprint` and its group's minimum key (`first`)."""
    if not 0 <= max_distance < 64 or shingle_words < 1:
        raise ValueError(
            "max_distance must lie between 0 and 63, and a shingle needs a word"
        )
    fingerprints = scratch_table(
        docs.select(
            document_key(id_column, text_column).alias("document"),
            _fingerprint(sanitize_text(text_column), shingle_words).alias(
                "fingerprint"
            ),
        )
    )
    distinct = fingerprints.groupBy("fingerprint").agg(F.min("document").alias("first"))
    forest = _build_lsh_forest(distinct, max_distance, tree_size)
    components = connected_components(_find_similar_pairs(forest, max_distance)).toDF(
        "fingerprint", "component"
    )
    members = distinct.join(
        scratch_table(components), "fingerprint", "left"
    ).withColumn("component", coalesce("component", "fingerprint"))
    canonical_keys = members.groupBy("component").agg(F.min("first").alias("first"))
    groups = join_summary(members.drop("first"), canonical_keys, ["component"]).drop(
        "component"
    )
    return join_summary(fingerprints, groups, ["fingerprint"])


def find_near_duplicates(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id` (the minimum id in its component).

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and all such
    pairs are found. Texts are never truncated. Texts with no words, including nulls, have
    fingerprint 0 and are matched like any other.

    Returns one row per input row, including duplicates. Rows with null ids are matched too, but
    `component_id` is null only if the component has no other id. Other columns are ignored.
    """
    grouped = _assign_duplicate_groups(
        docs, max_distance, shingle_words, tree_size, id_column, text_column
    )
    return grouped.select(
        col("document.id").alias(id_column),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, with all columns unchanged.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the text, and
    among rows with the same id and text an arbitrary one is kept.
    """
    grouped = _assign_duplicate_groups(
        docs, max_distance, shingle_words, tree_size, id_column, text_column
    )
    join_key = unique_column_name(docs, "document")
    duplicate_keys = scratch_table(
        grouped.groupBy(col("document").alias(join_key))
        .agg(count_if(col("document") == col("first")).alias("n_first"))
        .where("n_first != 1")
    )
    repeated_canonical_keys = duplicate_keys.where("n_first > 1")
    keyed_docs = docs.withColumn(join_key, document_key(id_column, text_column))
    unique_docs = keyed_docs.join(
        hint_lookup_join(duplicate_keys.select(join_key), DOCUMENT_KEY_BYTES),
        join_key,
        "left_anti",
    )
    exact_duplicates = keyed_docs.join(
        hint_lookup_join(repeated_canonical_keys.select(join_key), DOCUMENT_KEY_BYTES),
        join_key,
        "left_semi",
    )
    return unique_docs.union(exact_duplicates.dropDuplicates([join_key])).drop(join_key)
