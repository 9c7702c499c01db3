"""Mix sources to target weights over a hierarchy such as domain, language and source.

Each leaf of the tree gets a token quota. Its documents are treated as an unbounded sequence of
epochs, each in its own seeded order, and the prefix closest to the quota is sampled. Only the
cutoff in the last epoch has to be found, which avoids sorting leaves and shuffling text.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from citydesk.errors import InputError
from citydesk.llm.budgets import Path, allocate_quotas
from citydesk.llm.columns import WORD_PATTERN, sanitize_text
from citydesk.operators.frames import unique_column_name
from citydesk.storage import scratch_table

# Matches any ancestor in a weight's key.
WILDCARD = "*"

# Quotas are allocated on the driver and the plan is broadcast, so the tree's size is limited.
MAX_LEAVES = 100_000

_PLAN_SCHEMA = pa.schema(
    {
        "leaf": pa.list_(pa.string()),
        "quota": pa.int64(),
        "n_full": pa.int32(),
        "wanted": pa.int64(),
        "shift": pa.int32(),
    }
)


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration: the hierarchy columns (`levels`), node weights and token budget.

    A node's weight is relative to its siblings and defaults to 1. It is keyed by the node's path,
    such as `("web", "en")`, or `(WILDCARD, "en")` to match all branches. `total_tokens` defaults to
    the size of the corpus. No leaf is sampled for more than `max_epochs` epochs.
    """

    levels: tuple[str, ...] = ("domain", "lang", "source")
    weights: Mapping[Path, float] = field(default_factory=dict)
    total_tokens: int | None = None
    max_epochs: float = 2
    seed: int = 0

    def __post_init__(self):
        numbers = (*self.weights.values(), self.max_epochs, self.total_tokens or 0)
        if not self.levels or not all(0 <= number < math.inf for number in numbers):
            raise ValueError(
                "A mixture needs a level, and numbers that are finite and not negative"
            )

    def weight_of(self, node: Path) -> float:
        wildcard_path = (WILDCARD,) * (len(node) - 1) + node[-1:]
        return self.weights.get(node, self.weights.get(wildcard_path, 1))


def n_words(text_column: str = "text") -> Column:
    """Count words to approximate the token count without a tokenizer."""
    return regexp_count(sanitize_text(text_column), lit(WORD_PATTERN)).cast("bigint")


def _build_sampling_plan(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Split each `leaf`'s `quota` into `n_full` complete epochs and a token remainder (`wanted`).

    Shifting a shuffle key right by `shift` bits gives about sqrt(n) ranges for n documents.
    """
    totals = doc_sizes.groupBy("leaf").agg(F.sum("tokens"), count("*"))
    leaves = {
        tuple(leaf): sizes for leaf, *sizes in totals.limit(MAX_LEAVES + 1).collect()
    }
    if len(leaves) > MAX_LEAVES:
        raise InputError(
            f"The levels {mixture.levels} make more than {MAX_LEAVES} leaves"
        )
    budget = mixture.total_tokens
    if budget is None:
        budget = sum(n_tokens for n_tokens, _ in leaves.values())
    capacities = {
        leaf: int(n_tokens * mixture.max_epochs)
        for leaf, (n_tokens, _) in leaves.items()
    }
    rows = []
    for leaf, quota in allocate_quotas(budget, capacities, mixture.weight_of).items():
        n_tokens, n_docs = leaves[leaf]
        values = (
            leaf,
            quota,
            *divmod(quota, max(n_tokens, 1)),
            63 - n_docs.bit_length() // 2,
        )
        rows.append(dict(zip(_PLAN_SCHEMA.names, values)))
    return doc_sizes.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _PLAN_SCHEMA)
    )


def _find_quota_boundary(doc_sizes: DataFrame, order_column: str) -> DataFrame:
    """Find the `order_column` value at which each leaf's running token total reaches `wanted`.

    In the result, `tokens` is the total at that value and `wanted` is the part still needed.
    """
    totals = doc_sizes.groupBy("leaf", "wanted", order_column).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(order_column)
    ) - col("tokens")
    return totals.withColumn("wanted", col("wanted") - preceding_tokens).where(
        col("wanted").between(1, col("tokens"))
    )


def _shuffle_key(doc_hash: Column, epoch: Column, seed: int) -> Column:
    """Return the seeded hash that orders a document within an epoch."""
    return xxhash64(lit(seed), epoch, doc_hash)


def _with_epoch_cutoffs(plan: DataFrame, doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add each leaf's partial-epoch cutoff key (`draw`) and whether it is inclusive (`is_taken`).

    The key range is found first, then the exact key within it. The boundary document is included
    only if at least half of its tokens fit the quota, which keeps a branch with many small leaves
    from overshooting its weight.
    """
    bucketed = (
        doc_sizes.join(broadcast(plan), "leaf")
        .withColumn("draw", _shuffle_key(col("identity"), col("n_full"), seed))
        .withColumn("range", expr("shiftright(draw, shift)"))
    )
    cutoff_ranges = _find_quota_boundary(bucketed, "range").drop("tokens")
    cutoffs = _find_quota_boundary(
        bucketed.drop("wanted").join(broadcast(cutoff_ranges), ["leaf", "range"]),
        "draw",
    )
    is_inclusive = (2 * col("wanted") >= col("tokens")).alias("is_taken")
    return plan.join(
        broadcast(cutoffs.select("leaf", "draw", is_inclusive)), "leaf", "left"
    )


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    tokens_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return sampled rows, once per zero-based `epoch`, with shuffle key `draw` and `leaf_quota`.

    Sorting a leaf by `epoch` and `draw` gives its seeded order. Each leaf is within half a document
    of its quota. Token counts come from `tokens_column`, with null or negative values treated as 0,
    or default to the word count. The result is independent of input order and partitioning.

    A null in a level column forms its own branch. Rows with the same id and text, including nulls,
    tie in every epoch and are sampled together. Rows with zero tokens are sampled normally, but a
    leaf with no tokens at all yields no rows. Existing columns with the output names are replaced.
    """
    leaf = array(*(col(level).cast("string") for level in mixture.levels))
    doc_hash = xxhash64(id_column, text_column)
    tokens = (
        col(tokens_column).cast("bigint") if tokens_column else n_words(text_column)
    )
    doc_sizes = docs.select(leaf, doc_hash, greatest(tokens, lit(0)))
    doc_sizes = scratch_table(doc_sizes.toDF("leaf", "identity", "tokens"))
    cutoffs = scratch_table(
        _with_epoch_cutoffs(
            _build_sampling_plan(doc_sizes, mixture), doc_sizes, mixture.seed
        )
    )

    plan_column = unique_column_name(docs, "plan")
    hash_column = unique_column_name(docs, "identity")
    plan = col(plan_column)
    shuffle_key = col("draw")
    is_within_cutoff = (shuffle_key < plan.draw) | (
        (shuffle_key == plan.draw) & plan.is_taken
    )
    return (
        docs.join(
            broadcast(cutoffs.select(struct("*").alias(plan_column))), leaf == plan.leaf
        )
        .withColumn(hash_column, doc_hash)
        .withColumn("epoch", explode(sequence(lit(0), plan.n_full)))
        .withColumn("draw", _shuffle_key(col(hash_column), col("epoch"), mixture.seed))
        .where((col("epoch") < plan.n_full) | is_within_cutoff)
        .withColumn("leaf_quota", plan.quota)
        .drop(plan_column, hash_column)
    )
