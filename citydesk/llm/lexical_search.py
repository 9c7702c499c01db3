"""Rank all documents for each query by BM25, scoring equivalent documents only once.

A document's score depends only on its query term frequencies and its length norm. Documents that
match on both form an equivalence class, which is scored once regardless of its size. Scores are
integers, so scores and ties do not depend on partitioning.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    call_function,
    col,
    collect_list,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from citydesk.llm.columns import sanitize_text
from citydesk.llm.term_bags import (
    WeightedQuery,
    select_top_k_candidates,
    count_vocabulary_terms,
    tokenize_terms,
)
from citydesk.operators.frames import union_all
from citydesk.operators.ordering import top_per_group
from citydesk.storage import scratch_table

# Queries are broadcast in blocks of this many bytes, and each block scans the corpus once.
QUERY_BLOCK_BYTES = 2 * 1024 * 1024

# Per-query overhead in a block, in addition to the query text.
_QUERY_BYTES = 64

_BAG_COLUMNS = ["norm", "terms", "counts"]


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, with k1 as `saturation_tenths` and b as `length_percent`."""

    saturation_tenths: int = 8
    length_percent: int = 75

    def norm(self, n_terms: Column, n_docs: int, corpus_terms: int) -> Column:
        """Return the length norm as a percentage of the mean. The product may exceed 64 bits."""
        weighted = n_terms.cast("decimal(19)") * (self.length_percent * n_docs)
        return (
            100
            - self.length_percent
            + call_function("div", weighted, lit(corpus_terms))
        )

    @staticmethod
    def weight(doc_freq: int, n_docs: int) -> int:
        return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))


def _batch_queries(
    queries: DataFrame, block_bytes: int
) -> Iterator[dict[int, Counter]]:
    """Yield term counts by `query_no`, in blocks exceeding `block_bytes` by less than one query."""
    block, remaining_bytes = {}, block_bytes
    for query_no, text in queries.select("query_no", "text").toLocalIterator():
        block[query_no] = Counter(tokenize_terms(text))
        remaining_bytes -= len(text) + _QUERY_BYTES
        if remaining_bytes <= 0:
            yield block
            block, remaining_bytes = {}, block_bytes
    if block:
        yield block


def _to_bag_of_words(docs: DataFrame, vocabulary: Mapping[bytes, int]) -> DataFrame:
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("n_terms bigint, terms array<int>, counts array<int>")
    def count_terms_udf(texts: pa.Array) -> pa.Array:
        return count_vocabulary_terms(texts, broadcast_vocabulary.value)

    return docs.select("doc_id", count_terms_udf("text").alias("bag")).select(
        "doc_id", "bag.*"
    )


def _classes(bags: DataFrame, top: int) -> DataFrame:
    """Deduplicate bags, keeping the lowest `top` ids as `members`; the rest lose the tie-break.

    Bags are sorted by hash and compared in full only when their hashes match.
    """
    keys = ["hash", *_BAG_COLUMNS]
    hashed = bags.select("doc_id", xxhash64(*_BAG_COLUMNS).alias("hash"), *_BAG_COLUMNS)
    top_docs = top_per_group(hashed, keys, [asc_nulls_last("doc_id")], top)
    members = sort_array(collect_list(struct("place", "doc_id")))["doc_id"]
    return top_docs.groupBy(*keys).agg(members.alias("members")).drop("hash")


def _score_candidates(
    docs: DataFrame, block: Mapping[int, Counter], top: int, model: Bm25
) -> DataFrame:
    """Return `doc_id` and `score` for a superset of each `query_no`'s top documents."""
    vocabulary = {
        term: term_id
        for term_id, term in enumerate(sorted(set().union(*block.values())))
    }
    bags = scratch_table(_to_bag_of_words(docs, vocabulary)).where("n_terms > 0")
    n_docs, corpus_terms = bags.agg(F.count("*"), F.sum("n_terms")).first()
    doc_freqs = dict(bags.select(explode("terms")).groupBy("col").count().collect())

    def apply_idf_weights(query: Counter) -> WeightedQuery:
        term_counts = ((vocabulary[term], count) for term, count in query.items())
        matched_terms = (
            (term_id, count) for term_id, count in term_counts if term_id in doc_freqs
        )
        return [
            (term_id, count * model.weight(doc_freqs[term_id], n_docs))
            for term_id, count in matched_terms
        ]

    queries = {query_no: apply_idf_weights(query) for query_no, query in block.items()}
    broadcast_queries = docs.sparkSession.sparkContext.broadcast(queries)
    saturation = model.saturation_tenths
    norm = model.norm(col("n_terms"), n_docs, corpus_terms or 1)
    classes = _classes(bags.where("size(terms) > 0").withColumn("norm", norm), top)
    candidates = classes.mapInArrow(
        lambda batches: select_top_k_candidates(
            batches, broadcast_queries.value, top, saturation
        ),
        StructType.fromDDL("query_no bigint, score bigint").add(
            classes.schema["members"]
        ),
    )
    return candidates.select("query_no", explode("members").alias("doc_id"), "score")


def search(
    docs: DataFrame,
    queries: DataFrame,
    top: int = 10,
    model: Bm25 = Bm25(),
    id_column: str = "doc_id",
    query_id_column: str = "item_id",
    text_column: str = "text",
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return each query's `top` positive-scoring documents: `item_id`, `rank`, `doc_id`, `score`.

    Text is tokenized without truncation into runs of ASCII letters, digits and characters of any
    other script, with A to Z lowercased. Repeated query terms count once per occurrence. Ties are
    broken by ascending id, nulls last.

    Null or empty text has no terms: such documents are excluded from the corpus statistics, and
    such queries return no results, as does any query against an empty corpus. `docs` is not
    deduplicated, so duplicate rows can take separate ranks. Queries are deduplicated by id and
    text; those sharing only an id are ranked separately. Other columns of either table are ignored.
    """
    if top < 1:
        raise ValueError("top must be at least 1")
    text = sanitize_text(text_column).cast("binary").alias("text")
    corpus = docs.select(col(id_column).alias("doc_id"), text)
    distinct_queries = queries.select(
        col(query_id_column).alias("item_id"), text
    ).distinct()
    numbered_queries = scratch_table(
        distinct_queries.withColumn("query_no", monotonically_increasing_id())
    )

    zero = lit(0).cast("bigint")
    empty_scores = corpus.limit(0).select(
        zero.alias("query_no"), "doc_id", zero.alias("score")
    )
    block_scores = [
        _score_candidates(corpus, block, top, model)
        for block in _batch_queries(numbered_queries, block_bytes)
    ]
    rank_order = [desc("score"), asc_nulls_last("doc_id")]
    ranked = top_per_group(
        union_all([empty_scores, *block_scores]), ["query_no"], rank_order, top
    )
    return ranked.join(numbered_queries.drop("text"), "query_no").select(
        "item_id", col("place").alias("rank"), "doc_id", "score"
    )
