import math
import random
import re
from collections import Counter

import pytest

from citydesk.llm import lexical_search
from citydesk.llm.lexical_search import Bm25, search
from citydesk.llm.queries import benchmark_rankings
from citydesk.llm.sql import BENCHMARK_RANKINGS
from tests.llm.support import (
    EDGE_CASE_DOCS,
    to_multiset,
    query_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_table, settings


def count_terms(text):
    terms = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return Counter(term.encode().lower() for term in terms)


def naive_bm25_search(docs, items, top_k, saturation=8, length_percent=75):
    doc_terms = [(row[0], count_terms(row[1])) for row in docs if count_terms(row[1])]
    n_docs = len(doc_terms)
    n_terms = sum(counts.total() for _, counts in doc_terms)
    doc_freqs = Counter(term for _, counts in doc_terms for term in counts)

    def compute_score(query, counts):
        norm = (
            100 - length_percent + length_percent * counts.total() * n_docs // n_terms
        )
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + saturation * norm))
            for term in query.elements()
        )

    results = Counter()
    for item_id, text in set(items):
        scored = [
            (compute_score(count_terms(text), counts), doc_id)
            for doc_id, counts in doc_terms
        ]
        scored.sort(key=lambda pair: (-pair[0], pair[1] is None, pair[1]))
        top_hits = [(doc_id, score) for score, doc_id in scored[:top_k] if score > 0]
        results.update((item_id, rank, *pair) for rank, pair in enumerate(top_hits, 1))
    return results


@pytest.fixture
def items_of(spark):
    return lambda rows: spark.createDataFrame(
        rows, "item_id bigint, text string"
    ).coalesce(1)


def test_ties_and_duplicates_match_naive_bm25_across_blocks_and_batches(
    spark, docs_of, items_of
):
    rng = random.Random(1)

    def make_text(max_terms):
        return " ".join(
            rng.choices("a B b c é É x9 z".split(), k=rng.randint(0, max_terms))
        )

    docs = [
        (doc_id, "a b c" if doc_id % 3 else make_text(5))
        for doc_id in rng.sample(range(900), 900)
    ]
    items = [(item_id, make_text(4)) for item_id in range(24)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        result_df = search(
            docs_of(docs), items_of(items), 7, Bm25(12, 40), block_bytes=1_000
        )
        assert to_multiset(result_df) == naive_bm25_search(docs, items, 7, 12, 40)


def test_documents_differing_only_in_non_query_terms_share_equivalence_class(
    docs_of, items_of, monkeypatch
):
    classes = []
    original_classes = lexical_search._classes

    def record_classes(doc_terms_df, top):
        classes.extend(
            row.members for row in original_classes(doc_terms_df, top).collect()
        )
        return original_classes(doc_terms_df, top)

    monkeypatch.setattr(lexical_search, "_classes", record_classes)
    docs = [
        (9, "Red fox"),
        (4, "hen, red"),
        (7, "red owl"),
        (1, "red old fox"),
        (2, "blue jay"),
    ]
    result_df = search(docs_of(docs), items_of([(1, "red")]), top=2)
    idf = math.floor(1000 * math.log(12 / 9))
    score = idf * (10**9 // (1000 + 8 * (25 + 75 * 2 * 5 // 11)))
    assert to_multiset(result_df) == Counter([(1, 1, 4, score), (1, 2, 7, score)])
    assert sorted(classes) == [[1], [4, 7]]


def test_handles_edge_case_rows_and_long_texts(docs_of, items_of):
    docs = [
        *EDGE_CASE_DOCS,
        (9, f"{generate_text(1, 100_000)} needle"),
        (None, "the same row twice"),
    ]
    items = [row[:2] for row in EDGE_CASE_DOCS] + [
        (20, "NEEDLE"),
        (21, generate_text(2, 5_000)),
    ]
    result_df = search(
        with_conflicting_columns(docs_of(docs)),
        with_conflicting_columns(items_of(items)),
    )
    assert to_multiset(result_df) == naive_bm25_search(docs, items, 10)


def test_handles_empty_inputs_and_rejects_invalid_settings(docs_of, items_of):
    assert search(docs_of([]), items_of([(1, "a")])).collect() == []
    assert search(docs_of([(1, "a")]), items_of([])).collect() == []
    with pytest.raises(ValueError):
        search(docs_of([]), items_of([]), top=0)


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    expected = query_corpus(BENCHMARK_RANKINGS, sample_dir, "documents", "benchmark")
    assert expected.num_rows > 0
    assert_same_table(benchmark_rankings(spark, sample_dir).toArrow(), expected)
