from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import explode, lit, xxhash64

from citydesk.errors import InputError
from citydesk.llm.budgets import allocate_quotas
from citydesk.llm.mixing import WILDCARD, Mixture, mix_sources
from citydesk.llm.queries import document_mix
from tests.llm.support import (
    EDGE_CASE_DOCS,
    to_multiset,
    generate_text,
    with_conflicting_columns,
)

LEAVES = [
    ("web", "en", "a"),
    ("web", "en", "b"),
    ("web", "fr", "c"),
    ("books", "en", "d"),
]
WEIGHTS = Mixture(weights={("web",): 3, (WILDCARD, "en"): 2})
BY_SOURCE = Mixture(
    ("lang", "source"), {("en",): 3}, total_tokens=9_000, max_epochs=3, seed=5
)


@pytest.mark.parametrize(
    ("supply", "quotas"),
    [
        ([999, 999, 999, 999], [100, 100, 100, 100]),
        ([40, 999, 999, 999], [40, 160, 100, 100]),
        ([40, 60, 999, 999], [40, 60, 200, 100]),
        ([40, 60, 50, 999], [40, 60, 50, 250]),
        ([40, 60, 50, 0], [40, 60, 50, 0]),
    ],
    ids=[
        "by weight",
        "to a sibling",
        "to the parent's sibling",
        "to another domain",
        "short",
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(supply, quotas):
    assert (
        list(
            allocate_quotas(400, dict(zip(LEAVES, supply)), WEIGHTS.weight_of).values()
        )
        == quotas
    )


def test_quotas_sum_to_budget_and_exclude_zero_weight_branch():
    mixture = Mixture(weights={(WILDCARD, WILDCARD, "d"): 0})
    quotas = allocate_quotas(101, dict.fromkeys(LEAVES, 999), mixture.weight_of)
    assert sum(quotas.values()) == 101 and quotas[LEAVES[3]] == 0


def test_samples_epoch_ordered_prefix_closest_to_each_leaf_quota(docs_of):
    groups = [("en", "hot")] * 7 + [("en", "small"), ("fr", "hot"), (None, None)]
    docs_df = docs_of(
        (i, generate_text(i, i % 40), *groups[i % 10]) for i in range(400)
    )
    epochs_df = docs_df.withColumn("epoch", explode(lit([0, 1, 2])))
    sort_key = xxhash64(lit(5), "epoch", xxhash64("doc_id", "text"))
    docs_by_leaf = defaultdict(list)
    for row in epochs_df.orderBy("epoch", sort_key).collect():
        docs_by_leaf[row.lang, row.source].append(
            (row.doc_id, row.epoch, row.doc_id % 40)
        )
    supply = {
        leaf: sum(n_tokens for *_, n_tokens in docs)
        for leaf, docs in docs_by_leaf.items()
    }
    expected = Counter()
    for leaf, remaining_quota in allocate_quotas(
        9_000, supply, BY_SOURCE.weight_of
    ).items():
        for doc_id, epoch, n_tokens in docs_by_leaf[leaf]:
            expected[doc_id, epoch] += (
                remaining_quota > 0 and 2 * remaining_quota >= n_tokens
            )
            remaining_quota -= n_tokens

    assert {epoch for _, epoch in +expected} == {0, 1, 2}
    assert (
        to_multiset(mix_sources(docs_df.repartition(5), BY_SOURCE), "doc_id", "epoch")
        == +expected
    )
    assert (
        to_multiset(mix_sources(docs_df, replace(BY_SOURCE, seed=6)), "doc_id", "epoch")
        != +expected
    )


def test_edge_case_rows_appear_once_per_full_epoch(docs_of):
    rows = [*EDGE_CASE_DOCS, (9, generate_text(1, 50_000), None, "src1")]
    docs_df = with_conflicting_columns(docs_of(rows))
    mixed_df = mix_sources(docs_df, replace(BY_SOURCE, total_tokens=10**9))
    assert mixed_df.columns == [*docs_df.columns, "leaf_quota"]
    non_empty_leaf_rows = [(*row[:2], "mine") for row in rows if row != (None,) * 4]
    assert to_multiset(mixed_df, "doc_id", "text", "plan") == Counter(
        non_empty_leaf_rows * 3
    )


def test_handles_empty_input_and_rejects_invalid_settings(docs_of, monkeypatch):
    assert mix_sources(docs_of([]), BY_SOURCE).collect() == []
    with pytest.raises(ValueError):
        Mixture(weights={("web",): -1})
    monkeypatch.setattr("citydesk.llm.mixing.MAX_LEAVES", 1)
    with pytest.raises(InputError):
        mix_sources(docs_of(EDGE_CASE_DOCS), BY_SOURCE)


def test_sample_corpus_mix_matches_domain_weights(spark, sample_dir):
    token_counts = dict(
        document_mix(spark, sample_dir).groupBy("domain").sum("n_tokens").collect()
    )
    shares = {
        domain: n_tokens / sum(token_counts.values())
        for domain, n_tokens in token_counts.items()
    }
    targets = {"web": 0.35, "news": 0.25, "books": 0.2, "reference": 0.2}
    assert shares == pytest.approx(targets, abs=0.02)
