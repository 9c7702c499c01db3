import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from citydesk.llm import bk_trees
from citydesk.llm.queries import document_near_duplicates
from citydesk.llm.simhash import drop_near_duplicates, find_near_duplicates, simhash
from tests.llm.support import (
    EDGE_CASE_DOCS,
    to_multiset,
    find_connected_components,
    generate_text,
    with_conflicting_columns,
)


def fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def brute_force_groups(fingerprints, radius):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return find_connected_components(fingerprints, edges)


def test_simhash_matches_reference_for_edge_cases_ties_and_long_texts():
    texts = [row[1] or "" for row in EDGE_CASE_DOCS] + [
        "four words two shingles",
        generate_text(1, 70_000),
    ]
    assert [simhash(text.encode()) % 2**64 for text in texts] == list(
        map(fingerprint, texts)
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 5])
def test_bk_tree_radius_search_matches_brute_force(radius):
    rng = random.Random(radius)
    trees = [
        list({rng.getrandbits(11) - 1024 for _ in range(size)})
        for size in (1, 400, 2, 300)
    ]
    nodes = np.concatenate(trees)
    offsets = np.cumsum([0, *map(len, trees)])
    tree_ids = np.repeat(np.arange(len(trees)), np.diff(offsets))
    match_chunks = bk_trees.search(
        nodes, bk_trees.build_trees(nodes, offsets), offsets, nodes, tree_ids, radius
    )
    pairs = ((a, b) for tree in trees for a in tree for b in tree)
    expected = Counter(
        (a, b) for a, b in pairs if 0 < ((a ^ b) % 2**64).bit_count() <= radius
    )
    assert Counter(pair for chunk in match_chunks for pair in zip(*chunk)) == expected


def test_splitting_large_bucket_across_trees_preserves_components(docs_of, either_join):
    texts = {
        i: f"{generate_text(i % 3, 250)} {generate_text(i, i % 7)}" for i in range(300)
    }
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    expected = brute_force_groups(fingerprints, 2)
    assert 3 < len(set(expected.values())) < len(set(fingerprints.values())) / 2
    components_df = find_near_duplicates(docs_of(texts.items()), tree_size=8)
    assert dict(components_df.select("doc_id", "component_id").collect()) == expected


def test_assigns_all_edge_case_rows_to_components(docs_of):
    docs = with_conflicting_columns(docs_of([*EDGE_CASE_DOCS, (0, "ONE")]))
    assert to_multiset(find_near_duplicates(docs), "doc_id", "component_id") == {
        **{(0, 0): 1, (4, 0): 1, (1, 1): 1, (2, 1): 1, (3, 1): 1, (None, 1): 1},
        **{(5, 5): 1, (6, 6): 1, (7, 7): 1, (8, 8): 3, (None, None): 1},
    }


def test_deduplication_keeps_one_row_per_component(docs_of):
    docs = with_conflicting_columns(docs_of(EDGE_CASE_DOCS))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = {row for row in EDGE_CASE_DOCS if (row[1] or "").strip()} | {(1, None)}
    assert to_multiset(deduplicated_df, "doc_id", "text") == Counter(expected)


def test_handles_empty_table(docs_of):
    assert drop_near_duplicates(docs_of([])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in sample_texts.items()}
    components = brute_force_groups(fingerprints, 2)
    expected = Counter(
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in fingerprints
    )
    assert to_multiset(document_near_duplicates(spark, sample_dir)) == expected
