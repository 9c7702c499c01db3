import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from citydesk.llm import avl
from citydesk.llm.bin_packing import best_fit_decreasing, balanced_capacity
from citydesk.llm.queries import document_shards
from citydesk.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_DOCS,
    to_multiset,
    generate_text,
    with_conflicting_columns,
)


def naive_best_fit(sizes, capacity):
    free_space, assignments = [], []
    for size in sorted(sizes, reverse=True):
        _, bin_index = min(
            ((free, i) for i, free in enumerate(free_space) if free >= size),
            default=(0, len(free_space)),
        )
        if bin_index == len(free_space):
            free_space.append(capacity)
        free_space[bin_index] -= size
        assignments.append(bin_index)
    return assignments


def naive_bin_loads(sizes, n_bins):
    """Pack items by scanning all `n_bins` bins for each, and return the sorted non-zero loads."""
    remaining = sorted(sizes)
    while remaining and remaining[-1] * (n_bins - len(sizes) + len(remaining)) > sum(
        remaining
    ):
        remaining.pop()
    capacity = math.ceil(sum(remaining) / (n_bins - len(sizes) + len(remaining)))
    loads = [0] * n_bins
    for size in sorted(sizes, reverse=True):
        candidate_loads = [load for load in loads if load + size <= capacity]
        loads[loads.index(max(candidate_loads, default=min(loads)))] += size
    return sorted(filter(None, loads))


def get_bin_assignments(*args):
    return [
        run.bin_no for run in best_fit_decreasing(*args) for _ in range(run.n_items)
    ]


def get_contiguous_shard_loads(rows):
    slots_by_shard = defaultdict(list)
    loads = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        loads[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return loads


def test_avl_tree_stays_sorted_and_balanced():
    rng, tree, keys = random.Random(1), None, set()
    for key in [*range(1_000), *(rng.randrange(2_000) for _ in range(3_000))]:
        tree = avl.remove(tree, key) if key in keys else avl.insert(tree, key)
        keys ^= {key}
        assert avl.ceiling(tree, key) == min(
            (k for k in keys if k >= key), default=None
        )
        assert tree.height <= 1.45 * (len(keys) + 2).bit_length()


@pytest.mark.parametrize("seed", range(20))
def test_run_based_packing_matches_naive_best_fit(seed):
    sizes = random.Random(seed).choices([1, 2, 3, 7, 19, 34, 51, 100, 130], k=200)
    assert get_bin_assignments(Counter(sizes), 100) == naive_best_fit(sizes, 100)


@pytest.mark.parametrize("n_items", [0, 3, 40, 41, 1_001])
def test_equal_size_items_are_balanced_across_fixed_bin_count(n_items):
    histogram = Counter([10] * n_items)
    counts = Counter(
        get_bin_assignments(histogram, balanced_capacity(histogram, 40), 40)
    )
    assert counts.total() == n_items and set(counts) <= set(range(40))
    assert {counts[i] for i in range(40)} <= {n_items // 40, -(-n_items // 40)}


@pytest.mark.parametrize("n_docs", [25, 90, 700])
def test_shard_loads_match_naive_packing_of_duplicate_groups(
    spark, docs_of, tmp_path, n_docs
):
    texts = [
        generate_text(0, 20) if i % 3 == 0 else generate_text(i % 400, i % 400)
        for i in range(n_docs)
    ]
    docs_of(enumerate([*texts, None, ""])).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    text_counts = Counter([*texts, "", ""])
    sizes = [(len(text.encode()) + 16) * count for text, count in text_counts.items()]
    loads = get_contiguous_shard_loads(document_shards(spark, str(tmp_path)).collect())
    assert sorted(loads.values()) == naive_bin_loads(sizes, 40)


def test_shards_respect_capacity_and_match_best_fit_count(docs_of):
    texts = [generate_text(i % 90, 5 + i % 90) for i in range(200)]
    sizes = [
        (len(text.encode()) + 16) * count for text, count in Counter(texts).items()
    ]
    loads = get_contiguous_shard_loads(
        assign_shards(docs_of(enumerate(texts)), 5_000).collect()
    )
    assert max(loads.values()) <= 5_000
    assert sorted(loads) == sorted(set(naive_best_fit(sizes, 5_000)))


def test_skewed_group_gets_dedicated_shard_and_others_stay_balanced(docs_of):
    texts = [
        generate_text(0, 90) if i % 3 == 0 else generate_text(i, 10) for i in range(900)
    ]
    rows = assign_shards(docs_of(enumerate(texts)), n_shards=6).collect()
    assert all((row.shard == 0) == (row.doc_id % 3 == 0) for row in rows)
    other_loads = [
        load for shard, load in get_contiguous_shard_loads(rows).items() if shard
    ]
    assert len(other_loads) == 5 and max(other_loads) - min(other_loads) < 200


def test_edge_case_rows_are_assigned_and_written(spark, docs_of, output):
    docs = with_conflicting_columns(docs_of([*EDGE_CASE_DOCS, (9, "x" * 1_000_001)]))
    assignments_df = assign_shards(docs, n_shards=3)
    assert (
        sorted(get_contiguous_shard_loads(assignments_df.collect()).values())[-1]
        == 1_000_017
    )
    write_shards(docs, assignments_df, output)
    written_df = spark.read.parquet(output)
    assert to_multiset(written_df, "doc_id", "text", "group") == to_multiset(
        docs, "doc_id", "text", "group"
    )
    assert to_multiset(written_df, "doc_id", "shard", "slot") == to_multiset(
        assignments_df, "doc_id", "shard", "slot"
    )


def test_handles_empty_table_and_rejects_invalid_limits(docs_of):
    assert assign_shards(docs_of([]), n_shards=4).collect() == []
    for limits in ({}, {"capacity": 0}, {"capacity": 9, "n_shards": 9}):
        with pytest.raises(ValueError):
            assign_shards(docs_of([]), **limits)


def test_sample_corpus_shards_are_balanced_and_colocate_duplicates(
    spark, sample_dir, sample_texts
):
    rows = document_shards(spark, sample_dir).collect()
    encoded = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes")
        for doc_id, text in encoded.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    loads = get_contiguous_shard_loads(rows)
    assert sorted(loads) == list(range(40)) and max(loads.values()) < 1.01 * min(
        loads.values()
    )
    assert len({(encoded[row.doc_id], row.shard) for row in rows}) == len(
        set(encoded.values())
    )
