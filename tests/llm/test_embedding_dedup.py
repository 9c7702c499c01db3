import math
from collections import Counter

import numpy as np
import pytest

from citydesk.llm.embedding_dedup import IndexSettings, find_similar_embeddings
from citydesk.llm.multi_index import MultiIndex, normalize_rows
from citydesk.llm.queries import embedding_near_duplicates, read_table
from citydesk.llm.short_codes import candidate_mask, quantize
from tests.llm.support import (
    to_multiset,
    find_connected_components,
    with_conflicting_columns,
)

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force_dedup(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    root_ids = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return {
        i: (n, root_ids[i], root_ids[i] == i)
        for i, n in zip(ids.tolist(), adjacency.sum(axis=1))
    }


@pytest.fixture(scope="module")
def clustered():
    """Build clusters with similarities above and below the threshold; one has a third of the rows."""
    rng = np.random.default_rng(1)
    centroids = normalize_rows(rng.normal(size=(400, 32)))
    cluster_ids = np.append(np.zeros(600, int), rng.integers(1, 400, 1_200))
    vectors = (
        (centroids[cluster_ids] + rng.normal(size=(1_800, 32)) * 0.025)
        .astype("f4")
        .tolist()
    )
    rows = [(i, vector, int(cluster_ids[i] % 2)) for i, vector in enumerate(vectors)]
    return rows + [(2_000 + i, *rows[i * 50][1:]) for i in range(30)]


def test_nearest_cells_are_ordered_by_distance():
    unit_vectors = normalize_rows(np.random.default_rng(2).normal(size=(300, 7)))
    index = MultiIndex.fit(unit_vectors, 6)
    centroids = np.array(
        [np.append(first, second) for first in index.first for second in index.second]
    )
    expected = np.argsort(((unit_vectors[:, None] - centroids) ** 2).sum(axis=2))
    for n_cells in (1, 4, 36, 99):
        assert (
            index.nearest_cells(unit_vectors, n_cells) == expected[:, :n_cells]
        ).all()


@pytest.mark.parametrize("width", [1, 2, 32, 768])
@pytest.mark.parametrize("min_cosine", [-1, 0.5, 0.98, 1])
def test_candidate_mask_prunes_distant_pairs_without_false_negatives(width, min_cosine):
    rng = np.random.default_rng(width)
    noise = rng.normal(size=(500, width)) * np.geomspace(1e-4, 3, 500)[:, None]
    unit_vectors = normalize_rows(rng.normal(size=width) + noise)
    codes, errors = quantize(unit_vectors)
    mask = candidate_mask(
        normalize_rows(codes), errors, normalize_rows(codes), errors, min_cosine
    )
    cosines = unit_vectors @ unit_vectors.T
    assert (
        mask[cosines >= min_cosine].all()
        and not mask[cosines < min_cosine - 0.05].any()
    )


def test_meets_recall_target_without_false_positives(spark, clustered):
    settings = IndexSettings(cell_size=4, block_size=64)
    result = find_similar_embeddings(
        spark.createDataFrame(clustered, SCHEMA), settings=settings
    )
    actual = {row[0]: row[1:] for row in result.rows.collect()}
    expected = brute_force_dedup(clustered)
    assert all(actual[vec_id][0] <= expected[vec_id][0] for vec_id in expected)
    assert all(
        expected[actual[vec_id][1]][1] == expected[vec_id][1] for vec_id in expected
    )
    for vec_ids in (range(600), range(600, 1_800)):
        assert sum(actual[i][0] for i in vec_ids) >= 0.95 * sum(
            expected[i][0] for i in vec_ids
        )
    assert result.recall >= 0.99 and 1 < result.n_cells_visited < 200


def test_single_cell_split_into_blocks_matches_brute_force(spark, clustered):
    settings = IndexSettings(cell_size=10**6, block_size=100)
    result = find_similar_embeddings(
        spark.createDataFrame(clustered, SCHEMA), settings=settings
    )
    assert {row[0]: row[1:] for row in result.rows.collect()} == brute_force_dedup(
        clustered
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    singletons = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    singletons += [(30, [1.0, 2.0], None), (31, [1.0, 2.0], None), (32, [1.0, 2.0], 2)]
    singletons += [
        (33, [1.0, 2.0, 0.0], 1),
        (34, [1.0] * 50_000, 1),
        (None, [-1.0, -2.0], 1),
    ]
    duplicates = [
        (2, [1.0, 2.0], 1),
        (2, [1.0, 2.0], 1),
        (1, [1e38, 2e38], 1),
        (None, [1e-30, 2e-30], 1),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(singletons + duplicates, SCHEMA)
    )
    expected = [(i, 0, i, True) for i, *_ in singletons] + [
        (i, 3, 1, i == 1) for i, *_ in duplicates
    ]
    assert to_multiset(find_similar_embeddings(df).rows) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    result = find_similar_embeddings(spark.createDataFrame([], SCHEMA))
    assert result.rows.collect() == [] and result.recall is None


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    expected = brute_force_dedup(read_table(spark, sample_dir, "embeddings").collect())
    actual = embedding_near_duplicates(spark, sample_dir).collect()
    assert {row[0]: row[1:4] for row in actual} == expected


def test_finds_near_duplicates_added_to_sample_embeddings(spark, sample_dir, tmp_path):
    rows = read_table(spark, sample_dir, "embeddings").collect()
    rng = np.random.default_rng(3)
    # Add a synthetic near-duplicate of every fourth vector, some above and some below the threshold.
    for i, (_, vector, label) in enumerate(rows[::4]):
        unit_vector, noise = normalize_rows(
            np.array([vector, rng.normal(size=len(vector))])
        )
        rows.append(
            (-1 - i, (unit_vector + (0.1, 0.19, 0.3)[i % 3] * noise).tolist(), label)
        )
    spark.createDataFrame(rows, SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    expected = brute_force_dedup(rows)
    actual = embedding_near_duplicates(spark, str(tmp_path)).collect()
    n_links = sum(n for n, *_ in expected.values())
    assert len(actual) == len(rows) and n_links > len(rows) / 5
    assert all(
        row.n_links <= expected[row.vec_id][0] and row.recall >= 0.99 for row in actual
    )
    assert sum(row.n_links for row in actual) >= 0.97 * n_links
