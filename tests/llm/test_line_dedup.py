import random
import re
import time
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import col

from citydesk.llm import edit_join, segment_index
from citydesk.llm.edit_distance import within_edits
from citydesk.llm.line_dedup import drop_repeated_lines
from citydesk.llm.queries import documents_without_repeated_lines
from citydesk.llm.segment_index import class_length_bounds, find_hot_keys, meetings
from citydesk.storage import scratch_table
from tests.llm.support import (
    EDGE_CASE_DOCS,
    to_multiset,
    generate_text,
    find_python_operators,
    with_conflicting_columns,
)
from tests.support import capture_executed_plans


def apply_random_edits(text, n_edits, rng, alphabet="abé😀"):
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def edit_distance(a, b):
    code_points = np.array([*map(ord, b)])
    offsets = np.arange(len(b) + 1)
    row = offsets
    for i, char in enumerate(a, 1):
        row = np.append(
            i, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def pair_counts(line):
    """Return hashed character bigram counts. A single edit changes at most four counts."""
    code_points = np.array([*map(ord, line)], int)
    return np.bincount(
        (code_points[:-1] * 31 + code_points[1:]) % 509, minlength=509
    ).astype("int32")


def brute_force_dedup(texts, percent=5):
    rows = [
        (doc_id, line) for doc_id in sorted(texts) for line in texts[doc_id].split("\n")
    ]
    distinct = dict.fromkeys(line.strip(" \t\v\f\r") for _, line in rows)
    non_empty = [line for line in distinct if line]
    lengths = np.array([*map(len, non_empty)])
    counts = np.array([*map(pair_counts, non_empty)])
    duplicates = set()
    retained_lines = {doc_id: [] for doc_id in texts}
    for i, line in enumerate(non_empty):
        max_edits = np.maximum(lengths[:i], len(line)) * percent // 100
        candidates = np.flatnonzero(abs(lengths[:i] - len(line)) <= max_edits)
        candidates = candidates[
            abs(counts[candidates] - counts[i]).sum(axis=1) <= 4 * max_edits[candidates]
        ]
        if any(edit_distance(line, non_empty[j]) <= max_edits[j] for j in candidates):
            duplicates.add(line)
    for doc_id, line in rows:
        stripped = line.strip(" \t\v\f\r")
        if not (stripped and stripped in duplicates):
            retained_lines[doc_id].append(line)
        duplicates.add(stripped)
    return {doc_id: "\n".join(lines) for doc_id, lines in retained_lines.items()}


def get_length_class(length):
    return next(
        class_no
        for class_no in range(200)
        if length <= class_length_bounds(class_no)[1]
    )


def get_groups_by_line(spark, batches, percent, n_parts=1):
    """Map each line number to its candidate groups, with one partition per batch of lines."""
    rows = [
        (task, line_no, line, len(line), class_no)
        for task, batch in enumerate(batches)
        for line_no, line in batch
        for class_no in {
            get_length_class(len(line)),
            get_length_class(len(line) * 100 // (100 - percent)),
        }
    ]
    schema = "task int, line_no bigint, line string, length int, class_no bigint"
    lines_df = spark.createDataFrame(rows, schema).repartitionById(len(batches), "task")
    hot_keys = find_hot_keys(lines_df, percent, crowded_lines=16)
    groups = defaultdict(set)
    for part in range(n_parts):
        for group, line_no, _ in meetings(
            lines_df, hot_keys, percent, 3, part, n_parts
        ).collect():
            for member in [line_no] if group < 0 else [line_no, group]:
                groups[member].add(group)
    return groups


def check_within_edit_distance(spark, pairs):
    """Return whether the edit distance is within the bound for each (a, b, bound) tuple."""
    pairs_df = spark.createDataFrame(pairs, "a string, b string, bound int")
    return [
        is_within
        for (is_within,) in pairs_df.select(within_edits("a", "b", "bound")).collect()
    ]


@pytest.mark.parametrize("first_band", [2, 128])
def test_banded_edit_distance_matches_full_edit_distance(
    spark, monkeypatch, first_band
):
    monkeypatch.setattr("citydesk.llm.edit_distance.FIRST_BAND_EDITS", first_band)
    rng, pairs, expected = random.Random(0), [], []
    for _ in range(1_500):
        text = "".join(rng.choices("abé😀", k=rng.choice([0, 1, 3, 9, 150, 300])))
        edited = apply_random_edits(text, rng.choice([0, 1, 2, 5, 25, 60, 200]), rng)
        distance = edit_distance(text, edited)
        for bound in {0, max(distance - 1, 0), distance, distance + 1, 2 * distance}:
            pairs.append((text, edited, int(bound)))
            expected.append(distance <= bound)
    assert check_within_edit_distance(spark, pairs) == expected


def test_mixed_lengths_and_bounds_are_checked_in_single_pass(spark):
    rng = random.Random(0)
    pairs = []
    expected = []
    results = []
    for length in range(20, 1_500, 20):
        text = generate_text(length, 300)[:length]
        edited = apply_random_edits(text, length // 20, rng)
        distance = int(edit_distance(text, edited))
        for bound in {max(distance - 1, 0), distance}:
            pairs.append((text, edited, bound))
            expected.append(distance <= bound)
    plans = capture_executed_plans(
        spark, lambda: results.append(check_within_edit_distance(spark, pairs))
    )
    assert results == [expected]
    assert re.findall(r"^\(\d+\) (\w+)", plans, re.MULTILINE) == ["Scan", "Project"]


def test_banded_edit_distance_handles_special_characters(spark):
    rng, pairs, expected = random.Random(0), [], []
    alphabet = "\ufeff\ufffe\x00\r\\.[ \u4100A"
    for _ in range(200):
        text = "".join(rng.choices(alphabet, k=rng.choice([5, 40, 400])))
        edited = apply_random_edits(text, rng.choice([2, 9]), rng, alphabet)
        distance = int(edit_distance(text, edited))
        for bound in {max(distance - 1, 0), distance}:
            pairs.append((text, edited, bound))
            expected.append(distance <= bound)
    assert check_within_edit_distance(spark, pairs) == expected


def test_million_character_line_with_ten_edits_is_checked_within_seconds(spark):
    line = generate_text(1, 150_000)[:1_000_000]
    edited = f"x{apply_random_edits(line, 8, random.Random(0))}y"
    start = time.perf_counter()
    assert check_within_edit_distance(spark, [(line, edited, 50_000)]) == [True]
    assert time.perf_counter() - start < 15


@pytest.mark.parametrize("percent", [1, 5, 10])
def test_near_duplicates_share_candidate_group_across_length_classes(spark, percent):
    rng, lines = random.Random(percent), []
    for length in [
        *range(100 // percent, 140),
        *range(250, 262),
        *range(1_020, 1_030),
    ] * 30:
        line = rng.choices("abcdefghé😀", k=length)
        edited, n_edits = line[:], length * percent // 100
        evenly_spaced = range(
            rng.randrange(length // n_edits), length, length // n_edits
        )
        positions = rng.choice([evenly_spaced, range(length), range(n_edits)])
        edit_templates = rng.choice([[""], ["X"], ["X{}"], ["", "X", "X{}"]])
        for pos in rng.sample(positions, n_edits):
            edited[pos] = rng.choice(edit_templates).format(line[pos])
        lines += ["".join(line), "".join(edited)]
    numbered = [(i * 37, line) for i, line in enumerate(lines)]
    groups = get_groups_by_line(spark, [numbered[::2], numbered[1::2]], percent)
    assert all(groups[i * 37] & groups[i * 37 + 37] for i in range(0, len(lines), 2))
    assert (
        median(
            Counter(
                group for line_groups in groups.values() for group in line_groups
            ).values()
        )
        == 2
    )


def test_pairs_at_edit_limit_share_candidate_group_when_keys_are_partitioned(spark):
    rng, lines = random.Random(0), []
    for length in range(20, 1_200, 5):
        line = "".join(rng.choices("abcdefghé😀", k=length))
        lines += [
            line,
            "".join("X" if pos % 20 == 19 else char for pos, char in enumerate(line)),
        ]
    groups = get_groups_by_line(spark, [[*enumerate(lines)]], 5, n_parts=3)
    assert all(groups[i] & groups[i + 1] for i in range(0, len(lines), 2))


def test_pair_and_hot_key_searches_use_no_python_operators(spark, docs_of):
    texts = {
        i: f"{generate_text(0, 9)} {i}\n{generate_text(i // 2 + 1, 9)}{i % 2}"
        for i in range(12)
    }
    actual = {}

    def run():
        result = drop_repeated_lines(docs_of(texts.items()), crowded_lines=7)
        actual.update(result.select("doc_id", "text").collect())

    assert find_python_operators(capture_executed_plans(spark, run)) == set()
    assert actual == brute_force_dedup(texts) and actual[1] == ""


def test_hot_key_in_one_partition_matches_lines_in_other_partitions(spark):
    lines = [(i, f"{generate_text(0, 4)} {i:03d}") for i in range(81)]
    groups = get_groups_by_line(spark, [lines[:40], lines[40:80], lines[80:]], 5)
    assert min(set.intersection(*(groups[i] for i, _ in lines))) < 0


def test_lines_sharing_only_a_phrase_are_not_candidates(spark):
    lines = [
        (
            i,
            generate_text(i, 40)[:200]
            + generate_text(1_000 + i // 4, 9)[:45]
            + generate_text(2_000 + i, 50)[:230],
        )
        for i in range(400)
    ]
    assert len(get_groups_by_line(spark, [lines], 5)) <= 4


def test_segment_over_comparison_limit_groups_all_its_lines(spark, monkeypatch):
    monkeypatch.setattr(segment_index, "_MAX_COMPARED", 3)
    lines = [
        (i, generate_text(0, 9)[:45] + generate_text(i + 1, 90)[:430]) for i in range(6)
    ]
    groups = get_groups_by_line(spark, [lines], 5)
    assert set.intersection(*(groups[i] for i, _ in lines))


def test_pass_size_is_bounded_for_skewed_line_lengths():
    chars_by_class = {14: 10, 15: 60, 17: 50, 20: 950, 21: 5, 30: 90}
    passes = edit_join._plan_passes(chars_by_class, 100)
    assert max(p.n_chars for p in passes) <= 100
    for class_no in chars_by_class:
        class_passes = [p for p in passes if p.first_class <= class_no <= p.last_class]
        assert [p.part for p in class_passes] == [*range(class_passes[0].n_parts)]


def test_same_length_lines_are_indexed_and_searched_in_multiple_passes(
    spark, docs_of, monkeypatch
):
    monkeypatch.setattr(edit_join, "_LEAST_CHARS_AT_ONCE", 12_000)
    rng, actual = random.Random(0), {}
    base_lines = [generate_text(i, 60)[:280] for i in range(30)]
    texts = {
        i: apply_random_edits(line, rng.randint(1, 14), rng)
        for i, line in enumerate(base_lines * 4)
    }

    def run():
        actual.update(
            drop_repeated_lines(docs_of(texts.items()))
            .select("doc_id", "text")
            .collect()
        )

    assert "pmod(xxhash64(cell" in capture_executed_plans(spark, run)
    assert actual == brute_force_dedup(texts) and 30 < len(set(actual.values())) < 100


def test_index_partition_count_depends_on_text_size_not_file_count(spark, monkeypatch):
    rows = [(i, f"{generate_text(i // 2, 30)[:99]}{i % 2}", 100, i) for i in range(24)]
    schema = "line_no bigint, line string, length int, place int"
    lines_df = scratch_table(spark.createDataFrame(rows, schema).repartition(12))
    partition_counts = []

    def record_partition_count(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return meetings(df, *args)

    monkeypatch.setattr(edit_join, "meetings", record_partition_count)
    near_duplicates_df = edit_join.find_near_duplicate_lines(lines_df, 5)
    assert {row.line_no for row in near_duplicates_df.collect()} == {*range(1, 24, 2)}
    assert partition_counts == [1]


def test_many_paragraphs_sharing_a_passage_skip_per_character_ngram_search(
    docs_of, monkeypatch
):
    monkeypatch.setattr(edit_join, "_by_rare_grams", None)
    texts = {
        i: generate_text(i, 40)[:200] + generate_text(99, 60)[:270] for i in range(40)
    }
    texts |= {
        40 + i: apply_random_edits(texts[i], 20, random.Random(i))
        for i in range(0, 40, 3)
    }
    result = drop_repeated_lines(docs_of(texts.items()), crowded_lines=16)
    assert dict(result.select("doc_id", "text").collect()) == brute_force_dedup(texts)


def test_length_class_expression_matches_class_length_bounds(spark):
    classes_df = spark.range(1, 1_100).select("id", edit_join._class_no(col("id")))
    assert all(
        get_length_class(length) == class_no
        for length, class_no in classes_df.collect()
    )


def test_removes_only_true_duplicates_of_frequent_line_and_template(
    docs_of, either_join
):
    notice = "This page was printed from the archive"
    texts = {
        i: f"{notice}\n{notice} {generate_text(i, 3)}\n{generate_text(i, 9)}"
        for i in range(300)
    }
    texts[300] = f"{notice}!\n{notice} {generate_text(7, 3)}s\n{generate_text(300, 9)}"
    result = drop_repeated_lines(docs_of(texts.items()), crowded_lines=32)
    assert dict(result.select("doc_id", "text").collect()) == brute_force_dedup(texts)


@pytest.mark.parametrize(("percent", "crowded_lines"), [(5, 2_048), (5, 3), (10, 3)])
def test_join_finds_all_near_duplicates_even_with_hot_keys(
    docs_of, percent, crowded_lines
):
    rng = random.Random(percent)
    base_lines = [generate_text(i, 3 + i % 9) for i in range(12)] + [
        "ab" * 11,
        "short",
        "",
        "  ",
    ]

    def generate_document():
        lines = (
            apply_random_edits(rng.choice(base_lines), rng.randint(0, 4), rng)
            for _ in range(6)
        )
        return "\n".join(
            [*lines, f"Posted by user {rng.randrange(10**4)} in the general forum"]
        )

    texts = {i: generate_document() for i in range(80)}
    result = drop_repeated_lines(
        docs_of(texts.items()), percent, crowded_lines=crowded_lines
    )
    expected = brute_force_dedup(texts, percent)
    assert expected != brute_force_dedup(texts, percent - 2)
    assert dict(result.select("doc_id", "text").collect()) == expected


def test_removes_paragraph_with_one_changed_word(docs_of):
    halves = [(generate_text(n, n), generate_text(n + 1, n)) for n in (20, 60, 400)]
    first, second = (
        "\n".join(f"{head} {word} {tail}" for head, tail in halves)
        for word in ("north", "seaside")
    )
    result = drop_repeated_lines(docs_of([(1, first), (2, second)]))
    assert dict(result.select("doc_id", "text").collect()) == {1: first, 2: ""}


def test_edit_threshold_scales_with_longer_line(docs_of, monkeypatch):
    monkeypatch.setattr(edit_join, "_CHARS_PER_BUCKET", 12_000)
    rng, texts = random.Random(0), {}
    for doc_id, length in enumerate(
        [*range(54, 140), *range(140, 800, 7), 1_023, 2_050] * 4
    ):
        line = rng.choices("abcdefghé😀", k=length)
        edited = line[:]
        n_edits = length // 20 + rng.randint(0, 1)
        evenly_spaced = range(0, length, length // n_edits)
        positions = rng.choice(
            [evenly_spaced, range(n_edits), range(length - n_edits, length)]
        )
        edit_templates = rng.choice([[""], ["X"], ["X{}"], ["", "X", "X{}"]])
        for pos in rng.sample(positions, n_edits):
            edited[pos] = rng.choice(edit_templates).format(line[pos])
        texts[doc_id] = "\n".join(rng.sample(["".join(line), "".join(edited)], 2))
    expected = brute_force_dedup(texts)
    assert {text.count("\n") for text in expected.values()} == {0, 1}
    result = drop_repeated_lines(docs_of(texts.items()))
    assert dict(result.select("doc_id", "text").collect()) == expected


def test_handles_edge_case_rows_and_long_lines(docs_of, either_join):
    long_line = generate_text(1, 20_000)
    rows = [
        *EDGE_CASE_DOCS,
        (0, long_line),
        (9, f"x{long_line}y\n one\r\nnew\nnew"),
        (None, "one"),
    ]
    docs = with_conflicting_columns(docs_of(rows))
    result = drop_repeated_lines(docs)
    assert result.columns == [*docs.columns, "n_removed_lines"]
    expected = [(*row[:2], 0) for row in rows[:-2]] + [(9, "new", 3), (None, "", 1)]
    assert to_multiset(result, "doc_id", "text", "n_removed_lines") == Counter(expected)


def test_handles_empty_input_and_rejects_invalid_edit_percent(docs_of):
    assert drop_repeated_lines(docs_of([])).collect() == []
    with pytest.raises(ValueError):
        drop_repeated_lines(docs_of([]), edit_percent=11)


def test_sample_corpus_matches_brute_force_dedup(spark, sample_dir, sample_texts):
    actual = {}

    def run():
        result = documents_without_repeated_lines(spark, sample_dir)
        actual.update(result.select("doc_id", "text").collect())

    plans = capture_executed_plans(spark, run)
    assert "Scan parquet" in plans
    assert not any(
        operator in plans for operator in ("BatchEvalPython", "Cartesian", "NestedLoop")
    )
    assert actual == brute_force_dedup(sample_texts)
