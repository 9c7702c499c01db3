import math
from collections import Counter
from statistics import median

import duckdb
import numpy as np
import pytest

from citydesk.llm.quality import (
    MEASURES,
    SIGNALS,
    QualityRules,
    fit_fences,
    evaluate_quality,
    sketch_signals,
)
from citydesk.llm.queries import document_quality, read_table
from citydesk.llm.sql import DOCUMENT_METRICS
from tests.llm.support import (
    EDGE_CASE_DOCS,
    to_multiset,
    generate_text,
    with_conflicting_columns,
)
from tests.support import capture_executed_plans


def generate_text_with_asterisks(seed):
    return generate_text(seed, 120).replace(" ", "** ")


def test_metrics_match_hand_computed_values(docs_of):
    cases = {
        None: (0, 0, 0, 0, 0, True),
        "a b c d e": (5, 5, 0, 0, 0, True),
        "x x x x x x": (6, 6, 0, 0, 6, True),
        "a b c d e f Z a b c d e f": (13, 13, 0, 0, 12, True),
        "é😀#\n\n \n \né😀#\né😀# \n<b>": (4, 12, 5, 1, 0, True),
        f"a b c d e {generate_text(1, 40)} a b c d e": (
            50,
            10 + len(generate_text(1, 40)) - 39,
            0,
            0,
            10,
            False,
        ),
        f"a b c d e {generate_text(1, 39)} a b c d e": (
            49,
            10 + len(generate_text(1, 39)) - 38,
            0,
            0,
            10,
            True,
        ),
        "la " * 200_000: (200_000, 400_000, 0, 0, 200_000, True),
    }
    quality_df = evaluate_quality(docs_of(enumerate(cases))).select(
        "text", *MEASURES, "base_failed"
    )
    assert {row[0]: row[1:] for row in quality_df.collect()} == cases


def test_fences_are_fitted_per_source_with_language_fallback(docs_of, either_join):
    rows = [(i, generate_text(i, 120), "en", "news") for i in range(300)]
    rows += [
        (i, generate_text_with_asterisks(i), "en", "wiki") for i in range(300, 400)
    ]
    rows += [(i, generate_text_with_asterisks(i), None, None) for i in range(400, 500)]
    groups = [
        ("en", "news"),
        ("en", "wiki"),
        ("en", "rare"),
        (None, "rare"),
        ("xx", "rare"),
    ]
    rows += [
        (1_000 + i, generate_text_with_asterisks(0), *group)
        for i, group in enumerate(groups)
    ]
    rejected = evaluate_quality(docs_of(rows)).where("NOT kept").collect()
    assert sorted(row.doc_id for row in rejected) == [1_000, 1_002, 1_004]
    assert all("symbols" in row.outlying and not row.base_failed for row in rejected)


def test_fences_change_smoothly_with_source_size(docs_of):
    sizes = (9, 10, 99, 100)
    rows = [(i, generate_text(i, 120), "en", "news") for i in range(300)]
    rows += [
        (0, generate_text_with_asterisks(0), "en", str(size))
        for size in sizes
        for _ in range(size)
    ]
    fences = fit_fences(sketch_signals(docs_of(rows))).collect()
    medians = {row.source: row.fences["symbols"].median for row in fences}
    assert (
        0 < medians["10"] - medians["9"] < 0.08
        and 0 < medians["100"] - medians["99"] < 0.001
    )
    assert medians["99"] == pytest.approx(2 * 119 / 120, rel=0.015)


def test_filter_decisions_match_exact_quantiles(docs_of):
    rng = np.random.default_rng(0)
    sources = {("en", "a"): (300, 10), ("en", "b"): (12, 80), ("de", "a"): (60, 30)}
    symbol_counts = [
        (group, int(median_count * rng.lognormal(0, 1.2)))
        for group, (size, median_count) in sources.items()
        for _ in range(size)
    ]

    def compute_upper_fence(group):
        fence = None
        for depth in range(3):
            values = [
                n / 100 for other, n in symbol_counts if other[:depth] == group[:depth]
            ]
            q1, q2, q3 = np.quantile(values, [0.25, 0.5, 0.75], method="inverted_cdf")
            raw_fence = q2 + 8 * max(min(q2 - q1, q3 - q2), 0.02)
            fence = (
                raw_fence
                if fence is None
                else raw_fence + (fence - raw_fence) * 0.5 ** (len(values) / 10)
            )
        return fence

    rows = [
        (i, generate_text(i, 100) + "#" * n, *group)
        for i, (group, n) in enumerate(symbol_counts)
    ]
    quality_df = evaluate_quality(docs_of(rows), QualityRules(signals=SIGNALS[:1]))
    fences = {group: compute_upper_fence(group) for group in sources}
    kept_by_id = dict(quality_df.select("doc_id", "kept").collect())
    confusion_matrix = Counter(
        (n / 100 <= fences[group], kept_by_id[i])
        for i, (group, n) in enumerate(symbol_counts)
        if not math.isclose(n / 100, fences[group], rel_tol=0.05)
    )
    assert (
        set(confusion_matrix) == {(True, True), (False, False)}
        and confusion_matrix.total() > 360
    )


def test_sketches_merge_exactly_and_approximate_quantiles(docs_of):
    rows = [(i, "w" * (1 + i % 37) + " x") for i in range(201)]
    partial_sketches = sketch_signals(docs_of(rows[:70])).union(
        sketch_signals(docs_of(rows[70:]))
    )
    merged, single_pass = (
        fit_fences(df).first()
        for df in (partial_sketches, sketch_signals(docs_of(rows)))
    )
    assert merged == single_pass
    exact_median = median((len(text) - 1) / 2 for _, text in rows)
    assert single_pass.fences["word_length"].median == pytest.approx(
        exact_median, rel=0.0101
    )


def test_rejects_low_quality_batch_using_historical_sketches(docs_of):
    history = sketch_signals(docs_of((i, generate_text(i, 120)) for i in range(20)))
    assert (
        not evaluate_quality(
            docs_of([(1, generate_text_with_asterisks(1))]), earlier_sketches=history
        )
        .first()
        .kept
    )


def test_handles_edge_case_rows_and_empty_table(docs_of):
    quality_df = evaluate_quality(with_conflicting_columns(docs_of(EDGE_CASE_DOCS)))
    expected = Counter((row[0], row[0] == 6, "mine", "mine") for row in EDGE_CASE_DOCS)
    assert to_multiset(quality_df, "doc_id", "kept", "fences", "measured") == expected
    assert evaluate_quality(docs_of([])).collect() == []


def test_sample_corpus_matches_sql_and_labels_without_python_udfs(spark, sample_dir):
    rows = []
    plans = capture_executed_plans(
        spark, lambda: rows.extend(document_quality(spark, sample_dir).collect())
    )
    assert "Scan parquet" in plans and "Python" not in plans and "Arrow" not in plans
    conn = duckdb.connect()
    conn.register("documents", read_table(spark, sample_dir, "documents").toArrow())
    assert Counter(row[:7] for row in rows) == Counter(
        conn.sql(DOCUMENT_METRICS).fetchall()
    )

    labels = dict(
        read_table(spark, sample_dir, "labels").select("doc_id", "quality").collect()
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
