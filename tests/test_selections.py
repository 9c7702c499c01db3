"""Tests for matching against rule tables, watchlists and allowlists of any size."""

import random
import re
from collections import Counter
from fnmatch import fnmatchcase

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from citydesk.operators import bloom
from citydesk.operators.rule_index import RuleIndex
from citydesk.plans.charts import sql as charts_sql
from citydesk.plans.charts.trends import incident_trend
from citydesk.plans.ingest import sql as ingest_sql
from citydesk.plans.ingest.loads import incremental_monthly_counts
from citydesk.plans.maps import sql as maps_sql
from citydesk.plans.maps.dated import publish_maps_by_date
from citydesk.plans.maps.points import service_request_points
from citydesk.plans.quality.vocabulary import topic_rule_audit
from citydesk.plans.records.exports import tag_topics
from citydesk.plans.records.selections import (
    export_topic_closures,
    match_address_watchlist,
)
from citydesk.plans.records.sql import TOPIC_TAGS
from citydesk.sources.tables import MAX_CONFIGURATION_ROWS
from citydesk.streaming import sql as streaming_sql
from citydesk.streaming.counts import stream_monthly_counts, stream_rolling_day_counts
from citydesk.streaming.incidents import stream_recent_points
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    RULES,
    assert_same_table,
    at,
    make_closure,
    capture_executed_plans,
    get_final_plan,
    query,
    request,
    rows,
    make_topic_rule,
    write_table,
)


def matches_like_pattern(value, pattern):
    escaped = re.sub(r"[*?\[]", r"[\g<0>]", pattern)
    return fnmatchcase(value, escaped.replace("%", "*").replace("_", "?"))


@pytest.mark.parametrize("broadcast_bytes", [-1, 10**8])
def test_rule_index_matches_brute_force_on_edge_cases(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("citydesk.operators.joins.MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)

    def make_random_text():
        return "".join(rng.choices("aaaabb%_\\.[$\n😀", k=rng.choice([0, 1, 2, 4, 14])))

    def make_random_pattern(value):
        return "".join(
            rng.choices([char, "_", "%", ""], [20, 2, 2, 1])[0] for char in value
        )

    records = [
        (
            i,
            rng.choice([make_random_text(), make_random_text(), None]),
            make_random_text(),
        )
        for i in range(150)
    ]
    records += [records[0]] * 3 + [(150, "a" * 50_000, "ab" * 9)]
    rules = [
        (
            i // 2,
            rng.random() < 0.8,
            *(rng.choice([None, make_random_pattern(x or "")]) for x in texts),
        )
        for i, (_, *texts) in enumerate(rng.choices(records[:150], k=600))
    ]
    rules += [(None, True, "%a" * 30 + "%", None), (-1, True, "%a" * 30 + "%b", None)]
    records_df = spark.createDataFrame(records, "id int, values string, gram string")
    rules_df = spark.createDataFrame(
        rules, "name int, is_like boolean, x string, y string"
    )
    match_columns = {"x": col("values"), "y": col("gram")}
    matches_df = RuleIndex(
        records_df, rules_df, match_columns, "name", col("is_like")
    ).pairs()

    def matches_condition(value, condition, is_like):
        if condition is None or value is None:
            return condition is None
        return matches_like_pattern(value, condition) if is_like else value == condition

    assert Counter(map(tuple, matches_df.collect())) == Counter(
        (record_id, a, b, name)
        for record_id, a, b in records
        for name in {
            name
            for name, is_like, x, y in rules
            if matches_condition(a, x, is_like) and matches_condition(b, y, is_like)
        }
    )


def test_fifty_thousand_rules_need_no_collect_or_cross_join(spark, input_of):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3_000)]
    templates = ["{0} {1}", "{0}%", "%{0}", "%{0}_{1}%", "_{0}%"]
    rules = [
        make_topic_rule(
            f"topic {i % 20_000}",
            template.format(*rng.sample(words, 2)),
            is_pattern="%" in template,
        )
        | {"agency": rng.choice([None, "A"])}
        for i, template in enumerate(rng.choices(templates, k=50_000))
    ]
    requests = [
        request("2025-11-09", " ".join(rng.sample(words, 2)), agency_responsible=agency)
        for agency in rng.choices("AB", k=300)
    ]
    input_dir = input_of(service_requests=requests, topic_rules=rules)
    results = []
    plans = capture_executed_plans(
        spark, lambda: results.append(tag_topics(spark, input_dir).toArrow())
    )
    assert (
        not re.search("Cartesian|NestedLoop|Python", plans)
        and results[0].num_rows > 1_000
    )
    assert_same_table(results[0], query(TOPIC_TAGS, input_dir))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (service_request_points, maps_sql.SERVICE_REQUEST_POINTS),
        (incident_trend, charts_sql.INCIDENT_TREND),
    ],
    ids=["maps", "charts"],
)
def test_products_built_with_rule_index_match_sql(
    spark, odd_dir, monkeypatch, job, statement
):
    monkeypatch.setattr("citydesk.sources.tables.MAX_COMPILED_RULES", 0)
    assert_same_table(job(spark, odd_dir).toArrow(), query(statement, odd_dir))


STREAM_RESULT_QUERIES = {
    stream_monthly_counts: streaming_sql.MONTHLY_COUNTS,
    stream_rolling_day_counts: streaming_sql.ROLLING_DAY_COUNTS,
    stream_recent_points: streaming_sql.RECENT_POINTS,
    incremental_monthly_counts: ingest_sql.DISTINCT_MONTHLY_COUNTS,
    publish_maps_by_date: maps_sql.LATEST_POINTS,
}


@pytest.mark.parametrize("job", STREAM_RESULT_QUERIES)
def test_streaming_and_incremental_jobs_handle_rules_above_compile_limit(
    spark, input_of, job
):
    tables = generate_edge_case_tables()
    unused_rules = [
        make_topic_rule("graffiti", f"Tag {i}")
        for i in range(MAX_CONFIGURATION_ROWS + 1)
    ]
    input_dir = input_of(
        **tables | {"topic_rules": [*unused_rules, *tables["topic_rules"]]}
    )
    assert_same_table(
        job(spark, input_dir).toArrow(), query(STREAM_RESULT_QUERIES[job], input_dir)
    )


def test_new_indexed_rule_applies_to_earlier_batches(
    spark, input_of, tmp_path, output, monkeypatch
):
    monkeypatch.setattr("citydesk.sources.tables.MAX_COMPILED_RULES", 0)

    def run_batch(file_name, requests, rules):
        write_table(
            tmp_path / "service_requests.parquet" / file_name,
            "service_requests",
            requests,
        )
        input_dir = input_of(topic_rules=rules)
        return rows(
            stream_monthly_counts(spark, input_dir, output, stream_dir=str(tmp_path))
        )

    first_batch = [
        request("2025-01-05"),
        *[request("2025-01-06", "Tagging")] * 2,
        request("2025-02-01"),
    ]
    assert run_batch("1.parquet", first_batch, RULES) == [("graffiti", 2025, 1, 1)]
    extended_rules = [*RULES, make_topic_rule("graffiti", "Tagging")]
    assert run_batch("2.parquet", [request("2025-02-02")], extended_rules) == [
        ("graffiti", 2025, 1, 3)
    ]


def test_matches_addresses_against_watchlist_in_input_dir(spark, input_of):
    duplicate_request = request(None, id=1, address="12 Émile st, SF")
    other_requests = [
        request(None, id=2, address="112 ÉMILE"),
        request(None, id=3, address=None),
    ]
    input_dir = input_of(
        service_requests=[duplicate_request, duplicate_request, *other_requests]
    )
    patterns = ["12_émile%", "12_ÉMILE%", "% EMILE %", "%1%", None]
    pq.write_table(
        pa.table({"pattern": patterns}), f"{input_dir}/address_watchlist.parquet"
    )
    assert rows(
        match_address_watchlist(spark, input_dir), "pattern", "service_request_id"
    ) == [("%1%", 1), ("%1%", 1), ("%1%", 2), ("12_ÉMILE%", 1), ("12_ÉMILE%", 1)]


def test_audit_finds_unused_and_redundant_rules(spark, input_of):
    rules = [
        make_topic_rule("a", "Graffiti%", is_pattern=True),
        make_topic_rule("b", "Graffiti"),
        make_topic_rule("c", "Grafiti"),
    ]
    requests = [
        request(None, name)
        for name in ("Graffiti", "Graffiti", "Graffiti Public", None)
    ]
    audit_df = topic_rule_audit(
        spark, input_of(service_requests=requests, topic_rules=rules)
    )
    assert rows(audit_df, "topic", "n_rows", "n_own_rows") == [
        ("a", 3, 1),
        ("b", 2, 0),
        ("c", 0, 0),
    ]


def test_bloom_filter_drops_most_unmatched_rows_before_shuffle(spark):
    log_df = spark.range(200_000)
    allowlist_df = spark.range(0, 200_000, 10)
    assert (
        20_000
        <= bloom.apply_bloom_filter(log_df, allowlist_df, ["id"]).count()
        < 22_000
    )
    plan = get_final_plan(bloom.filter_by_allowlist(log_df, allowlist_df, ["id"]))
    assert re.search(
        r"(?s)SortMergeJoin.*?Exchange hashpartitioning.*?BroadcastHashJoin", plan
    )


def test_allowlist_result_is_exact_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_WORDS", 2)
    entries = [(1, "a"), (1, "a"), (-5, "b"), (None, "c")]
    log_df = spark.createDataFrame(entries, "id bigint, word string")
    allowlist_df = spark.createDataFrame(
        [(key,) for key in [None, 1, *range(500)]], "id int"
    )
    assert rows(bloom.filter_by_allowlist(log_df, allowlist_df, ["id"])) == [
        (1, "a"),
        (1, "a"),
    ]


def test_closure_export_uses_latest_request_version_and_overwrites_on_rerun(
    spark, input_of, output
):
    input_dir = input_of(
        service_requests=[
            request(None, id=1, loaded="2025-11-01"),
            request(None, "Tree Maintenance", id=1),
            request(None, "Tree Maintenance", id=2, loaded="2025-11-01"),
            *[request(None, id=2)] * 2,
            request(None, id=3, loaded="2025-11-01"),
            request(None, None, id=3),
        ],
        request_closures=[
            make_closure(request_id, None) for request_id in (1, 2, 2, 3, 4)
        ]
        + [make_closure(2, "2099-01-01")],
        topic_rules=[*RULES, make_topic_rule("graffiti", "G%", is_pattern=True)],
    )
    export_df = export_topic_closures(spark, input_dir, output)
    assert rows(export_df) == [(2, None), (2, None), (2, at("2099-01-01"))]
    export_topic_closures(spark, input_dir, output, topic="trees")
    stored_df = spark.read.parquet(f"{output}/export_topic_closures")
    assert rows(stored_df, *export_df.columns) == [(1, None)]
