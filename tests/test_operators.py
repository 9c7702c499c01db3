"""Tests comparing operators with brute-force results on skewed, multi-partition inputs."""

import math
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, count, floor, lit, spark_partition_id

from citydesk.functions.geo import (
    EARTH_RADIUS_METRES,
    METRES_PER_DEGREE,
    ProximityThreshold,
)
from citydesk.operators import ordering
from citydesk.operators.batches import split_by_arrival_time
from citydesk.operators.components import connected_components
from citydesk.operators.episodes import sessionize
from citydesk.operators.frames import create_literal_table
from citydesk.operators.joins import join_summary, exclude_ids
from citydesk.operators.linkage import link_events
from citydesk.operators.nearby import count_nearby
from citydesk.operators.quantiles import exact_quantiles
from citydesk.settings import MAP_BOUNDS
from citydesk.storage import materialize
from tests.support import LATITUDE, LONGITUDE, get_final_plan, rows, settings

HOUR = timedelta(hours=1)
NOON = datetime(2025, 3, 8, 12)
EVENT_COLUMNS = {
    "id": "bigint",
    "time": "timestamp_ntz",
    "latitude": "double",
    "longitude": "double",
}


@pytest.fixture
def table(spark):
    """Yield a factory for multi-partition DataFrames, with AQE partition coalescing disabled."""

    def create_df(values, schema):
        literal_rows = [
            tuple(str(v) if isinstance(v, datetime) else v for v in row)
            for row in values
        ]
        return create_literal_table(spark, literal_rows, schema).repartition(7)

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield create_df


def generate_skewed_pairs(n_rows=600):
    rng = Random(2)
    keys = ["hot"] * 5 + list("abcde")
    return [
        (rng.choice(keys), rng.choice([1, rng.randint(1, 60)])) for _ in range(n_rows)
    ]


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def is_near(a, b, metres):
    """Return whether two events are within one hour and `metres` of each other.

    Distance is derived from the chord length, so this check shares no formula with the operators.
    """

    def to_unit_vector(event):
        lat, lon = map(math.radians, event[2:])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    central_angle = 2 * math.asin(math.dist(to_unit_vector(a), to_unit_vector(b)) / 2)
    return abs(a[1] - b[1]) <= HOUR and central_angle * EARTH_RADIUS_METRES <= metres


def generate_clustered_events(rng, ids, spread, hours):
    """Generate events at one hotspot, a few other fixed locations, and random nearby points."""

    def sample_location():
        return rng.gauss(LATITUDE, spread), rng.gauss(LONGITUDE, spread)

    fixed_locations = [(LATITUDE, LONGITUDE)] * 5 + [
        sample_location() for _ in range(5)
    ]
    return [
        (
            id,
            NOON
            + timedelta(minutes=10 * rng.randrange(6 * hours), microseconds=id % 2),
            *rng.choice([rng.choice(fixed_locations), sample_location()]),
        )
        for id in ids
    ]


def test_positions_are_contiguous_and_duplicates_span_partitions(table):
    values = generate_skewed_pairs()
    numbered_df = ordering.with_position(
        table(values, {"key": "string", "v": "int"}), ["key", "v"]
    )
    expected = [
        (position, *row) for position, row in enumerate(sorted(values), start=1)
    ]
    assert rows(numbered_df, "position", "key", "v") == expected
    partition_ids_df = (
        numbered_df.where("key = 'hot' AND v = 1")
        .select(spark_partition_id())
        .distinct()
    )
    assert partition_ids_df.count() > 1


def test_positions_are_stable_after_shuffle_output_loss(spark, table):
    values = [(key, i) for i, (key, _) in enumerate(generate_skewed_pairs())]
    numbered_df = ordering.with_position(
        table(values, {"key": "string", "no": "int"}), ["key"]
    )
    rows_before = rows(numbered_df)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert rows(numbered_df) == rows_before
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_consecutive_pairs_cross_partitions_but_not_keys(table):
    values = [(key, i) for i, (key, _) in enumerate(generate_skewed_pairs())]
    result_df = ordering.pair_with_previous_row(
        table(values, {"key": "string", "no": "int"}), ["key"], ["no"], {"before": "no"}
    )
    expected = [(*b, a[1]) for a, b in pairwise(sorted(values)) if a[0] == b[0]]
    assert rows(result_df, "key", "no", "before") == expected


def test_top_per_group(table):
    values = sorted(set(generate_skewed_pairs()))
    result_df = ordering.top_per_group(
        table(values, {"key": "string", "v": "int"}), ["key"], ["v"], 3
    )
    ranked_rows = [
        (key, v, sum(k == key and other <= v for k, other in values))
        for key, v in values
    ]
    assert rows(result_df) == [row for row in ranked_rows if row[2] <= 3]


def test_ties_share_rank_when_ranking_across_buckets(table):
    values = generate_skewed_pairs()
    input_df = table(values, {"key": "string", "v": "int"})
    result_df = ordering.with_rank(input_df, ["key"], "v", floor(col("v") / 8), "rank")
    expected = [
        (key, v, 1 + sum(k == key and other > v for k, other in values))
        for key, v in values
    ]
    assert rows(result_df) == sorted(expected)


def test_exact_quantiles_interpolate_like_numpy(table):
    values = generate_skewed_pairs(97) + [("one", 5), ("one", None), ("none", None)]
    result_df = exact_quantiles(
        table(values, {"key": "string", "v": "int"}), ["key"], "v", q=0.9
    )
    for key, n_rows, quantile in rows(result_df, "key", "n_rows", "q"):
        group_values = [v for k, v in values if k == key]
        non_null = [v for v in group_values if v is not None]
        assert n_rows == len(group_values)
        assert quantile == (
            pytest.approx(np.quantile(non_null, 0.9)) if non_null else None
        )


def test_sessionize_gap_threshold_is_inclusive(table):
    offsets = [
        0 * HOUR,
        0 * HOUR,
        24 * HOUR,
        48 * HOUR,
        72 * HOUR + timedelta(microseconds=1),
    ]
    events_df = table(
        [("a", NOON + offset) for offset in offsets],
        {"key": "string", "t": "timestamp_ntz"},
    )
    result_df = sessionize(events_df, ["key"], "t", 24 * HOUR, n=count("*"))
    assert rows(result_df, "started_at", "ended_at", "n") == [
        (NOON, NOON + offsets[3], 4),
        (NOON + offsets[4], NOON + offsets[4], 1),
    ]


def test_arrival_ranges_cover_every_row_once_in_order(table):
    times = [(None,), *[(NOON + i // 3 * HOUR,) for i in range(60)]]
    history_df = table(times, {"t": "timestamp_ntz"})
    batches = [
        rows(history_df.where(in_range))
        for in_range in split_by_arrival_time(history_df, "t", 3)
    ]
    assert len(batches) == 3
    assert [row for batch in batches for row in batch] == times


@pytest.mark.parametrize(
    ("n_unwanted", "join"), [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]
)
def test_ids_are_broadcast_only_up_to_threshold(spark, monkeypatch, n_unwanted, join):
    monkeypatch.setattr("citydesk.operators.joins.MAX_BROADCAST_IDS", 10)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = exclude_ids(spark.range(20), spark.range(n_unwanted), "id")
        assert join in get_final_plan(filtered_df)
    assert rows(filtered_df) == [(id,) for id in range(n_unwanted, 20)]


def test_join_summary_uses_skew_join_for_hot_key(spark):
    skewed_df = spark.range(0, 60000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS key", "id"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_final_plan(joined_df)


@pytest.mark.parametrize("edges_per_task", [100, 10_000])
def test_connected_components_of_chain_star_and_random_edges(table, edges_per_task):
    rng = Random(3)
    edges = list(pairwise(rng.sample(range(-200, 0), 200)))
    edges += [(1000, leaf) for leaf in range(1001, 1200)] + [(7000, 7000)]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(120)]
    edges_df = table(edges, {"a": "bigint", "b": "bigint"})
    actual = dict(rows(connected_components(edges_df, edges_per_task)))
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {node: expected[component] for node, component in actual.items()} == expected
    assert len(set(actual.values())) == len(set(expected.values()))


def test_count_nearby_matches_brute_force(table):
    rng = Random(4)
    query_points = generate_clustered_events(rng, range(300), spread=0.001, hours=16)
    events = generate_clustered_events(
        rng, [*range(500), *rng.choices(range(40), k=200)], 0.001, hours=16
    )
    events += events[:50]
    result_df = count_nearby(
        table(query_points, EVENT_COLUMNS),
        table(events, EVENT_COLUMNS),
        ProximityThreshold(MAP_BOUNDS, 100, HOUR),
    )
    expected = []
    for point in query_points:
        nearby_events = [event for event in events if is_near(point, event, 100)]
        earliest_time = min((event[1] for event in nearby_events), default=None)
        expected.append(
            (point[0], len({event[0] for event in nearby_events}), earliest_time)
        )
    assert rows(result_df, "id", "n_nearby", "first_nearby") == expected


def test_count_nearby_materialized_rows_scale_linearly_with_density(table, monkeypatch):
    materialized_counts = []

    def count_and_materialize(df):
        materialized_counts.append(df.count())
        return materialize(df)

    monkeypatch.setattr("citydesk.operators.nearby.materialize", count_and_materialize)
    for n_rows in (100, 1_000):
        query_points, events = (
            generate_clustered_events(Random(seed), range(n_rows), 0.0005, hours=2)
            for seed in (1, 2)
        )
        materialized_counts.clear()
        result_df = count_nearby(
            table(query_points, EVENT_COLUMNS),
            table(events, EVENT_COLUMNS),
            ProximityThreshold(MAP_BOUNDS, 100, HOUR),
        )
        expected = [
            (point[0], sum(is_near(point, event, 100) for event in events))
            for point in query_points
        ]
        assert rows(result_df, "id", "n_nearby") == expected
        assert sum(materialized_counts) <= 2 * n_rows < sum(n for _, n in expected) / 10


def collect_linked_events(table, events):
    events_df = table(events, EVENT_COLUMNS).withColumn("kind", lit("one"))
    return rows(link_events(events_df, ProximityThreshold(MAP_BOUNDS, 50, HOUR)))


def test_link_events_matches_brute_force(table):
    events = generate_clustered_events(Random(5), range(700), spread=0.0007, hours=150)
    edges = [
        (a[0], b[0]) for a in events for b in events if a < b and is_near(a, b, 50)
    ]
    cluster_ids = find_connected_components(range(700), edges)
    sizes = Counter(cluster_ids.values())
    assert 50 < len(sizes) < 600
    assert collect_linked_events(table, events) == [
        (id, cluster_ids[id], sizes[cluster_ids[id]]) for id in range(700)
    ]


@pytest.mark.parametrize(
    ("metres", "wait", "n_clusters"),
    [(49.9, HOUR, 1), (50.1, 0 * HOUR, 40), (0, HOUR + timedelta(microseconds=1), 40)],
)
def test_events_link_transitively_only_within_distance_and_time_thresholds(
    table, metres, wait, n_clusters
):
    lat_step = metres / METRES_PER_DEGREE
    events = [
        (i, NOON - i * wait, LATITUDE + i * lat_step, LONGITUDE) for i in range(40)
    ]
    assert (
        len({cluster for _, cluster, _ in collect_linked_events(table, events)})
        == n_clusters
    )
