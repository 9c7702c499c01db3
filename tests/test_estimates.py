"""Validate sketches, samples and models against exact results and held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest

from citydesk.functions.sql import incident_topics, is_located, is_in_map_bounds
from citydesk.plans.charts.forecast import forecast_monthly_requests
from citydesk.plans.housing.national import metro_price_trend_fit
from citydesk.plans.housing.sql import ALL_METRO_ROLLING_SERIES
from citydesk.plans.maps.tooltips import all_product_tooltips
from citydesk.plans.records import sql
from citydesk.plans.records.addresses import (
    approx_distinct_addresses,
    approx_frequent_addresses,
)
from citydesk.plans.records.permits import approx_permit_cost_quantiles
from citydesk.plans.spatial.neighbours import predict_neighborhood
from citydesk.plans.spatial.overviews import map_cluster_centers, map_point_sample
from tests.support import (
    LATITUDE,
    LONGITUDE,
    RULES,
    incident,
    make_permit,
    point,
    query,
    request,
    rows,
    to_tuples,
    write_tables,
)


def generate_high_cardinality_tables():
    """Generate tables with too many distinct values for any sketch or sample to retain in full."""
    rng = Random(6)
    addresses = [f"{i} Elm St" for i in range(60_000)]
    addresses += [f"{i} Oak St" for i in range(1, 25) for _ in range(10 * i)]
    days = [datetime(2018, 1, 1) + timedelta(days=i**2 // 9000) for i in range(5000)]
    return {
        "service_requests": [
            request("2025-01-01", address=address) for address in addresses
        ],
        "permits": [
            make_permit("2025-01-01", estimated_cost=f"{rng.lognormvariate(9, 2):.2f}")
            for _ in range(60_000)
        ],
        "incidents": [
            incident(
                day,
                latitude=rng.uniform(37.72, 37.8),
                longitude=rng.gauss(LONGITUDE, 0.02),
            )
            for day in days
        ],
        "topic_rules": RULES,
    }


@pytest.fixture(scope="module")
def crowded():
    return generate_high_cardinality_tables()


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory, crowded):
    return write_tables(tmp_path_factory.mktemp("crowded"), **crowded)


@pytest.fixture(params=["sample_dir", "odd_dir", "crowded_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "job",
    [
        approx_distinct_addresses,
        approx_frequent_addresses,
        approx_permit_cost_quantiles,
        map_point_sample,
        map_cluster_centers,
        predict_neighborhood,
        forecast_monthly_requests,
        metro_price_trend_fit,
        all_product_tooltips,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_distinct_address_estimates_are_within_five_percent(spark, tables):
    exact = sorted(to_tuples(query(sql.EXACT_DISTINCT_ADDRESSES, tables)))
    estimated = rows(approx_distinct_addresses(spark, tables))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact):
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_distinct_estimates_ignore_order_duplicates_and_case(
    spark, input_of, crowded, crowded_dir
):
    requests = crowded["service_requests"]
    uppercased = [
        row | {"address": f" {row['address'].upper()}, Town"} for row in requests[::-1]
    ]
    input_dir = input_of(
        service_requests=uppercased + requests[:999], topic_rules=RULES
    )
    baseline = rows(approx_distinct_addresses(spark, crowded_dir))
    assert rows(approx_distinct_addresses(spark, input_dir)) == [
        (topic, period, n_rows + 999, estimate)
        for topic, period, n_rows, estimate in baseline
    ]


def test_frequent_addresses_include_heavy_hitters_and_exclude_rare_values(
    spark, tables
):
    exact = dict(to_tuples(query(sql.EXACT_ADDRESS_COUNTS, tables)))
    total = sum(exact.values())
    estimated = rows(approx_frequent_addresses(spark, tables))
    assert {key for key, n in exact.items() if n >= 0.002 * total} <= {
        key for key, *_ in estimated
    }
    for key, estimate, n_total in estimated:
        assert n_total == total
        assert exact[key] >= 0.001 * total
        assert abs(estimate - exact[key]) <= 0.001 * total


def test_cost_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    exact = sorted(to_tuples(query(sql.SORTED_PERMIT_COSTS, tables)))
    estimated = rows(approx_permit_cost_quantiles(spark, tables))
    assert [row[:3] for row in estimated] == [
        (*key, len(costs)) for *key, costs in exact
    ]
    for (_, _, n, *estimates), (*_, costs) in zip(estimated, exact):
        assert estimates == sorted(estimates)
        for quantile, cost in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(bisect_left(costs, cost) + 1, bisect_right(costs, cost) + 1)
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.01 * n + 1


def test_samples_have_expected_size_and_year_distribution(spark, tables):
    populations = defaultdict(set)
    statement = f"""SELECT topic, row_id, incident_date, latitude, longitude
                    FROM {incident_topics()} WHERE {is_located()}"""
    for topic, *point_fields in to_tuples(query(statement, tables)):
        populations[topic].add(tuple(point_fields))
    sample = rows(map_point_sample(spark, tables))

    def compute_year_shares(points):
        year_counts = Counter(day and day.year for _, day, *_ in points)
        return Counter({year: n / len(points) for year, n in year_counts.items()})

    for topic, population in populations.items():
        topic_sample = [
            row[1:5] for row in sample if row[0] == topic and row[5] == len(population)
        ]
        assert (
            len(topic_sample)
            == len(set(topic_sample) & population)
            == min(1000, len(population))
        )
        sample_shares = compute_year_shares(topic_sample)
        for year, population_share in compute_year_shares(population).items():
            assert abs(sample_shares[year] - population_share) <= 0.08


def test_sample_ignores_order_and_duplicates(spark, input_of, crowded, crowded_dir):
    incidents = crowded["incidents"]
    input_dir = input_of(
        incidents=incidents[::-1] + incidents[:1] * 2000, topic_rules=RULES
    )
    assert rows(map_point_sample(spark, input_dir)) == rows(
        map_point_sample(spark, crowded_dir)
    )


def assert_good_centers(spark, input_dir):
    statement = f"""SELECT topic, list([latitude, longitude]) FROM {incident_topics()}
                    WHERE {is_in_map_bounds()} GROUP BY topic"""
    actual = rows(map_cluster_centers(spark, input_dir))
    scale = np.array([1, 0.79])
    for topic, coordinates in to_tuples(query(statement, input_dir)):
        points, clusters = np.array(coordinates), [
            row[1:] for row in actual if row[0] == topic
        ]
        centers = np.array([row[1:3] for row in clusters])
        assert [row[0] for row in clusters] == list(
            range(1, min(8, len(np.unique(points, axis=0))) + 1)
        )
        assert np.array_equal(centers, np.unique(centers, axis=0))
        squared_distances = (((points[:, None] - centers) * scale) ** 2).sum(axis=2)
        for i, (*_, n_points, topic_points) in enumerate(clusters):
            members = points[squared_distances.argmin(axis=1) == i]
            assert (n_points, topic_points) == (len(members), len(points))
            assert np.linalg.norm((members.mean(axis=0) - centers[i]) * scale) <= 0.001
        total_sum_of_squares = (((points - points.mean(axis=0)) * scale) ** 2).sum()
        assert squared_distances.min(axis=1).sum() <= total_sum_of_squares / 4


def test_centers_converge_with_low_within_cluster_variance(spark, tables):
    assert_good_centers(spark, tables)


@pytest.mark.parametrize("n_locations", [1, 3, 30])
def test_clusters_locations_within_single_grid_cell(spark, input_of, n_locations):
    incidents = [
        incident(None, latitude=LATITUDE + i * 1e-6 / 7) for i in range(n_locations)
    ]
    assert_good_centers(
        spark, input_of(incidents=incidents + incidents[:1] * 9, topic_rules=RULES)
    )


def accuracy(predictions_df):
    labelled = rows(
        predictions_df.where("recorded IS NOT NULL"), "recorded", "predicted"
    )
    return sum(recorded == predicted for recorded, predicted in labelled) / len(
        labelled
    )


def test_neighborhood_model_trained_on_requests_is_accurate_on_permits(
    spark, sample_dir
):
    assert accuracy(predict_neighborhood(spark, sample_dir)) >= 0.88


def test_classifies_forty_neighborhoods_from_1000_training_points(spark, input_of):
    rng = Random(7)

    def sample_location():
        return rng.uniform(37.71, 37.84), rng.uniform(-122.51, -122.36)

    centers = [sample_location() for _ in range(40)]

    def generate_labelled_points(n_points):
        for location in (sample_location() for _ in range(n_points)):
            yield *location, f"Area {min(range(40), key=lambda i: math.dist(centers[i], location))}"

    input_dir = input_of(
        service_requests=[
            request(None, lat=lat, long=long, neighborhoods_sffind_boundaries=area)
            for lat, long, area in generate_labelled_points(1000)
        ],
        permits=[
            make_permit(
                None,
                location=point(long, lat),
                neighborhoods_analysis_boundaries=area.upper(),
            )
            for lat, long, area in generate_labelled_points(2000)
        ],
    )
    assert accuracy(predict_neighborhood(spark, input_dir)) >= 0.8


@pytest.mark.parametrize(
    ("label", "predicted"), [(" Far Corner", "far corner"), (" ", None)]
)
def test_predicts_from_single_distant_training_example(
    spark, input_of, label, predicted
):
    example = request(
        None, lat=37.71, long=-122.51, neighborhoods_sffind_boundaries=label
    )
    permits = [
        make_permit(None, location=point(-122.36, 37.84)),
        make_permit(None, location=point(0, 0)),
    ]
    result_df = predict_neighborhood(
        spark, input_of(service_requests=[example], permits=permits)
    )
    assert rows(result_df, "recorded", "predicted") == [(None, predicted)]


def test_forecast_outperforms_prior_year_baseline(spark, sample_dir):
    result_df = forecast_monthly_requests(spark, sample_dir)
    actual, prior_year, forecast = np.array(
        rows(result_df, "actual", "year_before", "forecast")
    ).T
    assert ((forecast - actual) ** 2).sum() <= 0.7 * ((prior_year - actual) ** 2).sum()


def test_forecasts_for_edge_case_series_are_finite_and_non_negative(spark, odd_dir):
    forecasts = rows(forecast_monthly_requests(spark, odd_dir), "forecast")
    assert forecasts and all(0 <= forecast < math.inf for [forecast] in forecasts)


def test_forecast_learns_trend_and_seasonality_without_data_leakage(spark, input_of):
    def get_volume(year, month):
        return int(100 * 1.2 ** (year - 2020) * (2 if month == 7 else 1))

    history = [
        request(datetime(year, month, 1))
        for year in range(2020, 2024)
        for month in range(1, 13)
        for _ in range(get_volume(year, month))
    ] + [request("2025-01-01", "Other")]
    holdout = [request("2024-03-05")] * 500 + [
        request("2024-03-05", police_district="New")
    ]
    without_holdout, with_holdout = (
        rows(
            forecast_monthly_requests(
                spark, input_of(service_requests=requests, topic_rules=RULES)
            )
        )
        for requests in (history, history + holdout)
    )
    assert [row[5] for row in with_holdout] == [row[5] for row in without_holdout]
    assert with_holdout[2][:5] == (
        "graffiti",
        "N/A",
        date(2024, 3, 1),
        500,
        get_volume(2023, 3),
    )
    expected = [get_volume(2024, month) for month in range(1, 13)]
    assert [row[5] for row in without_holdout] == pytest.approx(expected, rel=0.03)


def test_forecast_captures_tenfold_seasonal_peak(spark, input_of):
    rng = np.random.default_rng(7)
    months = [
        datetime(year, month, 1) for year in range(2020, 2026) for month in range(1, 13)
    ]
    requests = [
        row
        for district in "ABCD"
        for month in months
        for row in [request(month, police_district=district)]
        * rng.poisson(400 if month.month == 7 else 40)
    ]
    result_df = forecast_monthly_requests(
        spark, input_of(service_requests=requests, topic_rules=RULES)
    )
    actual, prior_year, forecast = np.array(
        rows(result_df, "actual", "year_before", "forecast")
    ).T
    assert ((forecast - actual) ** 2).sum() <= 0.9 * ((prior_year - actual) ** 2).sum()
    assert forecast[-4:] == pytest.approx(400, rel=0.08)


def test_forecast_is_robust_to_new_topic_and_bulk_import(spark, input_of):
    months = [
        datetime(year, month, 1) for year in range(2020, 2025) for month in range(1, 13)
    ]
    requests = [request(month) for month in months] * 100 + [
        request("2021-06-01")
    ] * 20_000
    requests += [request(month, "Tree Maintenance") for month in months[-20:]] * 100
    input_dir = input_of(service_requests=requests, topic_rules=RULES)
    forecasts = rows(forecast_monthly_requests(spark, input_dir), "forecast")
    assert len(forecasts) == 24 and all(90 < forecast < 200 for [forecast] in forecasts)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"], indirect=True)
def test_price_trend_fit_matches_numpy_least_squares(spark, tables):
    def build_features(month):
        t = month.year - 2020 + (month.month - 1) / 12
        return [1, t, math.sin(2 * math.pi * t), math.cos(2 * math.pi * t)]

    statement = f"""SELECT cbsa_code, list(date), list(value) FROM ({ALL_METRO_ROLLING_SERIES})
                    WHERE metric = 'median_listing_price' AND value > 0 GROUP BY cbsa_code
                    HAVING count(*) >= 24 AND count(DISTINCT month(date)) >= 3 ORDER BY cbsa_code"""
    expected = []
    for metro, months, prices in to_tuples(query(statement, tables)):
        weights = np.linalg.lstsq(
            [build_features(month) for month in months], np.log(prices)
        )[0]
        next_month = (max(months) + timedelta(days=31)).replace(day=1)
        growth = pytest.approx(math.exp(weights[1]), rel=1e-9)
        price = pytest.approx(math.exp(weights @ build_features(next_month)), rel=1e-9)
        expected.append((metro, len(months), growth, next_month, price))
    assert expected and rows(metro_price_trend_fit(spark, tables)) == expected
