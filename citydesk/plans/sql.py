"""DuckDB reference queries for the jobs that span all tables, assuming no job fails."""

from citydesk.functions.sql import RUN_DATE, is_located, month_start
from citydesk.plans.charts import sql as charts
from citydesk.plans.housing import sql as housing
from citydesk.plans.maps import sql as maps

_PRODUCTS = {
    "metro_metric_series": housing.METRO_METRIC_SERIES,
    "metro_metric_matrix": housing.METRO_METRIC_MATRIX,
    "county_comparison": housing.COUNTY_COMPARISON,
    "county_chart_matrices": housing.COUNTY_CHART_MATRICES,
    "incident_points": maps.INCIDENT_POINTS,
    "incident_trend": charts.INCIDENT_TREND,
    "service_request_points": maps.SERVICE_REQUEST_POINTS,
    "service_request_trend": charts.SERVICE_REQUEST_TREND,
    "permit_points": maps.PERMIT_POINTS,
    "permit_trend": charts.PERMIT_TREND,
    "business_points": maps.BUSINESS_POINTS,
    "business_trend": charts.BUSINESS_TREND,
}

NIGHTLY_SUMMARY = " UNION ALL ".join(
    f"SELECT '{job}' AS job, true AS succeeded, count(*) AS n_rows FROM ({query})"
    for job, query in _PRODUCTS.items()
)


def _points(query: str, dataset: str, id_col: str, address_col: str = "address") -> str:
    return f"""SELECT '{dataset}' AS dataset, topic, anchor_date, {id_col} AS record_id,
        latitude, longitude, {address_col} AS address, neighborhood FROM ({query})"""


def _cells(matrix_query: str, dataset: str, topic_expr: str = "topic") -> str:
    return f"""SELECT '{dataset}' AS dataset, {topic_expr} AS topic,
        strptime(year || month, 'y%Y%b')::DATE AS date, value
        FROM ({matrix_query}) UNPIVOT (value FOR year IN (y2020, y2021, y2022, y2023, y2024, y2025))"""


_BUSINESS_TOPIC = "'business_activity'"

_POINTS = " UNION ALL ".join(
    [
        _points(maps.SERVICE_REQUEST_POINTS, "service_requests", "service_request_id"),
        _points(maps.INCIDENT_POINTS, "incidents", "row_id", "incident_address"),
        _points(maps.PERMIT_POINTS, "permits", "record_id"),
        _points(
            f"SELECT *, {_BUSINESS_TOPIC} AS topic FROM ({maps.BUSINESS_POINTS})",
            "businesses",
            "location_id",
        ),
    ]
)
_TREND_CELLS = " UNION ALL ".join(
    [
        _cells(charts.SERVICE_REQUEST_TREND, "service_requests"),
        _cells(charts.INCIDENT_TREND, "incidents"),
        _cells(charts.PERMIT_TREND, "permits"),
        _cells(charts.BUSINESS_TREND, "businesses", _BUSINESS_TOPIC),
    ]
)

CITY_POINTS_AND_CELLS = f"""
SELECT 'map' AS kind, dataset, topic, anchor_date AS date, 1::BIGINT AS n_rows, record_id, latitude,
       longitude, address, neighborhood
FROM ({_POINTS})
UNION ALL BY NAME
SELECT 'chart' AS kind, dataset, topic, date, value AS n_rows FROM ({_TREND_CELLS})
"""

PRODUCT_CATALOG = f"""
WITH maps AS (
    SELECT dataset, topic, anchor_date, count(*) AS n_mapped FROM ({_POINTS}) GROUP BY ALL
), charts AS (
    SELECT dataset, topic, count(value) AS n_values, min(date) AS first, max(date) AS last
    FROM ({_TREND_CELLS}
          UNION ALL SELECT 'metro_panel', metric, if(value IS NULL, NULL, date), value
                    FROM ({housing.METRO_METRIC_SERIES}) WHERE year(date) >= 2020
          UNION ALL SELECT 'county_panel', metric, if(value IS NULL, NULL, date), value
                    FROM ({housing.COUNTY_COMPARISON})
                    UNPIVOT INCLUDE NULLS (value FOR metric IN (price_per_sqft, median_price)))
    GROUP BY ALL
)
SELECT *, 'Data updated on Nov. 10, 2025' AS note FROM (
    SELECT 'map' AS kind, dataset, topic, n_mapped AS n_values,
           anchor_date - if(dataset = 'service_requests', 0, 7) AS first_date,
           anchor_date AS last_date, {maps.MAP_CAPTION} AS caption
    FROM maps AS product
    UNION ALL
    SELECT 'chart', *, coalesce({maps.custom_caption("chart")}, '') FROM charts AS product)
"""

CUSTOM_POINTS_AND_CELLS = f"""
WITH chosen AS (
    SELECT 'phoned_open' AS product, requested_datetime::DATE AS day, 0 AS days_back,
           service_request_id AS record_id, lat AS latitude, long AS longitude
    FROM service_requests WHERE source = 'Phone' AND status_description <> 'Closed'
    UNION ALL SELECT 'online_or_late', incident_date::DATE, 7, row_id, latitude, longitude
    FROM incidents
    WHERE filed_online = 'true' OR report_datetime > incident_datetime + INTERVAL 2 DAY
    UNION ALL SELECT 'kitchen_work', issued_date::DATE, 7, record_id, location.coordinates[2],
                     location.coordinates[1]
    FROM permits WHERE lower(description) LIKE '%kitchen%'
    UNION ALL SELECT 'moved_eateries', location_start_date::DATE, 7, location_id,
                     location.coordinates[2], location.coordinates[1]
    FROM businesses
    WHERE naic_code_description = 'Eateries' AND dba_start_date < location_start_date
), anchored AS (
    SELECT *, least(max(day) OVER (PARTITION BY product), {RUN_DATE}) AS anchor
    FROM chosen WHERE day IS NOT NULL
)
SELECT product, 'map' AS kind, anchor AS date, 1::BIGINT AS n_rows, record_id, latitude, longitude
FROM anchored WHERE day BETWEEN anchor - days_back AND anchor AND {is_located()}
UNION ALL
SELECT product, 'chart', {month_start("day")}, count(*), NULL, NULL, NULL
FROM anchored WHERE day >= DATE '2020-01-01' AND day < {month_start("anchor")} GROUP BY ALL
"""
