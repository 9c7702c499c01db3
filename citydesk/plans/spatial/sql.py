"""DuckDB reference queries for the spatial jobs, using brute-force pairwise comparison."""

from citydesk.functions.sql import (
    CURRENT_REQUESTS,
    incident_topics,
    is_in_map_bounds,
    haversine_metres,
)

_WITHIN_AN_HOUR = "b.time BETWEEN a.time - INTERVAL 1 HOUR AND a.time + INTERVAL 1 HOUR"


def _requests_within_bounds(relation: str) -> str:
    return f"""SELECT service_request_id AS id, service_name, requested_datetime AS time,
        lat AS latitude, long AS longitude FROM {relation} WHERE {is_in_map_bounds("lat", "long")}"""


REQUESTS_NEAR_INCIDENTS = f"""
WITH a AS MATERIALIZED (
    SELECT DISTINCT row_id, incident_datetime AS time, latitude, longitude FROM incidents
    WHERE incident_datetime IS NOT NULL AND {is_in_map_bounds()}
), b AS MATERIALIZED ({_requests_within_bounds("service_requests")}
), near AS (
    SELECT row_id, id, b.time FROM a JOIN b ON {_WITHIN_AN_HOUR}
    WHERE {haversine_metres("a", "b")} <= 100
)
SELECT row_id, count(DISTINCT id) AS n_requests, min(near.time) AS first_requested
FROM a LEFT JOIN near USING (row_id)
GROUP BY ALL
"""

# Given `nodes(id)` and `links(one, other)`, label each node with the minimum reachable node ID.
_CONNECTED_COMPONENTS = """reached(id, least) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT other, least FROM reached JOIN links ON one = id WHERE least < other
), components AS (
    SELECT id, min(least) AS least FROM reached GROUP BY id
)"""

DUPLICATE_REPORT_CLUSTERS = f"""
WITH RECURSIVE nodes AS (
    SELECT DISTINCT service_request_id AS id FROM service_requests
), placed AS MATERIALIZED ({_requests_within_bounds(CURRENT_REQUESTS)}
), links AS MATERIALIZED (
    SELECT a.id AS one, b.id AS other FROM placed AS a JOIN placed AS b ON {_WITHIN_AN_HOUR}
    WHERE (a.service_name = b.service_name AND {haversine_metres("a", "b")} <= 50) IS TRUE
), {_CONNECTED_COMPONENTS}
SELECT id AS service_request_id, least AS cluster_id,
       count(*) OVER (PARTITION BY least) AS cluster_size
FROM components
"""

HOTSPOT_REGIONS = f"""
WITH RECURSIVE cells AS (
    SELECT topic, year(incident_date)::INT AS year, floor(latitude * 500)::BIGINT AS cell_row,
           floor(longitude * 500)::BIGINT AS cell_col, count(*) AS n_points
    FROM {incident_topics()} WHERE incident_date IS NOT NULL AND {is_in_map_bounds()} GROUP BY ALL
), nodes AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY topic, year, cell_row, cell_col) AS id FROM cells
    QUALIFY n_points >= 2 * avg(n_points) OVER (PARTITION BY topic, year)
), links AS MATERIALIZED (
    SELECT a.id AS one, b.id AS other FROM nodes AS a JOIN nodes AS b USING (topic, year)
    WHERE abs(a.cell_row - b.cell_row) <= 1 AND abs(a.cell_col - b.cell_col) <= 1
), {_CONNECTED_COMPONENTS}
SELECT cell.* EXCLUDE (id), first.cell_row AS region_row, first.cell_col AS region_col,
       count(*) OVER (PARTITION BY least) AS region_cells,
       (sum(cell.n_points) OVER (PARTITION BY least))::BIGINT AS region_points
FROM nodes AS cell JOIN components USING (id) JOIN nodes AS first ON first.id = least
"""

MARKER_CLUSTER_CELLS = f"""
WITH points AS MATERIALIZED (
    SELECT topic, latitude, longitude, radians(latitude) AS p, unnest(range(11, 17))::INT AS zoom
    FROM {incident_topics()} WHERE {is_in_map_bounds()}
)
SELECT topic, zoom, floor(256 * 2 ** zoom * (longitude + 180) / 360 / 50)::BIGINT AS cell_x,
       floor(256 * 2 ** zoom * (1 - ln(tan(p) + 1 / cos(p)) / pi()) / 2 / 50)::BIGINT AS cell_y,
       count(*) AS n_points, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM points
GROUP BY ALL
"""
