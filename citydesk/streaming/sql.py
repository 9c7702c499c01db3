"""DuckDB reference queries for each streaming job's output after processing a full table."""

from citydesk.functions.sql import (
    incident_topics,
    is_located,
    month_start,
    request_topics,
)
from citydesk.plans.housing.sql import CHART_CELLS_BY_RELEASE, CHARTABLE_RELEASES

MONTHLY_COUNTS = f"""
SELECT topic, year(requested_datetime)::INT AS year, month(requested_datetime)::INT AS month,
       count(*) AS n_rows
FROM {request_topics("in_trend")}
WHERE requested_datetime >= DATE '2020-01-01'
  AND requested_datetime < (SELECT {month_start("max(requested_datetime)")} FROM service_requests)
GROUP BY ALL
"""

ROLLING_DAY_COUNTS = f"""
SELECT topic, date_trunc('hour', requested_datetime) + to_hours(later) AS window_end,
       count(*) AS n_rows, count(*) FILTER (status_description = 'Open') AS n_open
FROM (SELECT *, unnest(range(1, 25)) AS later FROM {request_topics()})
WHERE requested_datetime IS NOT NULL
GROUP BY ALL
"""

RECENT_POINTS = f"""
SELECT topic, max(incident_date) OVER (PARTITION BY topic)::DATE AS anchor_date, row_id,
       incident_datetime, incident_category, latitude, longitude
FROM {incident_topics()}
QUALIFY incident_date::DATE >= anchor_date - 7 AND {is_located()}
"""

LANDED_INCIDENTS = """
SELECT DISTINCT ON (row_id) row_id, incident_number, incident_datetime, report_datetime,
       incident_category, intersection
FROM incidents
"""

STATUS_CHANGES = """
SELECT service_request_id, loaded_at AS changed_at, lag(loaded_at) OVER loads AS previous_loaded_at,
       lag(status_description) OVER loads AS old_status, status_description AS new_status
FROM (SELECT DISTINCT service_request_id, loaded_at, status_description FROM service_requests)
WINDOW loads AS (PARTITION BY service_request_id ORDER BY loaded_at)
QUALIFY previous_loaded_at IS NOT NULL AND old_status IS DISTINCT FROM new_status
"""

CHECK_DECISIONS = """
WITH RECURSIVE checks AS (
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY checked_at, check_id) AS turn
    FROM source_checks WHERE feed IN ('metro', 'county')
), decided AS (
    SELECT check_id, feed, turn, check_id AS ingested FROM checks WHERE turn = 1
    UNION ALL
    SELECT next.check_id, next.feed, next.turn,
           CASE WHEN nullif(next.etag, '') = known.etag
                  OR nullif(next.last_modified, '') = known.last_modified
                THEN ingested ELSE next.check_id END
    FROM decided
    JOIN checks AS next ON next.feed = decided.feed AND next.turn = decided.turn + 1
    JOIN checks AS known ON known.check_id = ingested
)
SELECT decided.check_id, decided.feed, if(ingested = decided.check_id, 'ingest', 'skip') AS action,
       known.release_date AS current_release,
       if(decided.feed = 'metro',
          (SELECT count(*) FROM metro_panel WHERE release_date = known.release_date),
          (SELECT count(*) FROM county_panel WHERE release_date = known.release_date))
           AS current_rows
FROM decided JOIN checks AS known ON known.check_id = ingested
"""

HOUSING_CHART_CELLS = f"""
WITH usable AS (
    FROM source_checks SEMI JOIN ({CHARTABLE_RELEASES}) USING (feed, release_date)
), rebuilt AS (
    SELECT feed, check_id, release_date FROM usable
    SEMI JOIN (FROM ({CHECK_DECISIONS.replace("FROM source_checks", "FROM usable")})
               WHERE action = 'ingest') USING (check_id)
    QUALIFY row_number() OVER (PARTITION BY feed ORDER BY checked_at DESC, check_id DESC) = 1
)
SELECT feed, metric, place, date, value, value_rolling_12m, check_id, release_date
FROM ({CHART_CELLS_BY_RELEASE}) JOIN rebuilt USING (feed, release_date)
"""
