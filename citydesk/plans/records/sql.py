"""DuckDB SQL reference queries for the exports and summaries."""

from citydesk.functions.sql import (
    BUSINESS_ACTIVITY,
    CITY_EVENTS,
    RUN_TIMESTAMP,
    COST,
    COST_LABEL,
    CURRENT_REQUESTS,
    IN_CITY,
    PERMIT_ADDRESS,
    RUN_DATE,
    address_key,
    humanize_code,
    incident_topics,
    is_located,
    month_start,
    neighborhood_key,
    format_news_datetime,
    request_topics,
    short_address,
    topic_events,
)

TOPIC_TAGS = f"SELECT dataset, topic, record_id, event_time FROM {topic_events()}"

CIVIC_EVENTS = f"""
SELECT * REPLACE (if({is_located()}, latitude, NULL) AS latitude,
                  if({is_located()}, longitude, NULL) AS longitude)
FROM {CITY_EVENTS}
"""

NEWEST_FIRST_PAGES = """
SELECT row_number() OVER (
           ORDER BY requested_datetime DESC NULLS LAST, service_request_id, loaded_at) AS position,
       (position - 1) // 1000 AS page_no, service_request_id, requested_datetime, loaded_at,
       service_name
FROM service_requests
"""

FIRST_PERMIT_RECORDS = """
SELECT permit_number, record_id, status, issued_date, estimated_cost, street_number, street_name,
       count(*) OVER permit - 1 AS n_dropped
FROM permits
WINDOW permit AS (PARTITION BY permit_number)
QUALIFY record_id = min(record_id) OVER permit
"""

REQUEST_DISPLAY_FIELDS = f"""
SELECT service_request_id, loaded_at, {short_address("address")} AS short_address,
       {short_address("address", whole_word=False)} AS legacy_address,
       {format_news_datetime("requested_datetime")} AS reported_datetime,
       {humanize_code("service_details")} AS details_label
FROM service_requests
"""

PERMIT_DISPLAY_FIELDS = f"""
SELECT record_id, {PERMIT_ADDRESS} AS address, {COST_LABEL} AS cost_label,
       strftime(issued_date, '%B %d, %Y %I:%M %p') AS issued_label,
       if({is_located("y", "x")}, y, NULL) AS latitude,
       if({is_located("y", "x")}, x, NULL) AS longitude
FROM (SELECT *, location.coordinates[1] AS x, location.coordinates[2] AS y FROM permits)
"""

COUNT_BREAKDOWNS = """
SELECT 'total' AS breakdown, NULL::VARCHAR AS label, count(*) AS n_rows FROM service_requests
UNION ALL SELECT 'category', service_name, count(*) FROM service_requests GROUP BY service_name
UNION ALL SELECT 'channel', source, count(*) FROM service_requests GROUP BY source
"""

CLOCK_WINDOW_COUNTS = f"""
SELECT service_name,
       count(*) FILTER (requested_datetime >= {RUN_TIMESTAMP} - INTERVAL 24 HOUR) AS n_last_24h,
       count(*) FILTER (requested_datetime >= {RUN_TIMESTAMP} - INTERVAL 7 DAY) AS n_last_7d,
       count(*) FILTER ({month_start("requested_datetime")} = {month_start(RUN_TIMESTAMP)}) AS n_this_month,
       count(*) FILTER (requested_datetime::DATE BETWEEN DATE '2020-01-01' AND {RUN_DATE})
           AS n_since_2020
FROM service_requests
GROUP BY ALL
"""

CATEGORY_MONTH_SUMMARY = """
SELECT incident_category, strftime(incident_date, '%Y-%m') AS period, count(*) AS n_rows,
       count(resolution) AS n_with_resolution, count(*) FILTER (filed_online = 'true') AS n_online,
       avg((epoch_us(report_datetime) - epoch_us(incident_datetime)) / 3600e6) AS mean_delay_hours
FROM incidents
WHERE incident_category IS NOT NULL AND incident_date IS NOT NULL
GROUP BY ALL
"""


def _periods(time_col: str) -> str:
    return f"unnest([strftime({time_col}, '%Y-%m'), strftime({time_col}, '%Y'), 'all']) AS period"


INCIDENT_CASE_COUNTS = f"""
SELECT topic, period, count(*) AS n_rows, count(DISTINCT row_id) AS n_offenses,
       count(DISTINCT incident_id) AS n_reports, count(DISTINCT incident_number) AS n_cases
FROM (SELECT *, {_periods("incident_date")} FROM {incident_topics()})
WHERE incident_date IS NOT NULL
GROUP BY ALL
"""

NEIGHBORHOOD_MONTHLY_PROFILE = f"""
SELECT {neighborhood_key("written")} AS neighborhood, {month_start("time")} AS month_start,
       count(*) FILTER (kind = 'request') AS n_requests,
       count(*) FILTER (kind = 'incident') AS n_incidents,
       count(*) FILTER (kind = 'issue') AS n_permits_issued,
       count(*) FILTER (kind = 'completion') AS n_permits_completed,
       count(*) FILTER (kind = 'start') AS n_business_starts
FROM (SELECT 'request' AS kind, neighborhoods_sffind_boundaries AS written,
             requested_datetime AS time
      FROM service_requests
      UNION ALL SELECT 'incident', analysis_neighborhood, incident_date FROM incidents
      UNION ALL SELECT 'issue', neighborhoods_analysis_boundaries, issued_date FROM permits
      UNION ALL SELECT 'completion', neighborhoods_analysis_boundaries, completed_date FROM permits
      UNION ALL
      SELECT 'start', neighborhoods_analysis_boundaries, location_start_date FROM businesses)
WHERE time >= DATE '2020-01-01' AND time < {month_start(RUN_DATE)}
GROUP BY ALL
"""

DAILY_PERMIT_COSTS = f"""
SELECT issued_date::DATE AS issue_day, permit_type_definition, count(*) AS n_permits,
       count(cost) AS n_costed, coalesce(sum(cost), 0) AS total_cost, avg(cost) AS mean_cost
FROM (SELECT *, {COST} AS cost FROM permits)
WHERE issued_date IS NOT NULL AND permit_type_definition IS NOT NULL
GROUP BY ALL
"""

_TYPE_AND_YEAR = """coalesce(permit_type_definition, 'Unknown') AS permit_type,
       year(issued_date)::INT AS issue_year"""

PERMIT_COMPLETION_TIMES = f"""
SELECT {_TYPE_AND_YEAR}, count(*) AS n_issued, count(*) FILTER (days >= 0) AS n_completed,
       quantile_cont(days, 0.5) FILTER (days >= 0) AS median_days,
       quantile_cont(days, 0.9) FILTER (days >= 0) AS p90_days
FROM (SELECT *, completed_date::DATE - issued_date::DATE AS days FROM permits)
WHERE issued_date IS NOT NULL
GROUP BY ALL
"""

BUSINESS_ACTIVITY_BY_MONTH = f"""
SELECT *, n_locations / sum(n_locations) OVER (PARTITION BY month_start) AS share
FROM (SELECT {month_start("location_start_date")} AS month_start,
             {BUSINESS_ACTIVITY} AS activity_type, count(*) AS n_locations
      FROM businesses
      WHERE {IN_CITY} AND location_start_date::DATE <= {RUN_DATE}
      GROUP BY ALL)
"""

BUSINESS_RELOCATION_FLOWS = f"""
SELECT year(location_start_date)::INT AS year, from_neighborhood, to_neighborhood,
       count(*) AS n_moves, count(DISTINCT certificate_number) AS n_businesses
FROM (SELECT *, {neighborhood_key("neighborhoods_analysis_boundaries")} AS to_neighborhood,
             lag(to_neighborhood) OVER (
                 PARTITION BY certificate_number ORDER BY location_start_date, location_id
             ) AS from_neighborhood
      FROM businesses
      WHERE certificate_number IS NOT NULL AND location_start_date::DATE <= {RUN_DATE})
WHERE from_neighborhood IS NOT NULL
GROUP BY ALL
"""

_REQUESTS_WITH_ADDRESS = f"""(SELECT *, {address_key("address")} AS address_key FROM {request_topics()}
    WHERE address_key <> '' AND requested_datetime IS NOT NULL)"""

TOP_ADDRESSES_BY_TOPIC = f"""
SELECT topic, year,
       (row_number() OVER (PARTITION BY topic, year ORDER BY n_requests DESC, address_key))::INT
           AS place,
       address_key, n_requests
FROM (SELECT topic, year(requested_datetime)::INT AS year, address_key,
             count(DISTINCT service_request_id) AS n_requests
      FROM {_REQUESTS_WITH_ADDRESS} GROUP BY ALL)
QUALIFY place <= 10
"""

REPEAT_REQUEST_EPISODES = f"""
WITH requests AS (
    SELECT {address_key("address")} AS address_key, service_name, requested_datetime AS time,
           status_description,
           time > lag(time) OVER (PARTITION BY address_key, service_name ORDER BY time)
               + INTERVAL 24 HOUR AS after_pause
    FROM {CURRENT_REQUESTS}
    WHERE address_key <> '' AND service_name IS NOT NULL AND time IS NOT NULL
)
SELECT address_key, service_name, min(time) AS started_at, max(time) AS ended_at,
       count(*) AS n_requests, count(*) FILTER (status_description = 'Open') AS n_open
FROM (SELECT *, count(*) FILTER (after_pause) OVER (
                    PARTITION BY address_key, service_name ORDER BY time) AS episode
      FROM requests)
GROUP BY address_key, service_name, episode
HAVING count(*) >= 2
"""

OPEN_REQUEST_BACKLOG = f"""
WITH spells AS (
    SELECT service_request_id, loaded_at,
           lead(loaded_at) OVER (PARTITION BY service_request_id ORDER BY loaded_at) AS replaced_at
    FROM (SELECT DISTINCT service_request_id, loaded_at FROM service_requests)
), waiting AS (
    SELECT DISTINCT topic, spells.* FROM spells
    JOIN {request_topics()} USING (service_request_id, loaded_at)
    WHERE status_description = 'Open'
), days AS (
    SELECT topic, day, sum(step)::BIGINT AS change
    FROM (SELECT topic, unnest([loaded_at, replaced_at])::DATE AS day, unnest([1, -1]) AS step
          FROM waiting)
    WHERE day IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(change) OVER (PARTITION BY topic ORDER BY day))::BIGINT AS n_open
FROM days WHERE change <> 0
"""

# Exact baselines for the three approximate jobs.

EXACT_DISTINCT_ADDRESSES = f"""
SELECT topic, period, count(*) AS n_rows, count(DISTINCT address_key) AS n_addresses
FROM (SELECT *, {_periods("requested_datetime")} FROM {_REQUESTS_WITH_ADDRESS})
GROUP BY ALL
"""

EXACT_ADDRESS_COUNTS = f"""
SELECT {address_key("address")} AS address_key, count(*) AS n_rows
FROM service_requests WHERE address_key <> '' GROUP BY ALL
"""

SORTED_PERMIT_COSTS = f"""
SELECT {_TYPE_AND_YEAR}, list(cost ORDER BY cost) AS costs
FROM (SELECT *, {COST} AS cost FROM permits)
WHERE issued_date IS NOT NULL AND cost IS NOT NULL
GROUP BY ALL
"""

_CLOSED_REQUESTS = f"""(
    SELECT topic, requested_datetime AS requested,
           (SELECT max(closed_datetime) FROM request_closures AS closing
            WHERE closing.service_request_id = tagged.service_request_id
              AND closed_datetime BETWEEN tagged.requested_datetime AND {RUN_TIMESTAMP}) AS closed,
           CASE topic WHEN 'street_cleaning' THEN 21 WHEN 'graffiti' THEN 20 WHEN 'trees' THEN 90
           END AS n_days,
           CASE topic WHEN 'abandoned_vehicles' THEN 5 WHEN 'sewage' THEN 1
                      WHEN 'street_defects' THEN 3 END AS n_weekdays
    FROM (SELECT DISTINCT topic, service_request_id, requested_datetime FROM {request_topics()}
          SEMI JOIN {CURRENT_REQUESTS} AS latest USING (service_request_id, loaded_at)) AS tagged
    WHERE requested_datetime IS NOT NULL)"""

REQUEST_RESOLUTION_TIMES = f"""
WITH timed AS (
    SELECT *, (epoch_us(closed) - epoch_us(requested)) / 3600e6 AS hours,
           requested + to_days(coalesce(n_days, list_filter([1, 2, 3, 4, 5, 6, 7],
               lambda later: isodow(requested + to_days(later)) <= 5)[n_weekdays])) AS deadline
    FROM {_CLOSED_REQUESTS}
)
SELECT topic, {month_start("requested")} AS month_start, count(*) AS n_requests,
       count(closed) AS n_closed, quantile_cont(hours, 0.5) AS median_hours,
       quantile_cont(hours, 0.9) AS p90_hours,
       if(count(deadline) > 0, count(*) FILTER (deadline <= {RUN_TIMESTAMP}), NULL) AS n_due,
       if(count(deadline) > 0, count(*) FILTER (deadline BETWEEN closed AND {RUN_TIMESTAMP}), NULL)
           AS n_on_time
FROM timed GROUP BY 1, 2
"""

REQUEST_CLOSURE_CURVES = f"""
WITH waits AS (
    SELECT topic, closed,
           (epoch_us(coalesce(closed, {RUN_TIMESTAMP})) - epoch_us(requested)) // 86400000000 AS day
    FROM {_CLOSED_REQUESTS} WHERE requested <= {RUN_TIMESTAMP}
), steps AS (
    SELECT topic, day,
           (SELECT count(*) FROM waits WHERE topic = step.topic AND day >= step.day) AS n_waiting,
           n_closed
    FROM (SELECT topic, day, count(closed) AS n_closed FROM waits GROUP BY ALL) AS step
    WHERE n_closed > 0
)
SELECT *, product(1 - n_closed / n_waiting) OVER (PARTITION BY topic ORDER BY day) AS share_open
FROM steps
"""

CLOSURE_VERDICTS = f"""
SELECT {month_start("closed_datetime")} AS month_start,
       CASE WHEN loaded_at IS NULL THEN 'unknown_request'
            WHEN closed_datetime IS NULL THEN 'no_time'
            WHEN closed_datetime > {RUN_TIMESTAMP} THEN 'in_future'
            WHEN closed_datetime < requested_datetime THEN 'before_request'
            ELSE 'plausible' END AS verdict,
       count(*) AS n_rows,
       count(*) - count(DISTINCT (service_request_id, closed_datetime)) AS n_repeats
FROM request_closures LEFT JOIN {CURRENT_REQUESTS} USING (service_request_id)
GROUP BY 1, 2
"""

GRAFFITI_CLOSURES = f"""
FROM request_closures WHERE service_request_id IN (
    SELECT service_request_id
    FROM {request_topics("topic = 'graffiti'")}
    SEMI JOIN {CURRENT_REQUESTS} USING (service_request_id, loaded_at))
"""
