"""DuckDB SQL queries equivalent to the map jobs."""

from citydesk.functions.sql import (
    BUSINESS_ACTIVITY,
    RUN_TIMESTAMP,
    COST_LABEL,
    IN_CITY,
    PERMIT_ADDRESS,
    PERMIT_TOPICS,
    TOPICS_WITH_RULES,
    RUN_DATE,
    rounded_age,
    humanize_code,
    incident_topics,
    is_located,
    month_start,
    format_news_datetime,
    format_news_month_day,
    request_topics,
    short_address,
    title_case,
    topic_events,
)

_LONG_TIME = "'%B %d, %Y %I:%M %p'"
_LOCATION = "location.coordinates[2] AS latitude, location.coordinates[1] AS longitude"
_AREA = f"""{title_case("coalesce(neighborhoods_analysis_boundaries, 'N/A')")} AS neighborhood,
       coalesce(supervisor_district, 'N/A') AS district"""
_DETAILS = """CASE WHEN service_name IN ('Encampment', 'Encampments')
    AND coalesce(service_details, '') IN ('', 'Not Available') THEN 'Encampment reported'
    ELSE coalesce(service_details, '') END"""


def _request_points(predicate: str) -> str:
    return f"""
SELECT topic, anchor_date, service_request_id, lat AS latitude, long AS longitude,
       status_description AS status, {short_address("address")} AS address,
       {format_news_datetime("requested_datetime")} AS reported_datetime,
       {rounded_age("requested_datetime", "anchor_date + TIME '23:59:59'", 3600)} AS hours_ago,
       {title_case("coalesce(neighborhoods_sffind_boundaries, 'N/A')")} AS neighborhood,
       coalesce(supervisor_district, 'N/A') AS district,
       coalesce(service_name, 'N/A') AS service_name,
       {humanize_code("coalesce(service_subtype, '')")} AS service_subtype,
       {humanize_code(_DETAILS)} AS service_details,
       coalesce(source, 'N/A') AS source, coalesce(agency_responsible, 'N/A') AS agency_responsible
FROM (SELECT *, max(requested_datetime) OVER (PARTITION BY topic)::DATE AS anchor_date
      FROM {request_topics()} WHERE {predicate})
WHERE requested_datetime::DATE = anchor_date AND {is_located("lat", "long")}
"""


SERVICE_REQUEST_POINTS = _request_points("true")

INCIDENT_POINTS = f"""
SELECT topic, anchor_date, row_id, latitude, longitude,
       coalesce(incident_category, 'Unknown') AS incident_category,
       coalesce(incident_subcategory, 'Unknown') AS incident_subcategory,
       coalesce(intersection, 'Unknown Location') AS incident_address,
       strftime(incident_datetime, {_LONG_TIME}) AS incident_datetime,
       {rounded_age("incident_datetime", "anchor_date::TIMESTAMP", 86400)} AS days_ago,
       {title_case("coalesce(analysis_neighborhood, 'Unknown')")} AS neighborhood,
       coalesce(police_district, 'Unknown') AS district,
       coalesce(resolution, 'Open/Pending') AS resolution
FROM (SELECT *, max(incident_date) OVER (PARTITION BY topic)::DATE AS anchor_date
      FROM {incident_topics()})
WHERE incident_date::DATE >= anchor_date - 7 AND {is_located()}
"""

PERMIT_POINTS = f"""
SELECT topic, anchor_date, record_id, latitude, longitude, coalesce(status, 'Unknown') AS status,
       {PERMIT_ADDRESS} AS address,
       if(topic = 'permits_issued', strftime(time, {_LONG_TIME}), 'N/A') AS issued_datetime,
       if(topic = 'permits_issued', 'Not completed', strftime(time, {_LONG_TIME}))
           AS completed_datetime,
       {_AREA}, coalesce(permit_type_definition, 'Unknown') AS permit_type_definition,
       {COST_LABEL} AS estimated_cost,
       coalesce(description, 'No description available') AS description
FROM (SELECT *, {_LOCATION}, max(time) OVER (PARTITION BY topic)::DATE AS anchor_date
      FROM {PERMIT_TOPICS})
WHERE time::DATE >= anchor_date - 7 AND {is_located()}
"""

BUSINESS_POINTS = f"""
SELECT anchor_date, location_id, latitude, longitude,
       coalesce(dba_name, 'Unknown Business') AS dba_name,
       coalesce(full_business_address, 'Address Unknown') AS address,
       strftime(location_start_date, '%B %d, %Y') AS opened_datetime, {_AREA},
       coalesce(naic_code_description, 'Unknown') AS business_type,
       {BUSINESS_ACTIVITY} AS activity_type
FROM (SELECT *, {_LOCATION},
             least(max(location_start_date) OVER ()::DATE, {RUN_DATE}) AS anchor_date
      FROM businesses WHERE {IN_CITY})
WHERE location_start_date::DATE BETWEEN anchor_date - 7 AND anchor_date AND {is_located()}
"""

PUBLISHED_BUNDLES = f"""
WITH runs AS (
    SELECT *, 1 AS published_run FROM {request_topics()}
    WHERE loaded_at < (SELECT max(loaded_at) FROM service_requests)
    UNION ALL SELECT *, 2 FROM {request_topics()}
), bundles AS (
    SELECT topic, published_run, anchor_date, count(*) AS n_points,
           max(requested_datetime) AS newest_point
    FROM (SELECT *, max(requested_datetime) OVER (PARTITION BY topic, published_run)::DATE
                        AS anchor_date
          FROM runs)
    WHERE requested_datetime::DATE = anchor_date AND {is_located("lat", "long")}
    GROUP BY ALL
)
SELECT * FROM bundles QUALIFY published_run = max(published_run) OVER (PARTITION BY topic)
"""

CLOCK_WINDOW_POINTS = f"""
SELECT row_id, latitude AS lat, longitude AS lng, incident_category,
       {title_case("intersection")} AS address,
       strftime(incident_datetime, '%b %d, %Y %I:%M %p') AS reported_datetime,
       {rounded_age("incident_datetime", RUN_TIMESTAMP, 3600)} AS hours_ago
FROM incidents
WHERE incident_datetime >= {RUN_TIMESTAMP} - INTERVAL 7 DAY AND {is_located()}
"""


def _escaped_text(column: str, default: str) -> str:
    text = title_case(f"coalesce({column}, '{default}')")
    return f"replace(replace(replace({text}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"


BUSINESS_TOOLTIPS = f"""
SELECT location_id, concat(
    '<b>', {BUSINESS_ACTIVITY},
    '</b><br><b>Business:</b> ', {_escaped_text("dba_name", "Unknown Business")},
    '<br><b>Address:</b> ', {_escaped_text("full_business_address", "Address Unknown")},
    '<br><b>Type:</b> ', {_escaped_text("naic_code_description", "Unknown")},
    '<br><b>Started:</b> ', strftime(location_start_date, '%B %d, %Y'),
    '<br><b>Neighborhood:</b> ', {_escaped_text("neighborhoods_analysis_boundaries", "N/A")}) AS tooltip
FROM businesses
"""


def _coverage(events: str) -> str:
    return f"""(
    SELECT dataset, topic, anchor_date, count(*) AS n_all_time,
           count(*) FILTER (time::DATE >= anchor_date - days_back) AS n_window,
           count(*) FILTER (time::DATE >= anchor_date - days_back AND {is_located()}) AS n_mapped,
           max(event_time) FILTER (time::DATE >= anchor_date - days_back AND {is_located()})
               AS newest
    FROM (SELECT *, max(time) OVER (PARTITION BY dataset, topic)::DATE AS anchor_date FROM {events})
    GROUP BY ALL)"""


_ALL_MAP_EVENTS = f"""(
    SELECT * FROM {topic_events()}
    UNION ALL BY NAME
    SELECT 'permits' AS dataset, topic, time, {_LOCATION}, 7 AS days_back FROM {PERMIT_TOPICS})"""


def custom_caption(kind: str) -> str:
    """Return a caption template subquery, correlated with `product` on `dataset` and `topic`."""
    return f"""(SELECT first(caption_template ORDER BY product_id) FROM product_texts AS own
        WHERE own.kind = '{kind}' AND own.dataset = product.dataset
          AND own.topic = product.topic)"""


_DEFAULT_CAPTION = """'Showing {count} ' || CASE dataset WHEN 'service_requests' THEN 'reports'
    WHEN 'businesses' THEN 'new businesses' ELSE dataset END || ' from {date}.'"""
_WINDOW_DATES = f"""CASE WHEN dataset = 'service_requests' THEN {format_news_month_day("anchor_date")}
    WHEN day(anchor_date) > 7 THEN {format_news_month_day("anchor_date - 7")} || '-' || day(anchor_date)
    ELSE {format_news_month_day("anchor_date - 7")} || ' - ' || {format_news_month_day("anchor_date")}
    END || ', ' || year(anchor_date)"""
MAP_CAPTION = f"""replace(replace(coalesce({custom_caption("map")}, {_DEFAULT_CAPTION}),
    '{{count}}', format('{{:,}}', n_mapped)), '{{date}}', {_WINDOW_DATES})"""

MAP_CAPTIONS = f"""
SELECT dataset, topic, anchor_date, n_mapped AS n_points, {MAP_CAPTION} AS caption,
       'Data updated on Nov. 10, 2025' AS note
FROM (FROM {_coverage(_ALL_MAP_EVENTS)}) AS product
WHERE n_mapped > 0
"""

TOPIC_COVERAGE = f"""
SELECT dataset, topic, anchor_date, coalesce(n_all_time, 0) AS n_all_time,
       coalesce(n_window, 0) AS n_window, coalesce(n_mapped, 0) AS n_mapped,
       CASE WHEN n_mapped > 0 THEN 'ok' WHEN n_all_time > 0 THEN 'unmapped' ELSE 'dead' END AS state
FROM {TOPICS_WITH_RULES} LEFT JOIN {_coverage(topic_events())} USING (dataset, topic)
"""

VOLUME_AND_FRESHNESS = f"""
SELECT dataset, topic, coalesce(n_mapped, 0) AS n_points, newest,
       (epoch_us({RUN_TIMESTAMP}) - epoch_us(newest)) / 3600e6 AS age_hours,
       n_points < 10 AS low_volume, coalesce(age_hours > 48, false) AS stale
FROM {TOPICS_WITH_RULES} LEFT JOIN {_coverage(topic_events())} USING (dataset, topic)
"""

ANCHOR_WINDOWS = f"""
WITH newest AS (
    SELECT dataset, topic, max(time)::DATE AS newest,
           unnest([DATE '2025-11-05', {RUN_DATE}]) AS run_date
    FROM {TOPICS_WITH_RULES} LEFT JOIN {topic_events()} USING (dataset, topic)
    GROUP BY dataset, topic
)
SELECT dataset, topic, run_date, if(newest > run_date, run_date, newest) AS anchor_date,
       coalesce(anchor_date, run_date - 2) AS day_start,
       coalesce(anchor_date, run_date - 1) AS day_end,
       coalesce(anchor_date, run_date) - 7 AS week_start,
       coalesce(anchor_date, run_date) AS week_end,
       CASE WHEN newest IS NOT NULL THEN {month_start("anchor_date")}
            WHEN day(run_date) > 5 THEN {month_start("run_date")}
            ELSE {month_start("run_date - INTERVAL 1 MONTH")} END - 1 AS trend_end
FROM newest
"""

DAILY_MAP_BACKFILL = f"""
WITH dated AS (
    SELECT topic, incident_date::DATE AS day, intersection, {is_located()} AS located
    FROM {incident_topics()}
)
SELECT anchors.topic, anchor_date, count(*) AS n_window, count(*) FILTER (located) AS n_points,
       count(DISTINCT intersection) FILTER (located) AS n_intersections
FROM (SELECT DISTINCT topic, day AS anchor_date FROM dated) AS anchors
JOIN dated ON dated.topic = anchors.topic AND day BETWEEN anchor_date - 7 AND anchor_date
GROUP BY ALL
"""


def _nightly_validation_sql(day: str) -> str:
    run_ts = f"TIMESTAMP '{day} 03:00:00'"
    latest_ts = f"""(SELECT max(requested_datetime) FROM {request_topics()} AS seen
        WHERE seen.topic = topics.topic AND loaded_at <= {run_ts} AND {is_located("lat", "long")})"""
    return f"""
SELECT DATE '{day}' AS run_date, topics.topic, coalesce(sum(n), 0)::BIGINT AS n_points,
       coalesce(sum(n) FILTER (address IS NULL), 0)::BIGINT AS n_null_addresses,
       coalesce(sum(n - 1), 0)::BIGINT AS n_duplicates,
       CASE WHEN n_points = 0 THEN 'empty' WHEN n_points < 10 THEN 'thin'
            WHEN {latest_ts} < {run_ts} - INTERVAL 48 HOUR THEN 'stale' ELSE 'ok' END AS verdict
FROM {TOPICS_WITH_RULES} AS topics LEFT JOIN (
    SELECT *, count(*) AS n FROM ({_request_points(f"loaded_at <= {run_ts}")}) GROUP BY ALL
) AS points ON points.topic = topics.topic
WHERE dataset = 'service_requests' GROUP BY topics.topic
"""


MAP_DECISIONS = f"""
SELECT *, max(run_date) FILTER (verdict = 'ok') OVER so_far AS live_run_date,
       arg_max(n_points, run_date) FILTER (verdict = 'ok') OVER so_far AS live_points
FROM ({"UNION ALL".join(map(_nightly_validation_sql, ("2025-11-08", "2025-11-09", "2025-11-10")))})
WINDOW so_far AS (PARTITION BY topic ORDER BY run_date)
"""

EVENTS_BY_MONTH = f"""
SELECT 'service_requests' AS dataset, {month_start("requested_datetime")} AS period,
       count(*) AS n_rows, max(requested_datetime) AS newest
FROM service_requests GROUP BY ALL
UNION ALL
SELECT 'incidents', {month_start("incident_date")}, count(*), max(incident_date)
FROM incidents GROUP BY ALL
"""

LATEST_POINTS = f"""
SELECT dataset, topic, anchor_date, record_id, latitude, longitude
FROM (SELECT *, max(time) OVER (PARTITION BY dataset, topic)::DATE AS anchor_date
      FROM {topic_events()})
WHERE time::DATE >= anchor_date - days_back AND {is_located()}
"""

POINT_TOOLTIPS = rf"""
WITH points AS MATERIALIZED (
    SELECT row_number() OVER () AS point_no, * FROM (
        SELECT 'service_requests' AS dataset, topic, service_request_id AS record_id,
               to_json(point) AS shown FROM ({SERVICE_REQUEST_POINTS}) AS point
        UNION ALL SELECT 'incidents', topic, row_id, to_json(point)
        FROM ({INCIDENT_POINTS}) AS point
        UNION ALL SELECT 'permits', topic, record_id, to_json(point) FROM ({PERMIT_POINTS}) AS point
        UNION ALL SELECT 'businesses', 'business_activity', location_id, to_json(point)
        FROM ({BUSINESS_POINTS}) AS point)
), templates AS (
    SELECT dataset, topic,
           regexp_extract_all(tooltip_template, '\{{\w+(:\w+)?\}}|[^{{]+|\{{') AS pieces
    FROM product_texts WHERE kind = 'map'
    QUALIFY row_number() OVER (PARTITION BY dataset, topic ORDER BY product_id) = 1
), pieces AS (
    SELECT *, regexp_extract(piece, '^\{{(\w+)(?::(title|upper|lower|color|money))?\}}$',
                             ['name', 'style']) AS placeholder
    FROM (SELECT dataset, topic, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
          FROM templates)
), styled AS (
    SELECT *, list_contains(json_keys(shown), placeholder.name) AS is_known,
           coalesce(shown ->> ('/' || placeholder.name), '') AS plain
    FROM points LEFT JOIN pieces USING (dataset, topic)
)
SELECT dataset, topic, record_id, coalesce(string_agg(if(is_known, replace(replace(replace(
           CASE placeholder.style WHEN 'title' THEN {title_case("plain")}
                WHEN 'upper' THEN upper(plain) WHEN 'lower' THEN lower(plain)
                WHEN 'color' THEN if(plain = 'Closed', '#4a4', '#d44')
                WHEN 'money' THEN if(plain[1] BETWEEN '0' AND '9', '$', '') || plain
                ELSE plain END,
           '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), piece), '' ORDER BY place), '') AS tooltip
FROM styled GROUP BY point_no, dataset, topic, record_id
"""
