"""Equivalent DuckDB SQL queries for the chart jobs."""

from citydesk.functions.sql import (
    IN_CITY,
    PERMIT_TOPICS,
    RUN_DATE,
    incident_topics,
    month_start,
    neighborhood_key,
    request_topics,
    topic_events,
    year_matrix,
)


def _trend_sql(
    source: str, time_col: str, anchor: str, keys: tuple[str, ...] = ("topic",)
) -> str:
    counts_sql = f"""
    SELECT {"".join(f"{key}, " for key in keys)}{month_start(time_col)} AS month_start,
           count(*) AS value
    FROM {source}
    WHERE {time_col} >= DATE '2020-01-01' AND {time_col} < {month_start(anchor)}
    GROUP BY ALL"""
    return year_matrix(counts_sql, keys)


_LATEST_REQUEST_TIME = "(SELECT max(requested_datetime) FROM service_requests)"

SERVICE_REQUEST_TREND = _trend_sql(
    request_topics("in_trend"), "requested_datetime", _LATEST_REQUEST_TIME
)

INCIDENT_TREND = _trend_sql(
    incident_topics("in_trend"),
    "incident_date",
    "(SELECT max(incident_date) FROM incidents)",
)

PERMIT_TREND = _trend_sql(
    PERMIT_TOPICS,
    "time",
    f"(SELECT coalesce(max(issued_date), {RUN_DATE}) FROM permits)",
)

BUSINESS_TREND = _trend_sql(
    f"(SELECT * FROM businesses WHERE {IN_CITY})",
    "dba_start_date",
    f"(SELECT least(max(dba_start_date), {RUN_DATE}) FROM businesses WHERE {IN_CITY})",
    keys=(),
)

NEIGHBORHOOD_YEAR_MATRIX = _trend_sql(
    f"""(SELECT *, {neighborhood_key("neighborhoods_sffind_boundaries")} AS neighborhood
         FROM {request_topics("in_trend")} WHERE year(requested_datetime) <= 2025)""",
    "requested_datetime",
    _LATEST_REQUEST_TIME,
    keys=("topic", "neighborhood"),
)

SERIES_RECENCY_SLOTS = f"""
WITH years AS (
    SELECT dataset, topic, year(time)::INT AS year, count(*) AS n_rows
    FROM {topic_events("in_trend")}
    WHERE time >= DATE '2020-01-01' AND time < {month_start("table_newest")}
    GROUP BY ALL
), ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY dataset, topic ORDER BY year DESC) - 1)::INT
                  AS recency
    FROM years
)
SELECT *, recency = 0 AS is_newest,
       least(if(recency > 0 AND dataset = 'incidents', recency + 1, recency), 5) AS slot
FROM ranked
"""

TOPIC_YEAR_OVER_YEAR = f"""
WITH counts AS (
    SELECT dataset, topic, {month_start("time")} AS month_start,
           {month_start("table_newest")} AS unfinished, count(*) AS n
    FROM {topic_events()} WHERE time IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT dataset, topic,
           unnest(range(min(month_start), max(unfinished), INTERVAL 1 MONTH))::DATE AS month_start
    FROM counts GROUP BY dataset, topic
), months AS (
    SELECT dataset, topic, month_start, coalesce(n, 0) AS n_rows
    FROM calendar LEFT JOIN counts USING (dataset, topic, month_start)
)
SELECT *, lag(n_rows, 12) OVER series AS n_year_before,
       n_rows / nullif(lag(n_rows, 12) OVER series, 0) AS year_ratio,
       sum(n_rows) OVER (
           PARTITION BY dataset, topic, year(month_start) ORDER BY month_start
       )::BIGINT AS year_to_date,
       avg(n_rows) OVER (series ROWS 11 PRECEDING) AS rolling_12m
FROM months
WINDOW series AS (PARTITION BY dataset, topic ORDER BY month_start)
"""

DAILY_VOLUME_ALERTS = f"""
WITH counts AS (
    SELECT topic, requested_datetime::DATE AS day, count(*) AS n
    FROM {request_topics()} WHERE requested_datetime IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT topic, min(day) AS first_day,
           unnest(generate_series(min(day), {_LATEST_REQUEST_TIME}::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM counts GROUP BY topic
), days AS (
    SELECT topic, day, coalesce(n, 0) AS n_rows,
           avg(coalesce(n, 0)) OVER (
               PARTITION BY topic ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
           ) AS baseline
    FROM calendar LEFT JOIN counts USING (topic, day)
    QUALIFY day >= first_day + 28
)
SELECT *, CASE WHEN baseline >= 10 AND n_rows < baseline / 2 THEN 'drop'
               WHEN n_rows >= 10 AND n_rows > baseline * 2 THEN 'spike' ELSE 'none' END AS alert
FROM days
"""

LATE_ARRIVAL_RESTATEMENTS = f"""
SELECT topic, {month_start("requested_datetime")} AS month_start,
       count(*) FILTER (loaded_at::DATE <= last_day(requested_datetime) + 1) AS n_first,
       count(*) FILTER (loaded_at::DATE <= last_day(requested_datetime) + 31) AS n_after_30d,
       count(*) AS n_final, max(loaded_at) AS last_loaded_at
FROM {request_topics("in_trend")}
WHERE requested_datetime IS NOT NULL
GROUP BY ALL
"""

MIDNIGHT_CUTOFF_AUDIT = f"""
SELECT dataset, topic, {month_start("time")} AS month_start, count(*) AS n_whole_month,
       count(*) FILTER (time <= last_day(time)::TIMESTAMP) AS n_midnight_cut,
       count(*) FILTER (time > last_day(time)::TIMESTAMP) AS n_lost
FROM (SELECT 'service_requests' AS dataset, topic, requested_datetime AS time
      FROM {request_topics("in_trend")}
      UNION ALL SELECT 'permits', topic, time FROM {PERMIT_TOPICS})
WHERE time >= DATE '2020-01-01'
GROUP BY ALL
"""
