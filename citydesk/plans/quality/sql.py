"""DuckDB SQL reference queries for the data quality checks."""

from citydesk.functions.sql import (
    CITY_EVENTS,
    IN_CITY,
    RULE_CONDITIONS,
    incident_topics,
    is_located,
    is_in_map_bounds,
    matches_rule,
    request_topics,
    strip,
)

_CITY_TABLES = ("service_requests", "incidents", "permits", "businesses")

MISSING_VALUES = " UNION ALL ".join(
    f"""
SELECT '{table}' AS dataset, column_name, n_rows, n_rows - n_filled AS n_missing,
       (n_rows - n_filled) / nullif(n_rows, 0) AS missing_share
FROM (UNPIVOT (
    SELECT count(*) AS n_rows,
           count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL,
                    COLUMNS(*))) AS "\\0"
    FROM {table}) ON COLUMNS(* EXCLUDE n_rows) INTO NAME column_name VALUE n_filled)"""
    for table in _CITY_TABLES
)

DUPLICATE_ROWS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS dataset, coalesce(sum(copies), 0)::BIGINT AS n_rows,
       coalesce(sum(copies - 1), 0)::BIGINT AS n_duplicates,
       count(*) FILTER (copies > 1) AS n_repeated
FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL)"""
    for table in _CITY_TABLES
)

DUPLICATE_PANEL_KEYS = f"""
SELECT release_date, lower({strip("county_name")}) AS county_key, month_date_yyyymm,
       count(*) AS n_rows,
       count(DISTINCT [median_listing_price, median_listing_price_per_square_foot]) > 1
           AS conflicting
FROM county_panel
GROUP BY ALL
HAVING count(*) > 1
"""

UNMAPPABLE_RECORDS = f"""
SELECT dataset, record_id,
       CASE WHEN {is_located()} IS NOT TRUE THEN 'missing'
            WHEN {is_in_map_bounds("longitude", "latitude")} THEN 'swapped'
            ELSE 'out_of_bounds' END AS reason
FROM {CITY_EVENTS}
WHERE {is_in_map_bounds()} IS NOT TRUE
"""


def _vocabulary(
    table: str,
    tagged_sql: str,
    join_keys: str,
    category_col: str,
    subcategory_col: str,
    time_col: str,
) -> str:
    return f"""
SELECT '{table}' AS dataset, {category_col} AS category, count(*) AS n_rows,
       count(*) - count(has_topic) AS n_untagged, count(DISTINCT {subcategory_col}) AS n_subcategories,
       min({time_col})::DATE AS first_seen, max({time_col})::DATE AS last_seen
FROM {table} LEFT JOIN (SELECT DISTINCT {join_keys}, true AS has_topic FROM {tagged_sql}) USING ({join_keys})
GROUP BY {category_col}"""


CATEGORY_VOCABULARY = " UNION ALL ".join(
    (
        _vocabulary(
            "service_requests",
            request_topics(),
            "service_request_id, loaded_at",
            "service_name",
            "service_subtype",
            "requested_datetime",
        ),
        _vocabulary(
            "incidents",
            incident_topics(),
            "row_id",
            "incident_category",
            "incident_subcategory",
            "incident_date",
        ),
    )
)

CITY_SPELLING_AUDIT = f"""
WITH spellings AS (
    SELECT city, count(*) AS n_rows, {IN_CITY} AS accepted,
           -- DuckDB counts edits in bytes, so every other character is narrowed to one byte.
           regexp_replace(lower({strip("city")}), '[^ -~]', '?', 'g') AS narrow
    FROM businesses WHERE city IS NOT NULL GROUP BY city
)
SELECT city, n_rows, accepted, levenshtein(narrow, 'san francisco')::INT AS distance,
       NOT accepted AND distance <= 3 AS near_miss
FROM spellings
"""

RULE_MATCHES = "UNION ALL".join(f"""
SELECT rule_id, dataset, topic, count(n_rules) AS n_rows,
       count(*) FILTER (n_rules = 1) AS n_own_rows
FROM topic_rules LEFT JOIN (
    SELECT unnest(rules) AS rule_id, len(rules) AS n_rules
    FROM (SELECT (SELECT list(rule_id) FROM topic_rules AS rule
                  WHERE dataset = '{table}' AND {matches_rule(table)}) AS rules
          FROM {table} AS e)
) USING (rule_id)
WHERE dataset = '{table}' GROUP BY ALL
""" for table in RULE_CONDITIONS)
