"""DuckDB SQL equivalents of the ingest jobs."""

from citydesk.functions.sql import (
    CURRENT_REQUESTS,
    month_start,
    parse_identifier,
    parse_number,
    parse_year_month,
    request_topics,
    strip,
)

_PAGES_CTE = """
WITH documents AS (
    SELECT *, try_cast(body AS JSON) AS document FROM portal_pages
), listed AS (
    SELECT *, if(json_type(document) = 'OBJECT', document -> 'results', document) AS results
    FROM documents
), attempts AS (
    SELECT *, json_extract(results, '$[*]') AS records,
           coalesce(http_status = 200 AND json_type(results) = 'ARRAY'
               AND len([1 FOR one IN records IF json_type(one) = 'OBJECT']) = len(records),
               false) AS readable
    FROM listed
), used AS (
    SELECT * FROM attempts WHERE readable
    QUALIFY row_number() OVER (
        PARTITION BY pull_id, page_offset ORDER BY fetched_at DESC, page_id DESC) = 1
), entries AS (
    SELECT dataset, pull_id, page_id, (generate_subscripts(records, 1) - 1)::INT AS position,
           unnest(records) AS record
    FROM used
)"""


def _json_text_sql(key: str) -> str:
    return f"(record ->> '{key}')"


def _texts(*keys: str) -> str:
    return ", ".join(f"{_json_text_sql(key)} AS {key}" for key in keys)


def _json_timestamp_sql(key: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return f"""CASE WHEN regexp_full_match({_json_text_sql(key)}, '{pattern}')
        THEN try_cast({_json_text_sql(key)} AS TIMESTAMP) END AS {key}"""


LANDED_REQUESTS = f"""{_PAGES_CTE}
SELECT page_id, position, {parse_identifier(_json_text_sql("service_request_id"))} AS service_request_id,
       {_json_timestamp_sql("requested_datetime")},
       {_texts("status_description", "service_name", "service_subtype", "service_details")},
       {_texts("agency_responsible", "source", "address", "neighborhoods_sffind_boundaries")},
       {_texts("supervisor_district", "police_district")},
       {parse_number(_json_text_sql("lat"))} AS lat, {parse_number(_json_text_sql("long"))} AS long
FROM entries WHERE dataset = 'service_requests'
"""

_HAS_POINT = " AND ".join(
    f"json_type(record, '$.location.coordinates[{index}]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    for index in (0, 1)
)

LANDED_PERMITS = f"""{_PAGES_CTE}
SELECT page_id, position, {parse_identifier(_json_text_sql("record_id"))} AS record_id,
       {_texts("permit_number", "permit_type_definition", "description", "status")},
       {_json_timestamp_sql("issued_date")}, {_json_timestamp_sql("completed_date")}, {_texts("estimated_cost")},
       CASE WHEN {_HAS_POINT} THEN (record ->> '$.location.coordinates[1]')::DOUBLE END AS latitude,
       CASE WHEN {_HAS_POINT} THEN (record ->> '$.location.coordinates[0]')::DOUBLE END AS longitude
FROM entries WHERE dataset = 'permits'
"""

PULL_COMPLETENESS = f"""{_PAGES_CTE}, chained AS (
    SELECT pull_id, len(records) AS n_records,
           page_offset = lag(page_offset + page_limit, 1, 0) OVER pull
               AND if(lead(page_id) OVER pull IS NULL, len(records) < page_limit,
                      len(records) = page_limit) AS in_place
    FROM used WINDOW pull AS (PARTITION BY pull_id ORDER BY page_offset)
)
SELECT pull_id, n_attempts, n_unreadable, count(n_records) AS n_pages,
       coalesce(sum(n_records), 0)::BIGINT AS n_records,
       coalesce(bool_and(in_place), false) AS complete
FROM (SELECT pull_id, count(*) AS n_attempts, count(*) FILTER (NOT readable) AS n_unreadable
      FROM attempts GROUP BY ALL)
LEFT JOIN chained USING (pull_id)
GROUP BY ALL
"""

REQUESTS_FROM_COMPLETE_PULLS = f"""
SELECT landed.* EXCLUDE (page_id, position), fetched_at AS loaded_at
FROM ({LANDED_REQUESTS}) AS landed
JOIN portal_pages USING (page_id)
JOIN ({PULL_COMPLETENESS}) USING (pull_id)
WHERE complete AND service_request_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY service_request_id ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1
"""


def _fill_missing_sql(key: str, default: str = "N/A") -> str:
    return f"""if(bool_or(list_contains(json_keys(record), '{key}')) OVER (PARTITION BY pull_id),
        coalesce({_json_text_sql(key)}, '{default}'), 'Not Available') AS {key}"""


FILLED_REQUESTS = f"""{_PAGES_CTE}
SELECT page_id, position, pull_id, {_fill_missing_sql("neighborhoods_sffind_boundaries")},
       {_fill_missing_sql("supervisor_district")}, {_fill_missing_sql("service_name")},
       {_fill_missing_sql("service_subtype", "")}, {_fill_missing_sql("service_details", "")}, {_fill_missing_sql("source")},
       {_fill_missing_sql("agency_responsible")}
FROM entries WHERE dataset = 'service_requests'
"""


def _fields(line: str) -> str:
    quote = '"'
    return f"""[if(field LIKE '"%"', replace(field[2:-2], '{quote * 2}', '"'), field)
        FOR field IN regexp_extract_all({line} || ',', '((?:"[^"]*")+|[^,]*),', 1)]"""


_FILES = rf"""
WITH files AS (
    SELECT file_id, string_split_regex(coalesce(body, ''), '\r?\n') AS lines,
           {_fields("lines[1]")} AS header
    FROM listing_files
)"""

_MEASURES = [
    "median_listing_price",
    "median_listing_price_per_square_foot",
    "active_listing_count",
    "median_days_on_market",
]


def _missing_columns_sql(names: list[str]) -> str:
    return f"array_to_string([name FOR name IN {sorted(names)} IF name NOT IN header], ',')"


def _field_by_name(name: str) -> str:
    return f"fields[list_position(header, '{name}')]"


LISTING_FILE_VALIDATION = f"""{_FILES}
SELECT file_id, {_missing_columns_sql(["cbsa_code", "month_date_yyyymm"])} AS missing_required,
       {_missing_columns_sql(_MEASURES)} AS missing_measures,
       len([line FOR line IN lines[2:] IF line <> '']) AS n_lines,
       CASE WHEN missing_required <> '' THEN 'missing_columns' WHEN n_lines = 0 THEN 'empty'
            ELSE 'ok' END AS verdict
FROM files
"""

LISTING_ROWS = f"""{_FILES}, numbered AS (
    SELECT file_id, header, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
    FROM files
)
SELECT file_id, line_no, {parse_identifier(_field_by_name("cbsa_code"))} AS cbsa_code,
       {parse_year_month(_field_by_name("month_date_yyyymm"))} AS date,
       {", ".join(f"{parse_number(strip(_field_by_name(name)))} AS {name}" for name in _MEASURES)}
FROM (SELECT *, {_fields("line")} AS fields FROM numbered)
WHERE line_no > 1 AND cbsa_code IS NOT NULL AND date IS NOT NULL
"""

CONSOLIDATED_LISTINGS = f"""
SELECT cbsa_code, date, {", ".join(_MEASURES)}, file_id, count(*) OVER cell AS n_lines,
       count(DISTINCT [{", ".join(_MEASURES)}]) OVER cell > 1 AS restated
FROM ({LISTING_ROWS}) JOIN listing_files USING (file_id)
WINDOW cell AS (PARTITION BY cbsa_code, date)
QUALIFY row_number() OVER (cell ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
"""

CURRENT_REQUEST_VERSIONS = f"""
SELECT service_request_id, requested_datetime, status_description, service_name, service_subtype,
       service_details, address, lat, long, loaded_at, first_loaded_at
FROM {CURRENT_REQUESTS}
JOIN (SELECT service_request_id, min(loaded_at) AS first_loaded_at FROM service_requests
      GROUP BY ALL) USING (service_request_id)
"""

DISTINCT_MONTHLY_COUNTS = f"""
SELECT topic, {month_start("requested_datetime")} AS month_start,
       count(DISTINCT service_request_id) AS n_requests,
       count(DISTINCT service_request_id) FILTER (status_description = 'Open') AS n_open
FROM {request_topics()} SEMI JOIN {CURRENT_REQUESTS} USING (service_request_id, loaded_at)
WHERE requested_datetime IS NOT NULL
GROUP BY ALL
"""

RECORD_FIELDS = f"""{_PAGES_CTE.replace("WITH", "WITH RECURSIVE", 1)}, fields AS (
    SELECT dataset, pull_id, page_id, position, NULL::VARCHAR AS path, record AS value FROM entries
    UNION ALL
    SELECT dataset, pull_id, page_id, position, concat_ws('.', path, key),
           json_extract(value, '$.*')[len(keys) + 1 - list_position(list_reverse(keys), key)]
    FROM (SELECT *, json_keys(value) AS keys, unnest(list_distinct(json_keys(value))) AS key
          FROM fields)
), declared AS (
    SELECT table_name AS dataset, column_name AS path,
           if(column_name = 'location', 'object', 'string') AS declared_type
    FROM information_schema.columns WHERE column_name <> 'loaded_at'
    UNION ALL VALUES ('permits', 'location.type', 'string'),
                     ('permits', 'location.coordinates', 'array')
), typed AS (
    SELECT *, CASE coalesce(json_type(value), 'NULL') WHEN 'VARCHAR' THEN 'string'
                   WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                   WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
    FROM fields WHERE path IS NOT NULL AND dataset IN ('service_requests', 'permits')
)
SELECT dataset, pull_id, path, json_type, count(DISTINCT (page_id, position)) AS n_records,
       CASE WHEN declared_type IS NULL THEN 'new'
            WHEN json_type IN (declared_type, 'null') THEN 'declared' ELSE 'retyped' END AS state
FROM typed LEFT JOIN declared USING (dataset, path) GROUP BY ALL
"""
