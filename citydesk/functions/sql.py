"""SQL fragments for the DuckDB reference queries used to verify job results.

Every job package has a `sql` module with one query per job, reading the input tables as views.
The queries favour clarity over speed, share no logic with the Spark code, and assume the default
run date. The tests compare the DuckDB and Spark results.
"""

from collections.abc import Sequence

RUN_DATE = "DATE '2025-11-10'"
RUN_TIMESTAMP = "TIMESTAMP '2025-11-10 03:00:00'"

IN_CITY = """city IN ('San Francisco', 'San Fran', 'SF', 'San Francisceo', 'San Franciscce',
                     'San Francicsco', 'Santo Francisco')"""


def strip(text: str) -> str:
    return rf"regexp_replace({text}, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')"


def title_case(text: str) -> str:
    tokens = rf"regexp_extract_all({text}, '\pL+|\PL+')"
    return f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], '')"


def humanize_code(code: str) -> str:
    words = f"replace({code}, '_', ' ')"
    return f"(upper({words}[1]) || lower({words}[2:]))"


def _extract_street(address: str) -> str:
    return strip(f"split_part({address}, ',', 1)")


def address_key(address: str) -> str:
    return f"upper({_extract_street(address)})"


def short_address(address: str, whole_word: bool = True) -> str:
    street = title_case(_extract_street(address))
    pattern = "^(St|Ave|Blvd|Rd|Dr|Ln|Ct|Pl|Hwy)" + (
        r"(?:[^\pL\p{Nd}]|$)" if whole_word else ""
    )
    suffix = f"regexp_extract(word, '{pattern}', 1)"
    return f"""array_to_string(list_transform(string_split({street}, ' '), lambda word, place:
        if(place = 1, word, upper({suffix}) || word[length({suffix}) + 1:])), ' ')"""


def neighborhood_key(text: str) -> str:
    return f"coalesce(nullif(lower({strip(text)}), ''), 'n/a')"


def month_start(time: str) -> str:
    return f"date_trunc('month', {time})::DATE"


def format_news_month_day(day: str) -> str:
    return f"""(['Jan.', 'Feb.', 'March', 'April', 'May', 'June', 'July', 'Aug.', 'Sept.', 'Oct.',
        'Nov.', 'Dec.'][month({day})] || ' ' || day({day}))"""


def format_news_datetime(time: str) -> str:
    return f"""({format_news_month_day(time)} || ', ' || year({time}) || ', ' ||
        CASE strftime({time}, '%H:%M') WHEN '00:00' THEN 'midnight' WHEN '12:00' THEN 'noon'
        ELSE replace(strftime({time}, '%-I:%M'), ':00', '')
            || if(hour({time}) < 12, ' a.m.', ' p.m.') END)"""


def rounded_age(time: str, as_of: str, unit_seconds: int) -> str:
    tenths = f"(epoch_us({as_of}) - epoch_us({time})) / {unit_seconds * 100_000}"
    return f"(round_even({tenths}, 0) / 10 + 0.0)"


def parse_number(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def parse_identifier(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '\d{{1,18}}') THEN try_cast({text} AS BIGINT) END"


def parse_year_month(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}(0[1-9]|1[0-2])')
        THEN try_strptime({text}, '%Y%m')::DATE END"""


def is_located(latitude: str = "latitude", longitude: str = "longitude") -> str:
    return f"(isfinite({latitude}) AND isfinite({longitude}))"


def is_in_map_bounds(latitude: str = "latitude", longitude: str = "longitude") -> str:
    return f"({latitude} BETWEEN 37.71 AND 37.84 AND {longitude} BETWEEN -122.51 AND -122.36)"


def haversine_metres(a: str, b: str) -> str:
    return f"""2 * 6371000 * asin(sqrt(pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2)
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
          * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2)))"""


def year_matrix(subquery: str, keys: Sequence[str]) -> str:
    """Build a month-by-year pivot of a subquery that returns `keys`, `month_start` and `value`."""
    year_cols = ", ".join(
        f"max(value) FILTER (month_start = make_date({year}, number, 1)) AS y{year}"
        for year in range(2020, 2026)
    )
    group_cols = "".join(f"{key}, " for key in keys)
    return f"""
SELECT {group_cols}strftime(make_date(2000, number, 1), '%b') AS month, {year_cols}
FROM (SELECT *, unnest(range(1, 13)) AS number FROM ({subquery}))
GROUP BY {group_cols}number
"""


COST = r"""CASE WHEN regexp_full_match(estimated_cost, '\d+\.?\d*|\.\d+')
    THEN try_cast(estimated_cost AS DOUBLE) END"""

COST_LABEL = f"""CASE WHEN estimated_cost IS NULL THEN '0'
    ELSE coalesce(format('{{:,}}', round_even({COST}, 0)::BIGINT), 'Unknown') END"""

PERMIT_ADDRESS = """coalesce(list_aggregate(
    [part FOR part IN [street_number, street_name, street_suffix] IF part <> 'Not Available'],
    'string_agg', ' '), 'Address Unknown')"""

BUSINESS_ACTIVITY = """CASE
    WHEN dba_start_date::DATE = location_start_date::DATE THEN 'New Business'
    WHEN dba_start_date::DATE < location_start_date::DATE THEN 'Business Relocation'
    ELSE 'Unknown' END"""


# Per-table mapping from each topic rule condition to the column it filters on.
RULE_CONDITIONS = {
    "service_requests": {
        "category": "service_name",
        "subcategory": "service_subtype",
        "details": "service_details",
        "agency": "agency_responsible",
    },
    "incidents": {
        "category": "incident_category",
        "subcategory": "incident_subcategory",
    },
}


def matches_rule(table: str) -> str:
    """Build a predicate that checks a row of `table` (alias `e`) against all `rule` conditions."""
    return " AND ".join(
        f"(rule.{key} IS NULL OR if(is_pattern, e.{col} LIKE rule.{key}, e.{col} = rule.{key}))"
        for key, col in RULE_CONDITIONS[table].items()
    )


def _with_topics(table: str, rule_filter: str) -> str:
    return f"""(SELECT e.*, unnest((SELECT list(DISTINCT topic) FROM topic_rules AS rule
        WHERE dataset = '{table}' AND {rule_filter} AND {matches_rule(table)})) AS topic
        FROM {table} AS e)"""


def request_topics(rule_filter: str = "true") -> str:
    """Build a subquery that adds `topic` to requests using the rules matching `rule_filter`."""
    return _with_topics("service_requests", rule_filter)


def incident_topics(rule_filter: str = "true") -> str:
    """Build a subquery that adds `topic` to incidents using the rules matching `rule_filter`."""
    return _with_topics("incidents", rule_filter)


PERMIT_TOPICS = """(
    SELECT *, 'permits_issued' AS topic, issued_date AS time FROM permits
    UNION ALL SELECT *, 'permits_completed', completed_date FROM permits)"""


def topic_events(rule_filter: str = "true") -> str:
    """Build a subquery that unions request and incident topic rows under a common schema.

    Each row includes the latest `time` value in its source table.
    """
    return f"""(
    SELECT 'service_requests' AS dataset, topic, service_request_id AS record_id,
           requested_datetime AS time, requested_datetime AS event_time, lat AS latitude,
           long AS longitude, 0 AS days_back,
           (SELECT max(requested_datetime) FROM service_requests) AS table_newest
    FROM {request_topics(rule_filter)}
    UNION ALL
    SELECT 'incidents', topic, row_id, incident_date, incident_datetime, latitude, longitude, 7,
           (SELECT max(incident_date) FROM incidents)
    FROM {incident_topics(rule_filter)})"""


TOPICS_WITH_RULES = """(SELECT DISTINCT dataset, topic FROM topic_rules
    WHERE dataset IN ('service_requests', 'incidents'))"""

CURRENT_REQUESTS = """(SELECT * FROM service_requests
    QUALIFY row_number() OVER (PARTITION BY service_request_id ORDER BY loaded_at DESC) = 1)"""

CITY_EVENTS = """(
    SELECT 'service_requests' AS dataset, service_request_id AS record_id,
           requested_datetime AS event_time, service_name AS category, status_description AS status,
           neighborhoods_sffind_boundaries AS neighborhood, lat AS latitude, long AS longitude
    FROM service_requests
    UNION ALL
    SELECT 'incidents', row_id, incident_datetime, incident_category, resolution,
           analysis_neighborhood, latitude, longitude
    FROM incidents
    UNION ALL
    SELECT 'permits', record_id, issued_date, permit_type_definition, status,
           neighborhoods_analysis_boundaries, location.coordinates[2], location.coordinates[1]
    FROM permits
    UNION ALL
    SELECT 'businesses', location_id, location_start_date, naic_code_description, NULL,
           neighborhoods_analysis_boundaries, location.coordinates[2], location.coordinates[1]
    FROM businesses)"""
