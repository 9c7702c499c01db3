"""Equivalent DuckDB SQL queries for the housing jobs."""

from citydesk.functions.sql import (
    parse_number,
    parse_year_month,
    strip,
    title_case,
    year_matrix,
)

_COUNTIES = (
    "alameda",
    "contra costa",
    "marin",
    "napa",
    "san francisco",
    "san mateo",
    "santa clara",
    "solano",
    "sonoma",
)
_COUNTY_KEY = f"lower({strip('county_name')})"
_IS_LISTED = f"county_key IN {tuple(f'{county}, ca' for county in _COUNTIES)}"
_LISTED_LABEL = f"{title_case('county_key[:-5]')} || ' County'"


def _latest_release_sql(table: str) -> str:
    return f"""(SELECT *, {parse_year_month("month_date_yyyymm")} AS date FROM {table}
        WHERE release_date = (SELECT max(release_date) FROM {table}) AND date IS NOT NULL)"""


def _unpivot_sql(source: str) -> str:
    return f"""(SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
        FROM (SELECT * REPLACE (active_listing_count::DOUBLE AS active_listing_count) FROM {source})
        UNPIVOT INCLUDE NULLS (value FOR metric IN (median_listing_price,
            median_listing_price_per_square_foot, active_listing_count, median_days_on_market)))"""


_METRO_CELLS = _unpivot_sql(_latest_release_sql("metro_panel"))

ALL_METRO_ROLLING_SERIES = f"""
SELECT cbsa_code, metric, date, value, avg(value) OVER recent AS value_rolling_12m,
       (count(value) OVER recent)::INT AS n_values
FROM {_METRO_CELLS}
WINDOW recent AS (PARTITION BY cbsa_code, metric ORDER BY date ROWS 11 PRECEDING)
"""

METRO_METRIC_SERIES = f"""
SELECT metric, date, value, value_rolling_12m FROM ({ALL_METRO_ROLLING_SERIES})
WHERE cbsa_code = 41860
"""

METRO_METRIC_MATRIX = year_matrix(
    f"""SELECT metric, date AS month_start, value FROM {_METRO_CELLS}
        WHERE cbsa_code = 41860 AND year(date) >= 2020""",
    ["metric"],
)

ALL_METRO_YEAR_MATRIX = year_matrix(
    f"""SELECT cbsa_code, metric, date AS month_start, value FROM {_METRO_CELLS}
        WHERE year(date) BETWEEN 2020 AND 2025""",
    ["cbsa_code", "metric"],
)

PANEL_MONTH_GAPS = f"""
SELECT cbsa_code, (before + INTERVAL 1 MONTH)::DATE AS gap_start,
       (date - INTERVAL 1 MONTH)::DATE AS gap_end,
       (date_diff('month', before, date) - 1)::INT AS n_months
FROM (SELECT *, lag(date) OVER (PARTITION BY cbsa_code ORDER BY date) AS before
      FROM {_latest_release_sql("metro_panel")})
WHERE n_months > 0
"""


def _median_polish_sql(n_iterations: int) -> str:
    query = f"""SELECT cbsa_code, date, active_listing_count::DOUBLE AS value,
        0::DOUBLE AS year_effect, 0::DOUBLE AS month_effect, value AS residual
        FROM {_latest_release_sql("metro_panel")} WHERE value IS NOT NULL"""
    for unit in ("year", "month") * n_iterations:
        query = f"""SELECT * EXCLUDE (middle)
            REPLACE ({unit}_effect + middle AS {unit}_effect, residual - middle AS residual)
        FROM (SELECT *, median(residual) OVER (PARTITION BY cbsa_code, {unit}(date)) AS middle
              FROM ({query}))"""
    return query


METRO_SEASONAL_POLISH = _median_polish_sql(5)

COUNTY_COMPARISON = f"""
SELECT date, {_LISTED_LABEL} AS county,
       {parse_number(strip("median_listing_price_per_square_foot"))} AS price_per_sqft,
       {parse_number(strip("median_listing_price"))} AS median_price
FROM (SELECT *, {_COUNTY_KEY} AS county_key FROM {_latest_release_sql("county_panel")})
WHERE {_IS_LISTED} AND year(date) >= 2019 AND coalesce(price_per_sqft, median_price) IS NOT NULL
"""

_COUNTY_COLUMNS = ", ".join(
    f"max(value) FILTER (lower(county) = '{county} county') AS {county.replace(' ', '_')}"
    for county in _COUNTIES
)

COUNTY_CHART_MATRICES = f"""
SELECT metric, date::VARCHAR AS month, {_COUNTY_COLUMNS}
FROM ({COUNTY_COMPARISON})
UNPIVOT INCLUDE NULLS (value FOR metric IN (price_per_sqft, median_price))
GROUP BY ALL
"""

COUNTY_LABEL_LOOKUP = f"""
SELECT county_key, if({_IS_LISTED}, {_LISTED_LABEL}, {title_case("county_key")}) AS label,
       {_IS_LISTED} AS listed, n_rows, n_spellings
FROM (SELECT {_COUNTY_KEY} AS county_key, count(*) AS n_rows,
             count(DISTINCT county_name) AS n_spellings
      FROM county_panel GROUP BY ALL)
"""

COUNTY_PRICE_RANKS = f"""
WITH prices AS (
    SELECT {_COUNTY_KEY} AS county_key, date,
           {strip("regexp_extract(county_key, ',([^,]*)$', 1)")} AS state,
           {parse_number(strip("median_listing_price"))} AS price
    FROM {_latest_release_sql("county_panel")}
    WHERE price > 0
    QUALIFY count(*) OVER (PARTITION BY county_key, date) = 1
)
SELECT now.*, (rank() OVER (PARTITION BY now.state, now.date ORDER BY now.price DESC))::INT
           AS state_rank,
       now.price / before.price AS year_ratio
FROM prices AS now
LEFT JOIN prices AS before
    ON before.county_key = now.county_key AND before.date = now.date - INTERVAL 12 MONTH
WHERE year(now.date) >= 2019
"""

ARCHIVED_SNAPSHOTS = " UNION ALL ".join(
    f"""
SELECT '{feed}' AS feed, strftime(release_date, '%Y%m%dT000000Z') AS snapshot_id,
       count(*) AS n_rows, count(DISTINCT {region_key}) AS n_places,
       count(DISTINCT month_date_yyyymm) AS n_months,
       count(*) - count(median_listing_price) AS n_null_prices
FROM {feed}_panel GROUP BY release_date"""
    for feed, region_key in (("metro", "cbsa_code"), ("county", "county_name"))
)

HOUSING_RELEASE_REVISIONS = f"""
WITH steps AS (
    SELECT release_date AS later, lag(release_date) OVER (ORDER BY release_date) AS earlier
    FROM (SELECT DISTINCT release_date FROM metro_panel)
    QUALIFY earlier IS NOT NULL
), compared AS (
    SELECT later AS release_date, cbsa_code, month_date_yyyymm, metric,
           max(value) FILTER (cells.release_date = earlier) AS old_value,
           max(value) FILTER (cells.release_date = later) AS new_value
    FROM {_unpivot_sql("metro_panel")} AS cells JOIN steps ON cells.release_date IN (earlier, later)
    GROUP BY later, cbsa_code, month_date_yyyymm, metric
)
SELECT *, CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'withdrawn'
               ELSE 'revised' END AS change
FROM compared
WHERE old_value IS DISTINCT FROM new_value
"""

_COLUMNS_WITH_DATE = f"*, {parse_year_month('month_date_yyyymm')} AS date"
_HOME_METRO = f"(SELECT {_COLUMNS_WITH_DATE} FROM metro_panel WHERE cbsa_code = 41860)"
_LISTED_COUNTIES = f"""(
    SELECT release_date, date, {_LISTED_LABEL} AS county,
           {parse_number(strip("median_listing_price_per_square_foot"))} AS price_per_sqft,
           {parse_number(strip("median_listing_price"))} AS median_price,
           year(date) >= 2019 AND coalesce(price_per_sqft, median_price) IS NOT NULL AS counts
    FROM (SELECT {_COLUMNS_WITH_DATE}, {_COUNTY_KEY} AS county_key FROM county_panel) WHERE {_IS_LISTED})"""

CHARTABLE_RELEASES = f"""
SELECT 'metro' AS feed, release_date FROM {_HOME_METRO} GROUP BY release_date
HAVING count(date) = count(*) AND max(year(date)) >= 2020
UNION ALL
SELECT 'county', release_date FROM {_LISTED_COUNTIES} GROUP BY release_date
HAVING count(date) = count(*)
   AND count(DISTINCT (county, date)) FILTER (counts) = count(*) FILTER (counts)
"""

CHART_CELLS_BY_RELEASE = f"""
SELECT 'metro' AS feed, metric, '41860' AS place, date, value, release_date,
       avg(value) OVER (PARTITION BY release_date, metric ORDER BY date ROWS 11 PRECEDING)
           AS value_rolling_12m
FROM {_unpivot_sql(_HOME_METRO)} QUALIFY year(date) >= 2020 AND value IS NOT NULL
UNION ALL
SELECT 'county', metric, county, date, value, release_date, NULL
FROM {_LISTED_COUNTIES} UNPIVOT (value FOR metric IN (price_per_sqft, median_price)) WHERE counts
"""
