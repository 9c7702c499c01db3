"""City-specific settings. Operators and functions receive them as arguments."""

from datetime import date, datetime

from citydesk.functions.geo import BoundingBox

# Default run date and timestamp. Library code never reads the system clock, which keeps runs
# reproducible; the CLI passes in the current values.
RUN_DATE = date(2025, 11, 10)
RUN_TIMESTAMP = datetime(2025, 11, 10, 3, 0)

# Start dates for the year-over-year charts and the county charts.
CHART_START = date(2020, 1, 1)
COUNTY_CHART_START = date(2019, 1, 1)

# Lookback for the incident charts, in years before the run year.
INCIDENT_CHART_YEARS_BACK = 5

# Weekly maps cover their latest date plus this many preceding days.
WEEK_DAYS_BACK = 7

# Bounding box of the city map.
MAP_BOUNDS = BoundingBox(south=37.71, north=37.84, west=-122.51, east=-122.36)

# Canonical city name and the spelling variants accepted by the business products.
CITY_NAME = "San Francisco"
CITY_SPELLINGS = (
    "San Francisco",
    "San Fran",
    "SF",
    "San Francisceo",
    "San Franciscce",
    "San Francicsco",
    "Santo Francisco",
)

# Statistical area (CBSA) code of the city's metro area.
HOME_METRO = 41860

# Counties to chart: lowercase name in the national file mapped to its display label.
COUNTY_LABELS = {
    "alameda, ca": "Alameda County",
    "contra costa, ca": "Contra Costa County",
    "marin, ca": "Marin County",
    "napa, ca": "Napa County",
    "san francisco, ca": "San Francisco County",
    "san mateo, ca": "San Mateo County",
    "santa clara, ca": "Santa Clara County",
    "solano, ca": "Solano County",
    "sonoma, ca": "Sonoma County",
}

# The city's published maximum response times per request topic, in calendar days or weekdays.
SLA_CALENDAR_DAYS = {"street_cleaning": 21, "graffiti": 20, "trees": 90}
SLA_WEEKDAYS = {"abandoned_vehicles": 5, "sewage": 1, "street_defects": 3}

# Default custom maps and charts, each defined by a filter. They can be overridden per run.
CUSTOM_PRODUCTS = (
    {
        "name": "phoned_open",
        "table": "service_requests",
        "date_column": "requested_datetime",
        "condition": "source = 'Phone' AND status_description <> 'Closed'",
    },
    {
        "name": "online_or_late",
        "table": "incidents",
        "date_column": "incident_date",
        "condition": (
            "filed_online = 'true' OR report_datetime > incident_datetime + INTERVAL '2' DAY"
        ),
    },
    {
        "name": "kitchen_work",
        "table": "permits",
        "date_column": "issued_date",
        "condition": "lower(description) LIKE '%kitchen%'",
    },
    {
        "name": "moved_eateries",
        "table": "businesses",
        "date_column": "location_start_date",
        "condition": "naic_code_description = 'Eateries' AND dba_start_date < location_start_date",
    },
)
