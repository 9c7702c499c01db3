"""Input table schemas, declared as mappings from column name to Spark SQL type."""

from collections.abc import Iterable, Mapping

Schema = Mapping[str, str]

TEXT = "string"
BIGINT = "bigint"
DOUBLE = "double"
TIMESTAMP_NTZ = "timestamp_ntz"
POINT = "struct<type: string, coordinates: array<double>>"

SERVICE_REQUESTS: Schema = {
    "service_request_id": BIGINT,
    "requested_datetime": TIMESTAMP_NTZ,
    "status_description": TEXT,
    "service_name": TEXT,
    "service_subtype": TEXT,
    "service_details": TEXT,
    "agency_responsible": TEXT,
    "source": TEXT,
    "address": TEXT,
    "neighborhoods_sffind_boundaries": TEXT,
    "supervisor_district": TEXT,
    "police_district": TEXT,
    "lat": DOUBLE,
    "long": DOUBLE,
    "loaded_at": TIMESTAMP_NTZ,
}

INCIDENTS: Schema = {
    "row_id": BIGINT,
    "incident_id": BIGINT,
    "incident_number": BIGINT,
    "incident_datetime": TIMESTAMP_NTZ,
    "incident_date": TIMESTAMP_NTZ,
    "incident_time": TEXT,
    "incident_year": TEXT,
    "incident_day_of_week": TEXT,
    "report_datetime": TIMESTAMP_NTZ,
    "cad_number": TEXT,
    "report_type_code": TEXT,
    "report_type_description": TEXT,
    "filed_online": TEXT,
    "incident_code": TEXT,
    "incident_category": TEXT,
    "incident_subcategory": TEXT,
    "incident_description": TEXT,
    "resolution": TEXT,
    "intersection": TEXT,
    "cnn": TEXT,
    "police_district": TEXT,
    "analysis_neighborhood": TEXT,
    "supervisor_district": TEXT,
    "supervisor_district_2012": TEXT,
    "latitude": DOUBLE,
    "longitude": DOUBLE,
}

PERMITS: Schema = {
    "record_id": BIGINT,
    "permit_number": TEXT,
    "permit_type_definition": TEXT,
    "description": TEXT,
    "status": TEXT,
    "issued_date": TIMESTAMP_NTZ,
    "completed_date": TIMESTAMP_NTZ,
    "estimated_cost": TEXT,
    "street_number": TEXT,
    "street_name": TEXT,
    "street_suffix": TEXT,
    "neighborhoods_analysis_boundaries": TEXT,
    "supervisor_district": TEXT,
    "location": POINT,
}

BUSINESSES: Schema = {
    "location_id": BIGINT,
    "certificate_number": TEXT,
    "ownership_name": TEXT,
    "dba_name": TEXT,
    "full_business_address": TEXT,
    "city": TEXT,
    "dba_start_date": TIMESTAMP_NTZ,
    "location_start_date": TIMESTAMP_NTZ,
    "naic_code_description": TEXT,
    "neighborhoods_analysis_boundaries": TEXT,
    "supervisor_district": TEXT,
    "location": POINT,
}

METRO_PANEL: Schema = {
    "cbsa_code": BIGINT,
    "month_date_yyyymm": TEXT,
    "release_date": "date",
    "cbsa_title": TEXT,
    "median_listing_price": DOUBLE,
    "median_listing_price_per_square_foot": DOUBLE,
    "active_listing_count": BIGINT,
    "median_days_on_market": DOUBLE,
}

COUNTY_PANEL: Schema = {
    "county_name": TEXT,
    "month_date_yyyymm": TEXT,
    "release_date": "date",
    "median_listing_price": TEXT,
    "median_listing_price_per_square_foot": TEXT,
}

LISTING_FILES: Schema = {"file_id": BIGINT, "received_at": TIMESTAMP_NTZ, "body": TEXT}

PORTAL_PAGES: Schema = {
    "page_id": BIGINT,
    "pull_id": BIGINT,
    "dataset": TEXT,
    "page_offset": BIGINT,
    "page_limit": "int",
    "fetched_at": TIMESTAMP_NTZ,
    "http_status": "int",
    "body": TEXT,
}

SOURCE_CHECKS: Schema = {
    "check_id": BIGINT,
    "feed": TEXT,
    "checked_at": TIMESTAMP_NTZ,
    "etag": TEXT,
    "last_modified": TEXT,
    "release_date": "date",
}

TOPIC_RULES: Schema = {
    "rule_id": BIGINT,
    "dataset": TEXT,
    "topic": TEXT,
    "in_trend": "boolean",
    "is_pattern": "boolean",
    "category": TEXT,
    "subcategory": TEXT,
    "details": TEXT,
    "agency": TEXT,
}

REQUEST_CLOSURES: Schema = {
    "service_request_id": BIGINT,
    "closed_datetime": TIMESTAMP_NTZ,
}

PRODUCT_TEXTS: Schema = {
    "product_id": BIGINT,
    "kind": TEXT,
    "dataset": TEXT,
    "topic": TEXT,
    "caption_template": TEXT,
    "tooltip_template": TEXT,
}

TABLES: Mapping[str, Schema] = {
    "service_requests": SERVICE_REQUESTS,
    "incidents": INCIDENTS,
    "permits": PERMITS,
    "businesses": BUSINESSES,
    "metro_panel": METRO_PANEL,
    "county_panel": COUNTY_PANEL,
    "listing_files": LISTING_FILES,
    "portal_pages": PORTAL_PAGES,
    "source_checks": SOURCE_CHECKS,
    "topic_rules": TOPIC_RULES,
    "request_closures": REQUEST_CLOSURES,
    "product_texts": PRODUCT_TEXTS,
}

# User-maintained tables, required only by the jobs that use them.
USER_TABLES: Mapping[str, Schema] = {"address_watchlist": {"pattern": TEXT}}

# Key and measure columns of a metro housing file.
METRO_KEYS = ("cbsa_code", "month_date_yyyymm")
METRO_MEASURES = (
    "median_listing_price",
    "median_listing_price_per_square_foot",
    "active_listing_count",
    "median_days_on_market",
)

# Target panel table for each housing feed.
FEED_PANELS = {"metro": "metro_panel", "county": "county_panel"}


def subset_schema(schema: Schema, columns: Iterable[str]) -> Schema:
    return {name: schema[name] for name in columns}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
