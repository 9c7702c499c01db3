"""Display fields of map points for each record type. The keys are the published CSV columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from citydesk.functions.dates import DAY, HOUR, rounded_age
from citydesk.functions.labels import business_activity, compose_address, short_address
from citydesk.functions.news_style import format_long_date, long_datetime, news_datetime
from citydesk.functions.numbers import format_cost
from citydesk.functions.text import NOT_AVAILABLE, humanize_code, fill_null, title_case

# Requests for these services rarely include details, so their points get a default description.
ENCAMPMENT_SERVICES = ("Encampment", "Encampments")
ENCAMPMENT_DETAILS = "Encampment reported"

PERMIT_ADDRESS_PARTS = ("street_number", "street_name", "street_suffix")


def _anchor_midnight() -> Column:
    return col("anchor_date").cast("timestamp_ntz")


def request_fields() -> dict[str, Column]:
    details = fill_null("service_details", "")
    use_default = col("service_name").isin(*ENCAMPMENT_SERVICES) & details.isin(
        "", NOT_AVAILABLE
    )
    end_of_day = _anchor_midnight() + expr("INTERVAL '23:59:59' HOUR TO SECOND")
    return {
        "status": col("status_description"),
        "address": short_address("address"),
        "reported_datetime": news_datetime("requested_datetime"),
        "hours_ago": rounded_age(col("requested_datetime"), end_of_day, HOUR),
        "neighborhood": title_case(fill_null("neighborhoods_sffind_boundaries", "N/A")),
        "district": fill_null("supervisor_district", "N/A"),
        "service_name": fill_null("service_name", "N/A"),
        "service_subtype": humanize_code(fill_null("service_subtype", "")),
        "service_details": humanize_code(
            when(use_default, ENCAMPMENT_DETAILS).otherwise(details)
        ),
        "source": fill_null("source", "N/A"),
        "agency_responsible": fill_null("agency_responsible", "N/A"),
    }


def incident_fields() -> dict[str, Column]:
    return {
        "incident_category": fill_null("incident_category", "Unknown"),
        "incident_subcategory": fill_null("incident_subcategory", "Unknown"),
        "incident_address": fill_null("intersection", "Unknown Location"),
        "incident_datetime": long_datetime("incident_datetime"),
        "days_ago": rounded_age(col("incident_datetime"), _anchor_midnight(), DAY),
        "neighborhood": title_case(fill_null("analysis_neighborhood", "Unknown")),
        "district": fill_null("police_district", "Unknown"),
        "resolution": fill_null("resolution", "Open/Pending"),
    }


def permit_fields() -> dict[str, Column]:
    is_issued = col("topic") == "permits_issued"
    formatted_time = long_datetime("topic_time")
    return {
        "status": fill_null("status", "Unknown"),
        "address": compose_address(*PERMIT_ADDRESS_PARTS),
        "issued_datetime": when(is_issued, formatted_time).otherwise("N/A"),
        "completed_datetime": when(is_issued, "Not completed").otherwise(
            formatted_time
        ),
        "neighborhood": title_case(
            fill_null("neighborhoods_analysis_boundaries", "N/A")
        ),
        "district": fill_null("supervisor_district", "N/A"),
        "permit_type_definition": fill_null("permit_type_definition", "Unknown"),
        "estimated_cost": format_cost("estimated_cost"),
        "description": fill_null("description", "No description available"),
    }


def business_fields() -> dict[str, Column]:
    return {
        "dba_name": fill_null("dba_name", "Unknown Business"),
        "address": fill_null("full_business_address", "Address Unknown"),
        "opened_datetime": format_long_date("location_start_date"),
        "neighborhood": title_case(
            fill_null("neighborhoods_analysis_boundaries", "N/A")
        ),
        "district": fill_null("supervisor_district", "N/A"),
        "business_type": fill_null("naic_code_description", "Unknown"),
        "activity_type": business_activity("dba_start_date", "location_start_date"),
    }
