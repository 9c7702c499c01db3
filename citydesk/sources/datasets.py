"""Column mappings for the four city datasets, so that one job can process any of them."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.functions import col

from citydesk.functions.geo import Point


@dataclass(frozen=True)
class Dataset:
    """Metadata and column mapping for a table of city events.

    `event_time` is when an event happened, while `dated_by` is used for windows and trends.
    `coordinates` names either latitude and longitude columns or a single GeoJSON point column.
    `rule_columns` maps each condition of a topic rule to the column it applies to.
    """

    name: str
    attribution: str
    record_id: str
    event_time: str
    dated_by: str
    category: str
    status: str | None
    neighborhood: str
    coordinates: tuple[str, ...]
    rule_columns: Mapping[str, str] = field(default_factory=dict)

    @property
    def point(self) -> Point:
        columns = [col(name) for name in self.coordinates]
        return Point(*columns) if len(columns) == 2 else Point.from_geojson(*columns)


REQUESTS = Dataset(
    name="service_requests",
    attribution="City open data: service requests",
    record_id="service_request_id",
    event_time="requested_datetime",
    dated_by="requested_datetime",
    category="service_name",
    status="status_description",
    neighborhood="neighborhoods_sffind_boundaries",
    coordinates=("lat", "long"),
    rule_columns={
        "category": "service_name",
        "subcategory": "service_subtype",
        "details": "service_details",
        "agency": "agency_responsible",
    },
)

INCIDENTS = Dataset(
    name="incidents",
    attribution="City open data: police incident reports",
    record_id="row_id",
    event_time="incident_datetime",
    dated_by="incident_date",
    category="incident_category",
    status="resolution",
    neighborhood="analysis_neighborhood",
    coordinates=("latitude", "longitude"),
    rule_columns={
        "category": "incident_category",
        "subcategory": "incident_subcategory",
    },
)

PERMITS = Dataset(
    name="permits",
    attribution="City open data: building permits",
    record_id="record_id",
    event_time="issued_date",
    dated_by="issued_date",
    category="permit_type_definition",
    status="status",
    neighborhood="neighborhoods_analysis_boundaries",
    coordinates=("location",),
)

BUSINESSES = Dataset(
    name="businesses",
    attribution="City open data: registered business locations",
    record_id="location_id",
    event_time="location_start_date",
    dated_by="location_start_date",
    category="naic_code_description",
    status=None,
    neighborhood="neighborhoods_analysis_boundaries",
    coordinates=("location",),
)

CITY_DATASETS = (REQUESTS, INCIDENTS, PERMITS, BUSINESSES)

# The datasets whose topics come from the rule table.
RULE_BASED_DATASETS = (REQUESTS, INCIDENTS)

# Permit topics mapped to their milestone date columns, and the single business topic.
PERMIT_MILESTONES = {
    "permits_issued": "issued_date",
    "permits_completed": "completed_date",
}
BUSINESS_TOPIC = "business_activity"

# The status of an unresolved service request.
OPEN_STATUS = "Open"
