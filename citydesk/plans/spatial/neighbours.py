"""Proximity jobs: nearby event counts, duplicate detection and neighborhood prediction."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from citydesk.functions.geo import ProximityThreshold
from citydesk.functions.text import empty_as_null, normalize_key
from citydesk.operators.linkage import link_events
from citydesk.operators.nearby import count_nearby
from citydesk.operators.versions import latest_per_key
from citydesk.operators.zones import predict_labels
from citydesk.settings import MAP_BOUNDS
from citydesk.sources.datasets import INCIDENTS, PERMITS, REQUESTS, Dataset
from citydesk.sources.tables import InputTables

# Maximum distance and time gap for matching a request to an incident or to a duplicate report.
NEAR_INCIDENT_THRESHOLD = ProximityThreshold(
    MAP_BOUNDS, metres=100, span=timedelta(hours=1)
)
DUPLICATE_REPORT_THRESHOLD = ProximityThreshold(
    MAP_BOUNDS, metres=50, span=timedelta(hours=1)
)


def _read_within_bounds(tables: InputTables, dataset: Dataset) -> DataFrame:
    """Read a dataset's rows within the map bounds and standardize the column names."""
    in_bounds = tables.read(dataset.name).where(MAP_BOUNDS.contains(dataset.point))
    return in_bounds.select(
        col(dataset.record_id).alias("id"),
        col(dataset.event_time).alias("time"),
        *dataset.point.columns(),
        empty_as_null(normalize_key(dataset.neighborhood)).alias("label"),
    )


def requests_near_incidents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the distinct requests made within 100 metres and one hour of each incident."""
    tables = InputTables(spark, input_dir)
    incidents, requests = (
        _read_within_bounds(tables, dataset).where(isnotnull("time")).drop("label")
        for dataset in (INCIDENTS, REQUESTS)
    )
    return count_nearby(incidents.distinct(), requests, NEAR_INCIDENT_THRESHOLD).select(
        col("id").alias("row_id"),
        col("n_nearby").alias("n_requests"),
        col("first_nearby").alias("first_requested"),
    )


def duplicate_report_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster duplicate requests by transitively linking nearby reports in the same category."""
    request_versions = (
        InputTables(spark, input_dir)
        .read(REQUESTS.name)
        .select(
            col(REQUESTS.record_id).alias("id"),
            col(REQUESTS.category).alias("kind"),
            col(REQUESTS.event_time).alias("time"),
            *REQUESTS.point.columns(),
            "loaded_at",
        )
    )
    requests = latest_per_key(request_versions, ["id"], "loaded_at")
    return link_events(requests, DUPLICATE_REPORT_THRESHOLD).withColumnRenamed(
        "id", REQUESTS.record_id
    )


def predict_neighborhood(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict permit neighborhoods from request locations, for imputation and validation."""
    tables = InputTables(spark, input_dir)
    training_points = _read_within_bounds(tables, REQUESTS).where(isnotnull("label"))
    return predict_labels(
        training_points, _read_within_bounds(tables, PERMITS), MAP_BOUNDS
    ).select(col("id").alias("record_id"), col("label").alias("recorded"), "predicted")
