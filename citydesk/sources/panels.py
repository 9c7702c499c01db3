"""Housing panel data with one row per region and month. Each release is a full snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from citydesk.functions.dates import parse_year_month

ATTRIBUTION = "National housing listing statistics"


def get_latest_release(panel: DataFrame) -> DataFrame:
    """Return the latest release's rows, with the month parsed into `date` (null if malformed).

    The release filter uses a scalar subquery, which Spark pushes down to the scan. A downloaded
    file has no `release_date` and is treated as a single release.
    """
    if "release_date" in panel.columns:
        panel = panel.where(
            col("release_date") == panel.agg(F.max("release_date")).scalar()
        )
    return panel.withColumn("date", parse_year_month("month_date_yyyymm"))


def get_latest_valid_months(panel: DataFrame) -> DataFrame:
    """Like `get_latest_release`, but drop rows with a malformed month."""
    return get_latest_release(panel).where(isnotnull("date"))
