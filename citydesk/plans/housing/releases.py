"""Archive housing releases and track revisions between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    get,
    isnull,
    lit,
    posexplode,
    sort_array,
    when,
)

from citydesk.operators.frames import union_with_label
from citydesk.operators.series import measure
from citydesk.sinks.archive import archive_snapshots
from citydesk.sources.schemas import FEED_PANELS, METRO_KEYS, METRO_MEASURES
from citydesk.sources.tables import InputTables
from citydesk.storage import job_folder

_REGION_KEY_BY_FEED = {"metro": "cbsa_code", "county": "county_name"}


def archive_raw_snapshots(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive each raw housing release as a timestamped snapshot, and summarize the archive."""
    tables = InputTables(spark, input_dir)
    folder = job_folder(spark, output_dir, "archive_raw_snapshots")
    summaries = {
        feed: archive_snapshots(
            tables.read_raw(table_name), "release_date", f"{folder}/{feed}"
        )
        .groupBy("snapshot_id")
        .agg(
            count("*").alias("n_rows"),
            count_distinct(_REGION_KEY_BY_FEED[feed]).alias("n_places"),
            count_distinct("month_date_yyyymm").alias("n_months"),
            count_if(isnull("median_listing_price")).alias("n_null_prices"),
        )
        for feed, table_name in FEED_PANELS.items()
    }
    return union_with_label("feed", summaries)


def _consecutive_release_pairs(panel: DataFrame) -> DataFrame:
    """Return pairs of consecutive release dates, with at most one row per calendar day."""
    release_dates = panel.agg(sort_array(collect_set("release_date")).alias("dates"))
    return (
        release_dates.select("dates", posexplode("dates").alias("place", "later"))
        .where(col("place") > 0)
        .select(get("dates", col("place") - 1).alias("earlier"), "later")
    )


def housing_release_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the metro values each release added, withdrew or revised, for issuing corrections."""
    panel = InputTables(spark, input_dir).read("metro_panel")
    release_pairs = broadcast(_consecutive_release_pairs(panel))
    measure_values = array(*map(measure, METRO_MEASURES))

    def select_release_values(release_col: str, alias: str) -> DataFrame:
        return panel.join(
            release_pairs, col("release_date") == col(release_col)
        ).select(
            col("later").alias("release_date"), *METRO_KEYS, measure_values.alias(alias)
        )

    join_keys = ["release_date", *METRO_KEYS]
    old = get("old", "place")
    new = get("new", "place")
    change_type = (
        when(isnull(old), "added").when(isnull(new), "withdrawn").otherwise("revised")
    )
    return (
        select_release_values("earlier", "old")
        .join(select_release_values("later", "new"), join_keys, "full")
        .select("*", posexplode(lit(list(METRO_MEASURES))).alias("place", "metric"))
        .where(~old.eqNullSafe(new))
        .withColumns({"old_value": old, "new_value": new, "change": change_type})
        .drop("old", "new", "place")
    )
