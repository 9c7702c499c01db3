"""Summary counts for service requests, incidents and all four city tables combined."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    isnotnull,
    lit,
    transform,
)

from citydesk.functions.dates import (
    DAY,
    HOUR,
    elapsed,
    local_time,
    format_year_month,
    month_start,
)
from citydesk.functions.labels import neighborhood_key
from citydesk.functions.windows import in_date_range
from citydesk.operators.frames import union_all, union_with_label
from citydesk.operators.periods import reporting_periods
from citydesk.settings import CHART_START, RUN_TIMESTAMP, RUN_DATE
from citydesk.sources.datasets import BUSINESSES, INCIDENTS, PERMITS, REQUESTS
from citydesk.sources.tables import InputTables

# Neighborhood profile metrics, mapped to their source dataset and date column.
PROFILE_COUNTS = {
    "n_requests": (REQUESTS, "requested_datetime"),
    "n_incidents": (INCIDENTS, "incident_date"),
    "n_permits_issued": (PERMITS, "issued_date"),
    "n_permits_completed": (PERMITS, "completed_date"),
    "n_business_starts": (BUSINESSES, "location_start_date"),
}

# Distinct-count metrics for incidents, mapped to the ID column each one counts.
INCIDENT_UNITS = {
    "n_offenses": "row_id",
    "n_reports": "incident_id",
    "n_cases": "incident_number",
}


def count_breakdowns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count service requests in total, by category and by channel, in one scan."""
    requests = InputTables(spark, input_dir).read(REQUESTS.name)
    base_counts = requests.groupBy("service_name", "source").count()
    n_rows = coalesce(F.sum("count"), lit(0)).alias("n_rows")
    breakdowns = {
        "total": base_counts.agg(lit(None).alias("label"), n_rows),
        "category": base_counts.groupBy(col("service_name").alias("label")).agg(n_rows),
        "channel": base_counts.groupBy(col("source").alias("label")).agg(n_rows),
    }
    return union_with_label("breakdown", breakdowns)


def clock_window_counts(
    spark: SparkSession, input_dir: str, clock: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Count requests per service for the last 24 hours, last 7 days, this month and since 2020."""
    request_time = col(REQUESTS.dated_by)
    today = clock.date()
    return (
        InputTables(spark, input_dir)
        .read(REQUESTS.name)
        .groupBy("service_name")
        .agg(
            count_if(request_time >= local_time(clock - DAY)).alias("n_last_24h"),
            count_if(request_time >= local_time(clock - 7 * DAY)).alias("n_last_7d"),
            count_if(month_start(request_time) == lit(today.replace(day=1))).alias(
                "n_this_month"
            ),
            count_if(in_date_range(request_time, CHART_START, today)).alias(
                "n_since_2020"
            ),
        )
    )


def category_month_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate incident resolutions, online filings and reporting delay by category and month."""
    delay_hours = elapsed(col("incident_datetime"), col("report_datetime"), HOUR)
    return (
        InputTables(spark, input_dir)
        .read(INCIDENTS.name)
        .where(isnotnull("incident_category") & isnotnull("incident_date"))
        .groupBy("incident_category", month_start("incident_date").alias("period"))
        .agg(
            count("*").alias("n_rows"),
            count("resolution").alias("n_with_resolution"),
            count_if(col("filed_online") == "true").alias("n_online"),
            avg(delay_hours).alias("mean_delay_hours"),
        )
        .withColumn("period", format_year_month("period"))
    )


def incident_case_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare chart row counts with distinct offense, report and case counts for each period.

    Each ID is shuffled once to collect the few months it appears in, then counted once in every
    period covering those months. This avoids separate shuffles for monthly, yearly and all-time
    distinct counts.
    """
    incidents = (
        InputTables(spark, input_dir)
        .tagged(INCIDENTS)
        .where(isnotnull("topic_time"))
        .withColumn("month", month_start("topic_time"))
    )
    id_cols = [col(column).alias(measure) for measure, column in INCIDENT_UNITS.items()]
    months_per_id = (
        incidents.unpivot(["topic", "month"], id_cols, "measure", "id")
        .where(isnotnull("id"))
        .groupBy("topic", "measure", "id")
        .agg(collect_set("month").alias("months"))
        .drop("id")
    )
    months_per_row = incidents.select(
        "topic", lit("n_rows").alias("measure"), array("month").alias("months")
    )
    periods = array_distinct(flatten(transform("months", reporting_periods)))
    return (
        union_all([months_per_id, months_per_row])
        .groupBy("topic", "measure", "months")
        .count()
        .withColumn("period", explode(periods))
        .groupBy("topic", "period")
        .pivot("measure", ["n_rows", *INCIDENT_UNITS])
        .sum("count")
        .fillna(0)
    )


def neighborhood_monthly_profile(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count requests, incidents, permits and business starts by neighborhood and complete month."""
    tables = InputTables(spark, input_dir)
    end_date = run_date.replace(day=1) - DAY
    counts = {
        measure: tables.read(dataset.name)
        .where(in_date_range(col(date_col), CHART_START, end_date))
        .groupBy(
            col(dataset.neighborhood).alias("written"),
            month_start(date_col).alias("month_start"),
        )
        .count()
        for measure, (dataset, date_col) in PROFILE_COUNTS.items()
    }
    return (
        union_with_label("measure", counts)
        .groupBy(neighborhood_key("written").alias("neighborhood"), "month_start")
        .pivot("measure", list(PROFILE_COUNTS))
        .sum("count")
        .fillna(0)
    )
