"""Cost and completion time statistics for building permits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    get,
    isnotnull,
    lit,
    percentile_approx,
    to_date,
    when,
    year,
)

from citydesk.functions.numbers import parse_cost
from citydesk.functions.text import fill_null
from citydesk.operators.quantiles import exact_quantiles
from citydesk.sources.datasets import PERMITS
from citydesk.sources.tables import InputTables

COST_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY per group.
QUANTILE_ACCURACY = 1000

_TYPE_AND_YEAR = ["permit_type", "issue_year"]


def _read_issued_permits(spark: SparkSession, input_dir: str) -> DataFrame:
    permits = InputTables(spark, input_dir).read(PERMITS.name)
    return permits.where(isnotnull("issued_date")).withColumns(
        {
            "permit_type": fill_null("permit_type_definition", "Unknown"),
            "issue_year": year("issued_date"),
            "issue_day": to_date("issued_date"),
            "cost": parse_cost("estimated_cost"),
        }
    )


def daily_permit_costs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the permits issued per day and type, with their total and mean cost."""
    return (
        _read_issued_permits(spark, input_dir)
        .where(isnotnull("permit_type_definition"))
        .groupBy("issue_day", "permit_type_definition")
        .agg(
            count("*").alias("n_permits"),
            count("cost").alias("n_costed"),
            coalesce(F.sum("cost"), lit(0.0)).alias("total_cost"),
            avg("cost").alias("mean_cost"),
        )
    )


def permit_completion_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the median and p90 days from issue to completion, by permit type and issue year."""
    days = datediff(to_date("completed_date"), "issue_day")
    durations = _read_issued_permits(spark, input_dir).withColumn(
        "days", when(days >= 0, days)
    )
    return exact_quantiles(
        durations, _TYPE_AND_YEAR, "days", median_days=0.5, p90_days=0.9
    ).select(
        *_TYPE_AND_YEAR,
        col("n_rows").alias("n_issued"),
        col("n_values").alias("n_completed"),
        "median_days",
        "p90_days",
    )


def approx_permit_cost_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate cost quantiles by permit type and issue year, using mergeable sketches."""
    estimates = percentile_approx(
        "cost", list(COST_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_cols = (
        get("estimates", i).alias(name) for i, name in enumerate(COST_QUANTILES)
    )
    return (
        _read_issued_permits(spark, input_dir)
        .groupBy(*_TYPE_AND_YEAR)
        .agg(count("cost").alias("n_costs"), estimates.alias("estimates"))
        .where(col("n_costs") > 0)
        .select(*_TYPE_AND_YEAR, "n_costs", *quantile_cols)
    )
