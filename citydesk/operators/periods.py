"""Count rows per topic and calendar period, finding the table's latest period in the same scan."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    date_add,
    date_format,
    explode,
    get,
    inline,
    isnotnull,
    last_day,
    lead,
    lit,
    sequence,
    struct,
    to_date,
    unix_date,
    when,
)

from citydesk.functions.dates import month_number, month_start
from citydesk.functions.windows import clamp_anchor, complete_months_end
from citydesk.operators.topics import Topic


@dataclass(frozen=True)
class Period:
    """A calendar granularity, with functions to truncate, number and shift its dates."""

    start: Callable[[Column | str], Column]
    number: Callable[[Column | str], Column]
    shift: Callable[[Column | str, Column], Column]


DAYS = Period(to_date, unix_date, date_add)
MONTHS = Period(month_start, month_number, add_months)


@dataclass(frozen=True)
class PeriodCounter:
    """Counts rows per topic and period, anchored on the latest `anchor_time` across all rows.

    `aggregate` and `by_topic` are separate steps because a streaming query keeps the first as its
    state and applies the second to each output batch.
    """

    topics: Sequence[Topic]
    anchor_time: str
    period: Period = MONTHS

    @property
    def _times(self) -> list[str]:
        return sorted({self.anchor_time, *(topic.time for topic in self.topics)})

    def aggregate(self, df: DataFrame, row_weight: Column | int = 1) -> DataFrame:
        """Return one row per period with an array of topic counts, without exploding by topic.

        For pre-aggregated input, `row_weight` is the number of source rows each row represents.
        """
        increments = (
            when(topic.predicate, row_weight).otherwise(0) for topic in self.topics
        )
        counts = array(*map(F.sum, increments))
        return df.groupBy(
            *(self.period.start(name).alias(name) for name in self._times)
        ).agg(counts.cast("array<bigint>").alias("counts"))

    def by_topic(self, aggregated: DataFrame) -> DataFrame:
        """Unpivot to `topic`, `period`, a positive `n_rows` and the table's `newest_period`."""
        topic_counts = array(
            *(
                struct(
                    lit(topic.name), col(topic.time).alias("period"), get("counts", i)
                )
                for i, topic in enumerate(self.topics)
            )
        ).cast("array<struct<topic: string, period: date, n_rows: bigint>>")
        newest_period = F.max(self.anchor_time).over(Window.partitionBy("topic"))
        return (
            aggregated.select(self.anchor_time, inline(topic_counts))
            .withColumn("newest_period", newest_period)
            .where(isnotnull("period") & (col("n_rows") > 0))
            .groupBy("topic", "period", "newest_period")
            .agg(F.sum("n_rows").alias("n_rows"))
        )

    def count(self, df: DataFrame) -> DataFrame:
        return self.by_topic(self.aggregate(df))


def filter_complete_months(
    counts: DataFrame,
    start: date,
    run_date: date,
    clamp: bool = False,
    use_run_date: bool = False,
) -> DataFrame:
    """Keep monthly `PeriodCounter` counts from `start` through the last complete month.

    Returns `topic`, `month_start`, `n_rows` and `is_last`, which flags the last complete month.
    The month of the latest record is incomplete. With `clamp`, a record dated after the run date
    does not make later months complete; with `use_run_date`, only the run date sets the cutoff.
    """
    today = lit(run_date)
    anchor = lit(None).cast("date") if use_run_date else col("newest_period")
    end = complete_months_end(clamp_anchor(anchor, today) if clamp else anchor, today)
    return counts.where(col("period").between(lit(start), end)).select(
        "topic",
        col("period").alias("month_start"),
        "n_rows",
        (last_day("period") == end).alias("is_last"),
    )


def fill_empty_periods(
    counts: DataFrame, keys: Sequence[str], period: Period
) -> DataFrame:
    """Add a row with `n_rows` 0 for each missing period of a series, through `newest_period`.

    Each row is exploded to fill the gap after it, which avoids a join with a calendar table.
    """
    current_period = period.number("period")
    next_period = lead(current_period).over(Window.partitionBy(*keys).orderBy("period"))
    n_empty = coalesce(next_period - 1, period.number("newest_period")) - current_period
    return (
        counts.withColumn("n_empty", n_empty)
        .withColumn("step", explode(sequence(lit(0), "n_empty")))
        .withColumns(
            {
                "period": period.shift("period", col("step")),
                "n_rows": when(col("step") == 0, col("n_rows")).otherwise(0),
            }
        )
        .drop("n_empty", "step")
    )


def reporting_periods(month: Column) -> Column:
    """Return the reporting periods that include a month, e.g. `2025-03`, `2025` and `all`."""
    return array(date_format(month, "yyyy-MM"), date_format(month, "yyyy"), lit("all"))
