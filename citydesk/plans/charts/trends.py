"""Year-over-year charts of event counts per topic and complete month, with one line per year."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from citydesk.functions.dates import local_time
from citydesk.functions.windows import is_within_month_end_cutoff
from citydesk.operators.matrices import pivot_by_year
from citydesk.operators.periods import PeriodCounter, filter_complete_months
from citydesk.operators.topics import Topic
from citydesk.settings import CHART_START, INCIDENT_CHART_YEARS_BACK, RUN_DATE
from citydesk.sinks.charts import ALL_SLOTS, SPACED_SLOTS, publish_year_charts
from citydesk.sources.datasets import BUSINESSES, INCIDENTS, PERMITS, REQUESTS, Dataset
from citydesk.sources.tables import Input, InputTables
from citydesk.sources.wording import CHART
from citydesk.storage import job_folder, materialize


@dataclass(frozen=True)
class TrendCharts:
    """Build and publish one trend chart per topic for a dataset.

    The anchor determines which months are complete. It is the table's latest `anchor_time`, or,
    with `anchor_within_topic`, the latest among rows matching the dataset's single topic.
    `clamp` caps the anchor at the run date, and `by_clock` always uses the run date.
    `midnight_cut` cuts off the last month at 00:00 on its last day, matching legacy charts.
    """

    job: str
    dataset: Dataset
    anchor_time: str
    required: tuple[str, ...]
    line_slots: tuple[int, ...] = SPACED_SLOTS
    years_back: int | None = None
    anchor_within_topic: bool = False
    clamp: bool = False
    by_clock: bool = False
    midnight_cut: bool = False

    def start(self, run_date: date) -> date:
        if self.years_back is None:
            return CHART_START
        return date(run_date.year - self.years_back, 1, 1)

    def monthly_counts(self, tables: InputTables, run_date: date) -> DataFrame:
        """Return `n_rows` per `topic` and charted `month_start`, using one scan for all topics."""
        df = tables.read(self.dataset.name, (self.anchor_time, *self.required))
        return self.count(
            *tables.with_topics(self.dataset, df, trend_only=True), run_date
        )

    def count(
        self,
        df: DataFrame,
        topics: Sequence[Topic],
        run_date: date,
        anchor: date | None = None,
    ) -> DataFrame:
        """Count rows per topic and complete month; `anchor` defaults to the latest date in `df`."""
        start_date = self.start(run_date)
        if self.anchor_within_topic:
            [only_topic] = topics
            df = df.where(only_topic.predicate)
        if all(topic.time == self.anchor_time for topic in topics):
            df = df.where(col(self.anchor_time) >= local_time(start_date))

        def count_by_month(selected_topics: Sequence[Topic]) -> DataFrame:
            period_counts = PeriodCounter(selected_topics, self.anchor_time).count(df)
            if anchor:
                period_counts = period_counts.withColumn(
                    "newest_period", lit(anchor.replace(day=1))
                )
            return filter_complete_months(
                period_counts, start_date, run_date, self.clamp, self.by_clock
            )

        counts = count_by_month(topics)
        if self.midnight_cut:
            cutoff_topics = [
                replace(
                    topic,
                    predicate=topic.predicate
                    & is_within_month_end_cutoff(col(topic.time)),
                )
                for topic in topics
            ]
            counts = counts.where(~col("is_last")).unionByName(
                count_by_month(cutoff_topics).where("is_last")
            )
        return counts.drop("is_last")

    def publish(
        self, counts: DataFrame, tables: InputTables, folder: str, run_date: date
    ) -> None:
        """Overwrite the chart for each topic in `counts`, using captions from `tables`."""
        wording = tables.wording(CHART, self.dataset.name)
        publish_year_charts(
            counts.withColumnsRenamed({"topic": "product", "n_rows": "value"}),
            folder,
            self.line_slots,
            partial(
                wording.describe, source=self.dataset.attribution, run_date=run_date
            ),
        )

    def run(
        self,
        spark: SparkSession,
        input_dir: Input,
        output_dir: str | None,
        run_date: date,
    ) -> DataFrame:
        """Publish the charts and return their counts pivoted by year, through the run year."""
        tables = InputTables.of(spark, input_dir)
        counts = materialize(self.monthly_counts(tables, run_date))
        self.publish(counts, tables, job_folder(spark, output_dir, self.job), run_date)
        years = range(self.start(run_date).year, run_date.year + 1)
        return pivot_by_year(
            counts, ["topic"], "month_start", "n_rows", years, prefix="y"
        )


REQUEST_CHARTS = TrendCharts(
    "service_request_trend",
    REQUESTS,
    anchor_time="requested_datetime",
    required=("service_name", "service_subtype"),
    line_slots=ALL_SLOTS,
)
INCIDENT_CHARTS = TrendCharts(
    "incident_trend",
    INCIDENTS,
    anchor_time="incident_date",
    required=("incident_category", "incident_subcategory"),
    years_back=INCIDENT_CHART_YEARS_BACK,
)
PERMIT_CHARTS = TrendCharts(
    "permit_trend", PERMITS, anchor_time="issued_date", required=("completed_date",)
)
BUSINESS_CHARTS = TrendCharts(
    "business_trend",
    BUSINESSES,
    anchor_time="dba_start_date",
    required=("city",),
    anchor_within_topic=True,
    clamp=True,
)
ALL_CHARTS = (REQUEST_CHARTS, INCIDENT_CHARTS, PERMIT_CHARTS, BUSINESS_CHARTS)


def service_request_trend(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish monthly service request counts by year for each trend topic."""
    return REQUEST_CHARTS.run(spark, input_dir, output_dir, run_date)


def incident_trend(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish monthly police incident counts by year and trend topic, with a five-year lookback."""
    return INCIDENT_CHARTS.run(spark, input_dir, output_dir, run_date)


def permit_trend(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish monthly counts of issued and completed building permits by year.

    The latest issue date determines which months are complete for both charts.
    """
    return PERMIT_CHARTS.run(spark, input_dir, output_dir, run_date)


def business_trend(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish monthly counts of the city's business openings by year.

    Registrations can be dated decades ahead, so months after the run date never count as complete.
    """
    return BUSINESS_CHARTS.run(spark, input_dir, output_dir, run_date).drop("topic")
