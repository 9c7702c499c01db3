"""Point maps of each topic's latest day or week."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    desc,
    lit,
    when,
    xxhash64,
)

from citydesk.functions.dates import DAY, HOUR, rounded_age, local_time
from citydesk.functions.labels import lookup
from citydesk.functions.news_style import caption, long_datetime
from citydesk.functions.text import NOT_AVAILABLE, fill_null, title_case
from citydesk.operators.anchors import filter_to_anchor_windows, get_latest_dates
from citydesk.operators.frames import ensure_columns, create_literal_table
from citydesk.operators.topics import Topic
from citydesk.plans.maps import fields, templates
from citydesk.settings import RUN_TIMESTAMP, RUN_DATE, WEEK_DAYS_BACK
from citydesk.sinks.bundles import Bundle, publish, read_bundles, read_manifests
from citydesk.sinks.measured import StagedOutput, stage_with_metrics
from citydesk.sources.datasets import BUSINESSES, INCIDENTS, PERMITS, REQUESTS, Dataset
from citydesk.sources.schemas import TEXT, TIMESTAMP_NTZ, BIGINT
from citydesk.sources.tables import Input, InputTables
from citydesk.sources.wording import MAP, Wording
from citydesk.storage import job_folder

# An active topic's latest row is rarely older than this. Older rows are still found, more slowly.
EXPECTED_LAG = 31 * DAY


def extent(is_own: Column) -> dict[str, Column]:
    """Return the aggregates for a map's caption and manifest, over rows matching `is_own`."""
    return {
        "anchor_date": F.max(when(is_own, col("anchor_date"))),
        "n_points": count_if(is_own),
        "newest": F.max(when(is_own, col("event_time"))),
    }


@dataclass(frozen=True)
class PointMaps:
    """Builds and publishes one point map per topic of a dataset.

    A map covers the topic's latest date (the anchor date) and the preceding `days_back` days. Rows
    without coordinates can set the anchor date, but are not shown. `clamp` caps it at the run date,
    and `midnight_cut` ends the window at 00:00 on the anchor date, as legacy maps did.

    `required` lists the columns needed besides the ID, timestamps and coordinates. Missing
    `optional` columns are filled with `absent_as`. `topic_captions` and `topic_tooltips` hold
    per-topic overrides of the `caption` and `tooltip` templates.
    """

    job: str
    dataset: Dataset
    caption: str
    days_back: int
    fields: Callable[[], dict[str, Column]]
    required: tuple[str, ...]
    optional: tuple[str, ...]
    absent_as: str | None = NOT_AVAILABLE
    tooltip: str = ""
    topic_captions: Mapping[str, str] = field(default_factory=dict)
    topic_tooltips: Mapping[str, str] = field(default_factory=dict)
    clamp: bool = False
    midnight_cut: bool = False

    def worded_by(self, tables: InputTables) -> "PointMaps":
        """Return a copy that uses the input's captions and tooltips for topics with no override."""
        wording = tables.wording(MAP, self.dataset.name)
        return replace(
            self,
            topic_captions={**wording.captions, **self.topic_captions},
            topic_tooltips={**wording.tooltips, **self.topic_tooltips},
        )

    @property
    def needed_columns(self) -> tuple[str, ...]:
        spec = self.dataset
        return (
            spec.record_id,
            spec.event_time,
            spec.dated_by,
            *spec.coordinates,
            *self.required,
        )

    def read(self, tables: InputTables) -> DataFrame:
        df = tables.read(self.dataset.name, self.needed_columns)
        return ensure_columns(
            df, (self.dataset.neighborhood, *self.optional), self.absent_as
        )

    def read_with_topics(self, tables: InputTables) -> tuple[DataFrame, list[Topic]]:
        return tables.with_topics(self.dataset, self.read(tables))

    def anchors(self, newest: Mapping[str, date], run_date: date) -> dict[str, date]:
        """Return each topic's anchor date: its `newest` date, capped at `run_date` if `clamp`."""
        return {
            topic: min(day, run_date) if self.clamp else day
            for topic, day in newest.items()
        }

    def _caption(self) -> Column:
        end_date = col("anchor_date")
        template = fill_null(lookup("topic", self.topic_captions), self.caption)
        return caption(
            template, col("n_points"), date_sub(end_date, self.days_back), end_date
        )

    def labelled(self, windowed_df: DataFrame) -> DataFrame:
        """Select the display fields of rows with coordinates, plus `event_time` as the sort key."""
        spec = self.dataset
        event_time = (
            "topic_time" if spec.event_time == spec.dated_by else spec.event_time
        )
        return windowed_df.where(spec.point.is_located()).select(
            "topic",
            "anchor_date",
            spec.record_id,
            *spec.point.columns(),
            *(column.alias(name) for name, column in self.fields().items()),
            col(event_time).alias("event_time"),
        )

    def points(
        self,
        df: DataFrame,
        topics: Sequence[Topic],
        run_date: date,
        newest: Mapping[str, date] | None = None,
    ) -> DataFrame:
        """Return the labelled points of all topics, computing their `newest` dates if omitted."""
        if newest is None:
            newest = get_latest_dates(df, topics, likely_since=run_date - EXPECTED_LAG)
        anchors = self.anchors(newest, run_date)
        windowed_df = filter_to_anchor_windows(
            df, topics, anchors, self.days_back, self.midnight_cut
        )
        return self.labelled(windowed_df)

    def summaries(self, tables: InputTables, run_date: date) -> DataFrame:
        """Return `anchor_date`, `n_points`, `caption` and the `newest` time per non-empty map."""
        points_df = self.points(*self.read_with_topics(tables), run_date)
        agg_exprs = (expr.alias(name) for name, expr in extent(lit(True)).items())
        metrics_df = points_df.groupBy("topic").agg(*agg_exprs)
        return metrics_df.withColumn("caption", self.worded_by(tables)._caption())

    def with_tooltips(self, points_df: DataFrame, guard_tags: bool = True) -> DataFrame:
        excluded_columns = (
            ("event_time", "topic") if self.dataset is BUSINESSES else ("event_time",)
        )
        columns = points_df.drop(*excluded_columns).columns
        html = templates.render_template(
            self.tooltip, columns, self.topic_tooltips, guard_tags
        )
        return points_df.withColumn("tooltip", html)

    def stage(
        self,
        df: DataFrame,
        topics: Sequence[Topic],
        run_date: date,
        newest: Mapping[str, date] | None = None,
    ) -> StagedOutput:
        """Stage the points and compute each topic's `extent` metrics in the same Spark job."""
        points_df = self.points(df, topics, run_date, newest)
        return stage_with_metrics(
            points_df, "topic", [topic.name for topic in topics], extent
        )

    def publish(
        self, staged: StagedOutput, folder: str, run_date: date, **metadata: Any
    ) -> None:
        """Overwrite each topic's bundle with its points, newest first, skipping empty topics."""
        points_df = staged.rows
        non_empty = {
            topic: stats for topic, stats in staged.figures.items() if stats.n_points
        }
        counts_df = create_literal_table(
            points_df.sparkSession,
            [
                (topic, stats.anchor_date, stats.n_points)
                for topic, stats in non_empty.items()
            ],
            {"topic": TEXT, "anchor_date": "date", "n_points": BIGINT},
        )
        columns = points_df.drop("topic", "anchor_date").columns
        wording = Wording(
            MAP, self.dataset.name, self.topic_captions, self.topic_tooltips
        )
        bundles = []
        for topic, end_date, n_points, caption_text in counts_df.select(
            "*", self._caption()
        ).collect():
            manifest = {
                **wording.describe(topic, self.dataset.attribution, run_date),
                "caption": caption_text,
                "n_values": n_points,
                "first_date": end_date - self.days_back * DAY,
                "last_date": end_date,
                "anchor_date": end_date,
                "newest": non_empty[topic].newest,
            }
            bundles.append(
                Bundle(topic, (*columns, "tooltip"), n_points, manifest | metadata)
            )
        # The hash breaks ties between versions of a record, so reruns write identical files.
        sort_order = [desc("event_time"), self.dataset.record_id, xxhash64(*columns)]
        products_df = self.with_tooltips(points_df).withColumnRenamed(
            "topic", "product"
        )
        publish(products_df, bundles, sort_order, folder)

    def run(
        self,
        spark: SparkSession,
        input_dir: Input,
        output_dir: str | None,
        run_date: date,
    ) -> DataFrame:
        """Publish the maps and return their points."""
        tables = InputTables.of(spark, input_dir)
        staged = self.stage(*self.read_with_topics(tables), run_date)
        self.worded_by(tables).publish(
            staged, job_folder(spark, output_dir, self.job), run_date
        )
        return staged.rows.drop("event_time")


REQUEST_MAPS = PointMaps(
    "service_request_points",
    REQUESTS,
    caption="Showing {count} reports from {date}.",
    days_back=0,
    fields=fields.request_fields,
    required=("service_name", "status_description", "address"),
    optional=(
        "supervisor_district",
        "service_subtype",
        "service_details",
        "source",
        "agency_responsible",
    ),
)
INCIDENT_MAPS = PointMaps(
    "incident_points",
    INCIDENTS,
    caption="Showing {count} incidents from {date}.",
    days_back=WEEK_DAYS_BACK,
    fields=fields.incident_fields,
    required=(
        "incident_category",
        "incident_subcategory",
        "police_district",
        "resolution",
    ),
    optional=("intersection",),
    absent_as=None,
)
PERMIT_MAPS = PointMaps(
    "permit_points",
    PERMITS,
    caption="Showing {count} permits from {date}.",
    days_back=WEEK_DAYS_BACK,
    fields=fields.permit_fields,
    required=("completed_date",),
    optional=(
        "supervisor_district",
        "permit_type_definition",
        "estimated_cost",
        "description",
        "status",
        *fields.PERMIT_ADDRESS_PARTS,
    ),
)
BUSINESS_MAPS = PointMaps(
    "business_points",
    BUSINESSES,
    caption="Showing {count} new businesses from {date}.",
    days_back=WEEK_DAYS_BACK,
    fields=fields.business_fields,
    required=("city", "dba_start_date"),
    optional=(
        "supervisor_district",
        "dba_name",
        "full_business_address",
        "naic_code_description",
    ),
    clamp=True,
)
ALL_MAPS = (REQUEST_MAPS, INCIDENT_MAPS, PERMIT_MAPS, BUSINESS_MAPS)


def service_request_points(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish a map of each service request topic's latest day."""
    return REQUEST_MAPS.run(spark, input_dir, output_dir, run_date)


def incident_points(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish a map of each police incident topic's latest week."""
    return INCIDENT_MAPS.run(spark, input_dir, output_dir, run_date)


def permit_points(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish maps of the latest week of issued and of completed building permits."""
    return PERMIT_MAPS.run(spark, input_dir, output_dir, run_date)


def business_points(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish a map of the city's latest week of business openings and relocations."""
    return BUSINESS_MAPS.run(spark, input_dir, output_dir, run_date).drop("topic")


def publish_product_bundles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish the request maps as of the previous load, then the latest, and list the bundles.

    This reproduces two consecutive nightly runs in a new folder: a topic whose latest day has no
    rows with coordinates yet keeps the previous run's map. `published_run` identifies the run that
    wrote each bundle. Point counts come from reading the published bundles back.
    """
    tables = InputTables(spark, input_dir)
    maps = REQUEST_MAPS.worded_by(tables)
    requests_df, topics = maps.read_with_topics(tables)
    folder = job_folder(spark, output_dir, "publish_product_bundles")
    latest_load = requests_df.agg(F.max("loaded_at")).first()[0] or datetime.min
    previous_df = requests_df.where(col("loaded_at") < local_time(latest_load))
    for run_no, snapshot_df in enumerate((previous_df, requests_df), start=1):
        maps.publish(
            maps.stage(snapshot_df, topics, run_date), folder, run_date, run=run_no
        )

    manifests = read_manifests(spark, folder)
    manifests_df = create_literal_table(
        spark,
        [
            (topic, entry.get("run"), entry["anchor_date"])
            for topic, entry in manifests.items()
        ],
        {"topic": TEXT, "published_run": "int", "anchor_date": "date"},
    )
    metrics_df = (
        read_bundles(spark, folder, {"event_time": TIMESTAMP_NTZ})
        .groupBy(col("product").alias("topic"))
        .agg(count("*").alias("n_points"), F.max("event_time").alias("newest_point"))
    )
    return manifests_df.join(metrics_df, "topic")


def clock_window_points(
    spark: SparkSession,
    input_dir: str,
    clock: datetime = RUN_TIMESTAMP,
    days_back: int = WEEK_DAYS_BACK,
) -> DataFrame:
    """Return incident points from `days_back` days before `clock` onward, regardless of topic."""
    event_time = col(INCIDENTS.event_time)
    point = INCIDENTS.point
    return (
        InputTables(spark, input_dir)
        .read(INCIDENTS.name)
        .where((event_time >= local_time(clock - days_back * DAY)) & point.is_located())
        .select(
            "row_id",
            point.latitude.alias("lat"),
            point.longitude.alias("lng"),
            "incident_category",
            title_case("intersection").alias("address"),
            long_datetime(event_time, short_month=True).alias("reported_datetime"),
            rounded_age(event_time, local_time(clock), HOUR).alias("hours_ago"),
        )
    )
