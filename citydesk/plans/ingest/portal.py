"""Publish maps and trend charts directly from the open-data portal API.

Filters are pushed down to the API. A first query fetches the latest record of a table or topic to
determine the date window; a second fetches only the rows and columns that the products need. When
there are too many rules for one request, Spark applies them to all rows of the candidate dates.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from citydesk.errors import IncompleteScanError
from citydesk.functions.dates import DAY
from citydesk.operators.frames import create_literal_table, union_all
from citydesk.operators.topics import Topic
from citydesk.plans.charts.trends import ALL_CHARTS, TrendCharts
from citydesk.plans.maps.points import ALL_MAPS, PointMaps
from citydesk.session import run_concurrently
from citydesk.settings import CITY_SPELLINGS, RUN_DATE
from citydesk.sources import schemas
from citydesk.sources.datasets import BUSINESSES, REQUESTS, Dataset
from citydesk.sources.page_client import (
    AnyOf,
    Condition,
    Filter,
    PagedQuery,
    Transport,
    fetch_page,
)
from citydesk.sources.paged_api import DEFAULT_PARALLELISM, PagedTable
from citydesk.sources.schemas import DOUBLE, TEXT, BIGINT
from citydesk.sources.tables import InputTables
from citydesk.sources.wording import CHART, MAP
from citydesk.storage import job_folder, materialize, new_scratch_folder, scratch_table

_log = logging.getLogger(__name__)

_OUTPUT_SCHEMA = {
    "kind": TEXT,
    "dataset": TEXT,
    "topic": TEXT,
    "date": "date",
    "n_rows": BIGINT,
    "record_id": BIGINT,
    "latitude": DOUBLE,
    "longitude": DOUBLE,
    "address": TEXT,
    "neighborhood": TEXT,
}


def _rule_filter(rule: Row, dataset: Dataset) -> Filter:
    operator = "LIKE" if rule.is_pattern else "="
    rule_values = ((column, rule[key]) for key, column in dataset.rule_columns.items())
    return tuple(
        Condition(column, operator, value)
        for column, value in rule_values
        if value is not None
    )


def _on_or_after(column: str, day: date) -> Condition:
    return Condition(column, ">=", f"{day.isoformat()}T00:00:00")


def _before(column: str, day: date) -> Condition:
    return Condition(column, "<", f"{day.isoformat()}T00:00:00")


@dataclass(frozen=True)
class Portal:
    """A portal API client that holds one transport per dataset and the topic configuration."""

    transports: Mapping[str, Transport]
    configuration: InputTables
    page_size: int
    n_lanes: int

    def topic_filter(
        self, dataset: Dataset, topic: str, trend_only: bool = False
    ) -> Filter:
        """Build the server-side filter that selects a topic's rows."""
        if dataset is BUSINESSES:
            return (Condition("city", "IN", tuple(CITY_SPELLINGS)),)
        if not dataset.rule_columns:
            return ()
        rules = self.configuration.rules(dataset, trend_only)
        return (
            AnyOf(
                tuple(
                    _rule_filter(rule, dataset) for rule in rules if rule.topic == topic
                )
            ),
        )

    def newest(
        self, dataset: Dataset, column_filter_pairs: Sequence[tuple[str, Filter]]
    ) -> list[date | None]:
        """Return the latest record's date for each time column and filter, using a page size of 1.

        The requests run in parallel in Spark tasks, like all other requests for records.
        """
        transport = self.transports[dataset.name]
        queries = [
            PagedQuery(
                (time_column,),
                f"{time_column} DESC",
                (*where, Condition(time_column, "IS NOT NULL")),
                1,
            )
            for time_column, where in column_filter_pairs
        ]

        def fetch_latest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for index in (
                index for batch in batches for index in batch["id"].to_pylist()
            ):
                for record in fetch_page(transport, queries[index]):
                    yield pa.record_batch(
                        {"no": [index], "time": [record[queries[index].columns[0]]]}
                    )

        n_tasks = max(min(len(queries), self.n_lanes), 1)
        query_indices = self.configuration.spark.range(
            len(queries), numPartitions=n_tasks
        )
        timestamps = dict(
            query_indices.mapInArrow(fetch_latest, "no bigint, time string").collect()
        )
        dates = {
            index: date.fromisoformat(timestamp[:10])
            for index, timestamp in timestamps.items()
        }
        return [dates.get(index) for index in range(len(queries))]

    def fetch(
        self, dataset: Dataset, columns: Sequence[str], filters: Sequence[Filter]
    ) -> DataFrame:
        """Fetch the records that match any of the filters. Only duplicates tie on the sort key."""
        order = (
            f"{dataset.record_id},loaded_at"
            if dataset is REQUESTS
            else dataset.record_id
        )
        schema = schemas.subset_schema(
            schemas.TABLES[dataset.name], (dataset.record_id, *columns)
        )
        transport = self.transports[dataset.name]
        where = (AnyOf(tuple(filters)),)
        table = PagedTable(
            transport, schema, order, where, self.page_size, self.n_lanes
        )
        return scratch_table(table.scan(self.configuration.spark))


def _fetch_map_rows(
    maps: PointMaps, portal: Portal, run_date: date
) -> tuple[DataFrame, list[Topic], dict[str, date] | None]:
    """Return the fetched rows, their topics, and the anchor dates if the API could provide them."""
    dataset = maps.dataset
    columns = (*maps.needed_columns, dataset.neighborhood, *maps.optional)
    if portal.configuration.has_many_rules(dataset):
        dated_rows = portal.fetch(
            dataset, columns, [(Condition(dataset.dated_by, "IS NOT NULL"),)]
        )
        return *portal.configuration.with_topics(dataset, dated_rows), None
    topics = portal.configuration.topics(dataset)
    filters = {topic.name: portal.topic_filter(dataset, topic.name) for topic in topics}
    latest_dates = portal.newest(
        dataset, [(topic.time, filters[topic.name]) for topic in topics]
    )
    anchors = maps.anchors(
        {name: day for name, day in zip(filters, latest_dates) if day}, run_date
    )
    window_filters = [
        (
            *filters[topic.name],
            _on_or_after(topic.time, anchor - maps.days_back * DAY),
            _before(topic.time, anchor + DAY),
        )
        for topic in topics
        if (anchor := anchors.get(topic.name))
    ]
    return portal.fetch(dataset, columns, window_filters), topics, anchors


def _publish_maps(
    family: PointMaps, portal: Portal, folder: str, run_date: date
) -> DataFrame:
    dataset = family.dataset
    maps = family.worded_by(portal.configuration)
    rows, topics, anchors = _fetch_map_rows(maps, portal, run_date)
    staged = maps.stage(rows, topics, run_date, anchors)
    maps.publish(staged, folder, run_date)
    renames = {
        "anchor_date": "date",
        dataset.record_id: "record_id",
        "incident_address": "address",
    }
    points = staged.rows.withColumnsRenamed(renames)
    return points.withColumns({"kind": lit(MAP), "n_rows": lit(1)})


def _publish_charts(
    charts: TrendCharts, portal: Portal, folder: str, run_date: date
) -> DataFrame:
    dataset = charts.dataset
    tables = portal.configuration
    if tables.has_many_rules(dataset):
        column_filter_pairs = [(dataset.dated_by, ())]
    else:
        compiled_topics = tables.topics(dataset, trend_only=True)
        column_filter_pairs = [
            (topic.time, portal.topic_filter(dataset, topic.name, True))
            for topic in compiled_topics
        ]
    anchor_filter = column_filter_pairs[0][1] if charts.anchor_within_topic else ()
    [anchor] = portal.newest(dataset, [(charts.anchor_time, anchor_filter)])
    end = min(anchor, run_date) if anchor and charts.clamp else anchor or run_date
    window_filters = [
        (
            *where,
            _on_or_after(time_column, charts.start(run_date)),
            _before(time_column, end.replace(day=1)),
        )
        for time_column, where in column_filter_pairs
    ]
    columns = (charts.anchor_time, *charts.required, *dataset.rule_columns.values())
    rows, topics = tables.with_topics(
        dataset, portal.fetch(dataset, columns, window_filters), trend_only=True
    )
    counts = materialize(charts.count(rows, topics, run_date, anchor))
    charts.publish(counts, tables, folder, run_date)
    return counts.withColumnRenamed("month_start", "date").withColumn(
        "kind", lit(CHART)
    )


def publish_from_portal(
    spark: SparkSession,
    transports: Mapping[str, Transport],
    configuration_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    page_size: int = 1000,
    n_lanes: int = DEFAULT_PARALLELISM,
) -> DataFrame:
    """Fetch the four city datasets, publish their maps and trend charts, and return the data shown.

    `transports` maps each table name to its transport, and `configuration_dir` holds `topic_rules`
    and any `product_texts`. The result has one row per map point and per populated chart cell.

    A job that cannot fetch all its pages publishes nothing, so its products keep their previous
    output. The other jobs still finish, and then an `IncompleteScanError` lists the failed jobs.
    """
    output_dir = output_dir or new_scratch_folder(spark)
    portal = Portal(
        transports, InputTables(spark, configuration_dir), page_size, n_lanes
    )

    def try_publish(family: PointMaps | TrendCharts) -> DataFrame | Exception:
        publish = _publish_maps if isinstance(family, PointMaps) else _publish_charts
        try:
            published = publish(
                family, portal, job_folder(spark, output_dir, family.job), run_date
            )
        except Exception as error:
            _log.exception("Job %s failed", family.job)
            return error
        labelled = published.withColumn("dataset", lit(family.dataset.name))
        return (
            create_literal_table(spark, [], _OUTPUT_SCHEMA)
            .unionByName(labelled, True)
            .select(*_OUTPUT_SCHEMA)
        )

    families = (*ALL_CHARTS, *ALL_MAPS)
    results = dict(
        zip(
            (family.job for family in families),
            run_concurrently(spark, try_publish, families),
        )
    )
    if failed := [
        job for job, result in results.items() if isinstance(result, Exception)
    ]:
        raise IncompleteScanError(f"Not published: {', '.join(failed)}") from results[
            failed[0]
        ]
    return union_all(results.values())
