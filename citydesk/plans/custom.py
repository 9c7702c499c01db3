"""Config-driven maps and trend charts, each defined by a table, a date column and a filter."""

import logging
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, trunc

from citydesk.errors import InputError
from citydesk.functions.dates import local_time
from citydesk.functions.labels import lookup
from citydesk.functions.news_style import format_news_date
from citydesk.functions.text import fill_null, title_case
from citydesk.operators.anchors import get_latest_dates
from citydesk.operators.frames import ensure_columns, create_literal_table, union_all
from citydesk.operators.periods import PeriodCounter
from citydesk.operators.topics import Topic, any_of
from citydesk.plans.maps import templates
from citydesk.plans.maps.points import ALL_MAPS, EXPECTED_LAG, PointMaps
from citydesk.session import run_concurrently
from citydesk.settings import CHART_START, CUSTOM_PRODUCTS, RUN_DATE
from citydesk.sinks.charts import SPACED_SLOTS, publish_year_charts
from citydesk.sinks.editions import get_live_version, publish_table
from citydesk.sources.datasets import Dataset
from citydesk.sources.schemas import DOUBLE, TEXT, TIMESTAMP_NTZ, BIGINT
from citydesk.sources.tables import InputTables
from citydesk.sources.wording import CHART, MAP, Wording
from citydesk.storage import Folder, job_folder, materialize

_log = logging.getLogger(__name__)

# Product config: `name`, `table`, `date_column` and a Spark SQL `condition`.
Definition = Mapping[str, Any]

CAPTION = "Showing {count} records from {date}."

_JOB_NAME = "publish_custom_products"
_DEFINITION_KEYS = ("name", "table", "date_column", "condition")
_MAPS_BY_DATASET = {maps.dataset.name: maps for maps in ALL_MAPS}
_HANDLED_ERRORS = (InputError, PySparkException, Py4JJavaError)
_OUTPUT_SCHEMA = {
    "product": TEXT,
    "kind": TEXT,
    "date": "date",
    "n_rows": BIGINT,
    "record_id": BIGINT,
    "latitude": DOUBLE,
    "longitude": DOUBLE,
}


def _fields(dataset: Dataset) -> dict[str, Column]:
    return {
        "category": fill_null(dataset.category, "Unknown"),
        "neighborhood": title_case(fill_null(dataset.neighborhood, "N/A")),
        "dated": format_news_date("topic_time"),
    }


def _build_point_maps(table: str) -> PointMaps:
    """Configure maps with the table's default window and labels for any filter or date column."""
    base_maps = _MAPS_BY_DATASET[table]
    dataset = replace(base_maps.dataset, event_time=base_maps.dataset.dated_by)
    fields = partial(_fields, dataset)
    tooltip = templates.build_default_template(_fields(dataset))
    return replace(
        base_maps,
        dataset=dataset,
        caption=CAPTION,
        fields=fields,
        tooltip=tooltip,
        clamp=True,
    )


def _get_table_name(definition: Definition) -> str:
    config = definition if isinstance(definition, Mapping) else {}
    if missing_keys := [
        key
        for key in _DEFINITION_KEYS
        if not (config.get(key) and isinstance(config[key], str))
    ]:
        raise InputError(f"The definition lacks: {', '.join(missing_keys)}")
    if definition["table"] not in _MAPS_BY_DATASET:
        raise InputError(f"The table must be one of: {', '.join(_MAPS_BY_DATASET)}")
    return definition["table"]


def _build_topic(definition: Definition, df: DataFrame) -> Topic:
    date_col = definition["date_column"]
    if dict(df.dtypes).get(date_col) not in (TIMESTAMP_NTZ, "date"):
        raise InputError(f"{definition['table']} has no date column {date_col}")
    return Topic(definition["name"], expr(definition["condition"]), date_col)


def _monthly_counts(
    df: DataFrame, topics: Sequence[Topic], anchors: Mapping[str, date]
) -> DataFrame:
    """Count rows as `value` per `product` and `month_start`, before each product's anchor month."""
    date_cols = sorted({topic.time for topic in topics})
    recent_df = df.where(
        any_of([col(date_col) >= local_time(CHART_START) for date_col in date_cols])
    )
    anchor_month = trunc(lookup("topic", anchors).cast("date"), "month")
    is_in_range = (col("period") >= lit(CHART_START)) & (col("period") < anchor_month)
    counts = PeriodCounter(topics, date_cols[0]).count(recent_df).where(is_in_range)
    return counts.select("topic", "period", "n_rows").toDF(
        "product", "month_start", "value"
    )


def _publish(
    tables: InputTables, definitions: Sequence[Definition], folder: str, run_date: date
) -> DataFrame:
    """Publish a table's products using shared scans, computing all of them before any goes live."""
    maps = _build_point_maps(definitions[0]["table"])
    dataset = maps.dataset
    df = ensure_columns(
        tables.read_raw(dataset.name), (dataset.category, dataset.neighborhood), None
    )
    topics = [_build_topic(definition, df) for definition in definitions]
    latest_dates = get_latest_dates(df, topics, likely_since=run_date - EXPECTED_LAG)
    points = maps.stage(df, topics, run_date, latest_dates)
    counts = materialize(
        _monthly_counts(df, topics, maps.anchors(latest_dates, run_date))
    )

    maps.publish(points, f"{folder}/maps", run_date)
    describe = partial(
        Wording(CHART, dataset.name, {}, {}).describe, source=dataset.attribution
    )
    publish_year_charts(
        counts, f"{folder}/charts", SPACED_SLOTS, partial(describe, run_date=run_date)
    )
    map_cols = (
        "topic",
        lit(MAP),
        "anchor_date",
        lit(1),
        dataset.record_id,
        "latitude",
        "longitude",
    )
    chart_cols = ("product", lit(CHART), "month_start", "value", *[lit(None)] * 3)
    return (
        points.rows.select(*map_cols)
        .union(counts.select(*chart_cols))
        .toDF(*_OUTPUT_SCHEMA)
    )


def publish_custom_products(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    definitions: Sequence[Definition] = CUSTOM_PRODUCTS,
) -> DataFrame:
    """Publish a map and a trend chart per definition, and return their points and monthly counts.

    A definition has a `name`, a `table`, a `date_column` and a `condition`. The condition is a
    Spark SQL predicate over any of the table's columns and runs as trusted code. A product's anchor
    is its latest date, capped at the run date. An empty map or chart keeps its previous output.

    Products on the same table share scans. If a batch fails, each product is retried individually,
    so a definition that is invalid or fails on a row does not block the others. Use
    `read_rejections` to list the rejected definitions.
    """
    tables = InputTables(spark, input_dir)
    folder = job_folder(spark, output_dir, _JOB_NAME)
    rejections = []
    definitions_by_table = defaultdict(list)

    def record_rejection(definition: Definition, error: Exception) -> None:
        name = definition.get("name") if isinstance(definition, Mapping) else definition
        _log.error("Product %s is not published: %s", name, error)
        rejections.append((str(name), str(error).strip().splitlines()[0]))

    def try_publish(batch: Sequence[Definition]) -> list[DataFrame]:
        try:
            if any(name_counts[definition["name"]] > 1 for definition in batch):
                raise InputError("The name is used more than once")
            return [_publish(tables, batch, folder, run_date)]
        except _HANDLED_ERRORS as error:
            if len(batch) > 1:
                return [df for definition in batch for df in try_publish([definition])]
            record_rejection(batch[0], error)
            return []

    for definition in definitions:
        try:
            definitions_by_table[_get_table_name(definition)].append(definition)
        except InputError as error:
            record_rejection(definition, error)
    name_counts = Counter(
        definition["name"]
        for batch in definitions_by_table.values()
        for definition in batch
    )
    results = run_concurrently(spark, try_publish, definitions_by_table.values())
    rejections_df = create_literal_table(
        spark, sorted(rejections), {"product": TEXT, "error": TEXT}
    )
    publish_table(rejections_df.coalesce(1), f"{folder}/rejected")
    return union_all(
        [
            create_literal_table(spark, [], _OUTPUT_SCHEMA),
            *(df for dfs in results for df in dfs),
        ]
    )


def read_rejections(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read each rejected `product` and its `error` from the latest run in `output_dir`."""
    report_folder = Folder(
        spark, f"{job_folder(spark, output_dir, _JOB_NAME)}/rejected"
    )
    if not (live_version := get_live_version(report_folder)):
        raise InputError(f"No custom products were published in {output_dir}")
    return spark.read.parquet(live_version.path)
