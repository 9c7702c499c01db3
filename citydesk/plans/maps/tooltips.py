"""Pre-rendered HTML tooltips, so maps don't need their own template engine."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from citydesk.operators.frames import union_all
from citydesk.plans.maps.fields import business_fields
from citydesk.plans.maps.points import ALL_MAPS, PointMaps
from citydesk.plans.maps.templates import BUSINESS_TOOLTIP, render_template
from citydesk.session import run_concurrently
from citydesk.settings import RUN_DATE
from citydesk.sources.datasets import BUSINESSES
from citydesk.sources.tables import InputTables


def all_product_tooltips(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Render the tooltip for every point on every map, using each product's template.

    Maps without a template get empty tooltips. Quotes in values are not escaped.
    """
    tables = InputTables(spark, input_dir)

    def render_tooltips(base_maps: PointMaps) -> DataFrame:
        maps = base_maps.worded_by(tables)
        points_df = maps.points(*maps.read_with_topics(tables), run_date)
        return maps.with_tooltips(points_df, guard_tags=False).select(
            lit(maps.dataset.name).alias("dataset"),
            "topic",
            col(maps.dataset.record_id).alias("record_id"),
            "tooltip",
        )

    return union_all(run_concurrently(spark, render_tooltips, ALL_MAPS))


def business_tooltips(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a tooltip for every registered business location, regardless of city or start date."""
    fields = business_fields()
    return (
        InputTables(spark, input_dir)
        .read(BUSINESSES.name)
        .select("location_id", *(column.alias(name) for name, column in fields.items()))
        .select(
            "location_id", render_template(BUSINESS_TOOLTIP, fields).alias("tooltip")
        )
    )
