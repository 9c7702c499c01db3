"""Aggregate and sample each incident topic's full history for overview maps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
    year,
)

from citydesk.functions.geo import web_mercator
from citydesk.operators.centers import KMeans
from citydesk.operators.components import connected_components
from citydesk.operators.ordering import top_per_group
from citydesk.settings import MAP_BOUNDS
from citydesk.sources.datasets import INCIDENTS
from citydesk.sources.tables import InputTables
from citydesk.storage import materialize

# Width of the web map in pixels at zoom 0. It doubles with each zoom level.
WORLD_PIXELS = 256
MARKER_PIXELS = 50
ZOOMS = range(11, 17)

# Hotspot cells are 1/500 degree per side. A cell is dense if its count is at least
# HOTSPOT_DENSITY times the mean.
HOTSPOT_CELLS_PER_DEGREE = 500
HOTSPOT_DENSITY = 2

SAMPLE_POINTS = 1000

# At the city's latitude, a degree of longitude is 0.79 times as long as a degree of latitude.
ACTIVITY_CENTERS = KMeans(k=8, narrowing=0.79, tolerance=0.0005)


def _mapped_incidents(spark: SparkSession, input_dir: str) -> DataFrame:
    tagged = InputTables(spark, input_dir).tagged(INCIDENTS)
    return tagged.where(MAP_BOUNDS.contains(INCIDENTS.point))


def marker_cluster_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate each topic's incidents into 50-pixel marker clusters at every zoom level.

    Each cell covers exactly four cells at the next zoom level, so incidents are aggregated once
    at the maximum zoom and then rolled up to the lower levels.
    """
    max_zoom = max(ZOOMS)
    x, y = (
        floor(normalized_coord * (WORLD_PIXELS << max_zoom) / MARKER_PIXELS)
        for normalized_coord in web_mercator(INCIDENTS.point)
    )
    n_points = F.sum("n_points")
    return (
        _mapped_incidents(spark, input_dir)
        .groupBy("topic", x.alias("x"), y.alias("y"))
        .agg(
            count("*").alias("n_points"),
            F.sum("latitude").alias("latitude"),
            F.sum("longitude").alias("longitude"),
        )
        .withColumn("zoom", explode(lit(list(ZOOMS))))
        .groupBy(
            "topic",
            "zoom",
            expr(f"shiftright(x, {max_zoom} - zoom)").alias("cell_x"),
            expr(f"shiftright(y, {max_zoom} - zoom)").alias("cell_y"),
        )
        .agg(
            n_points.alias("n_points"),
            (F.sum("latitude") / n_points).alias("latitude"),
            (F.sum("longitude") / n_points).alias("longitude"),
        )
    )


def _dense_cells(incidents: DataFrame) -> DataFrame:
    """Return the dense grid cells per topic and year, each with a unique `node` ID."""
    n_points = col("n_points")
    topic_year_window = Window.partitionBy("topic", "year")
    n_cells = count("*").over(topic_year_window)
    n_total = F.sum(n_points).over(topic_year_window)
    return materialize(
        incidents.where(isnotnull("topic_time"))
        .groupBy(
            "topic",
            year("topic_time").alias("year"),
            floor(col("latitude") * HOTSPOT_CELLS_PER_DEGREE).alias("cell_row"),
            floor(col("longitude") * HOTSPOT_CELLS_PER_DEGREE).alias("cell_col"),
        )
        .agg(count("*").alias("n_points"))
        .withColumn("is_dense", n_points * n_cells >= n_total * HOTSPOT_DENSITY)
        .where("is_dense")
        .withColumn("node", monotonically_increasing_id())
    )


def _build_adjacency_edges(cells: DataFrame) -> DataFrame:
    """Build edges between cells that share a side or a corner.

    Edges are undirected, so four of the eight offsets are enough. They are partitioned by topic
    and year; no region spans partitions, so a single pass labels every region.
    """
    offsets = expr("stack(4, 0, 1, 1, -1, 1, 0, 1, 1)").alias("up", "across")
    neighbours = cells.select("*", offsets).select(
        "topic",
        "year",
        (col("cell_row") + col("up")).alias("cell_row"),
        (col("cell_col") + col("across")).alias("cell_col"),
        col("node").alias("a"),
    )
    join_keys = ["topic", "year", "cell_row", "cell_col"]
    edges = neighbours.join(cells.select(*join_keys, col("node").alias("b")), join_keys)
    return edges.repartition("topic", "year")


def hotspot_regions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge adjacent dense grid cells into hotspot regions, per incident topic and year.

    A region is identified by its minimum (row, column) cell. The map has about 5,000 cells, which
    bounds the size of every window partition.
    """
    cells = _dense_cells(_mapped_incidents(spark, input_dir))
    region_window = Window.partitionBy(coalesce("component", "node"))
    min_cell = F.min(struct("cell_row", "cell_col")).over(region_window)
    return cells.join(
        connected_components(_build_adjacency_edges(cells)), "node", "left"
    ).select(
        "topic",
        "year",
        "cell_row",
        "cell_col",
        "n_points",
        min_cell["cell_row"].alias("region_row"),
        min_cell["cell_col"].alias("region_col"),
        count("*").over(region_window).alias("region_cells"),
        F.sum("n_points").over(region_window).alias("region_points"),
    )


def map_point_sample(
    spark: SparkSession, input_dir: str, n_points: int = SAMPLE_POINTS
) -> DataFrame:
    """Uniformly sample up to `n_points` incidents per topic for display on a map.

    Selecting the points with the smallest hashes makes the sample deterministic.
    """
    points = materialize(
        InputTables(spark, input_dir)
        .tagged(INCIDENTS)
        .where(INCIDENTS.point.is_located())
        .select("topic", "row_id", "incident_date", "latitude", "longitude")
        .distinct()
    )
    sampled = top_per_group(
        points, ["topic"], [xxhash64("topic", "row_id"), "row_id"], n_points
    )
    population_sizes = points.groupBy("topic").agg(count("*").alias("n_population"))
    return sampled.join(population_sizes, "topic").drop("place")


def map_cluster_centers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute eight k-means centroids per incident topic, numbered south to north."""
    topic_window = Window.partitionBy("topic")
    return ACTIVITY_CENTERS.fit(_mapped_incidents(spark, input_dir), "topic").select(
        "topic",
        row_number()
        .over(topic_window.orderBy("latitude", "longitude"))
        .alias("center_no"),
        "latitude",
        "longitude",
        "n_points",
        F.sum("n_points").over(topic_window).alias("topic_points"),
    )
