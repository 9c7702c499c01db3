"""Predict a label, such as a neighborhood, from geographic coordinates.

The model is a grid pyramid in which each level has half the resolution of the one below. At every
level, labeled points cast distance-weighted votes for their own cell and its eight neighbors. A
location gets the top label from the finest level with any votes, which gives sharp boundaries in
dense areas and a fallback in empty ones. Model size is bounded by the grid, regardless of the
number of points.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    hypot,
    least,
    lit,
    min_by,
    sequence,
    struct,
)

from citydesk.functions.geo import BoundingBox

# The finest grid has 2**GRID_BITS cells per side; the coarsest is a single cell.
GRID_BITS = 8

_CELL_KEYS = ["level", "row", "col"]


def _with_finest_cell(points: DataFrame, bounds: BoundingBox) -> DataFrame:
    def cell_index(column: str, low: float, high: float) -> Column:
        n_cells = 1 << GRID_BITS
        cell_offset = (col(column) - low) * (n_cells / (high - low))
        return least(cell_offset.cast("int"), lit(n_cells - 1))

    return points.withColumns(
        {
            "y": cell_index("latitude", bounds.south, bounds.north),
            "x": cell_index("longitude", bounds.west, bounds.east),
        }
    )


def _explode_grid_levels(cells: DataFrame) -> DataFrame:
    levels = cells.withColumn("level", explode(lit(list(range(GRID_BITS + 1)))))
    return levels.selectExpr(
        "*", "shiftright(y, level) AS row", "shiftright(x, level) AS col"
    )


def _most_frequent_labels(train_df: DataFrame) -> DataFrame:
    """Return the `label` with the highest weighted vote in each cell that received votes."""

    def centroid(axis: str) -> Column:
        """Return the mean position of a label's points along `axis`, in this level's cell units."""
        return (F.sum(col(axis) * col("count")) / F.sum("count") + 0.5) / F.pow(
            2, "level"
        )

    cells = (
        _explode_grid_levels(train_df.groupBy("y", "x", "label").count())
        .groupBy(*_CELL_KEYS, "label")
        .agg(
            F.sum("count").alias("n"),
            centroid("y").alias("mid_y"),
            centroid("x").alias("mid_x"),
        )
    )
    for axis in ("row", "col"):
        cells = cells.withColumn(axis, explode(sequence(col(axis) - 1, col(axis) + 1)))
    distance = hypot(col("row") + 0.5 - col("mid_y"), col("col") + 0.5 - col("mid_x"))
    # Integer weights keep the sum deterministic regardless of row order.
    vote_weight = col("n") * ceil(100 / F.pow(distance + 0.5, 4))
    return (
        cells.groupBy(*_CELL_KEYS, "label")
        .agg(F.sum(vote_weight).alias("votes"))
        .groupBy(*_CELL_KEYS)
        .agg(F.max(struct("votes", "label"))["label"].alias("label"))
    )


def predict_labels(
    train_df: DataFrame, points: DataFrame, bounds: BoundingBox
) -> DataFrame:
    """Add a `predicted` label to `points`, which is null only if `train_df` is empty.

    Both inputs need a `latitude` and `longitude` within `bounds`, and `train_df` needs a non-null
    `label`.
    """
    points = _with_finest_cell(points, bounds)
    predictions = (
        _explode_grid_levels(points.select("y", "x").distinct())
        .join(_most_frequent_labels(_with_finest_cell(train_df, bounds)), _CELL_KEYS)
        .groupBy("y", "x")
        .agg(min_by("label", "level").alias("predicted"))
    )
    # Safe to broadcast: at most one prediction per cell of the finest grid (65,536 rows).
    return points.join(broadcast(predictions), ["y", "x"], "left").drop("y", "x")
