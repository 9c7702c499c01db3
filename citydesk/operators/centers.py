"""K-means clustering for multiple groups of geographic points at once.

Spark first aggregates each group to a coarse grid, whose size is bounded by the map extent. Initial
centres are chosen on that grid, then refined with Lloyd's algorithm over all points. Each iteration
is a single aggregation across all groups, and few are needed to converge.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    element_at,
    expr,
    floor,
    from_json,
    get,
    lit,
    struct,
)

from citydesk.operators.seeding import initialize_centers
from citydesk.storage import materialize

Location = tuple[float, float]

_AXES = ("latitude", "longitude")
_SEED_CELL_DEGREES = 0.002
_MAX_ITERATIONS = 100

# Floating-point sums vary slightly with summation order, by less than this many degrees.
_FLOAT_TOLERANCE = 1e-10


def _weighted_mean(axis: str) -> Column:
    """Return the mean coordinate, weighted by each location's point count `n`."""
    return F.sum(col(axis) * col("n")) / F.sum("n")


@dataclass(frozen=True)
class KMeans:
    """Finds `k` centres using planar distance in degrees, with longitudes scaled by `narrowing`.

    The fit converges when each centre's distance from its cluster mean is at most `tolerance` and
    at most 1/20 of the root mean square distance between the points and their centres.
    """

    k: int
    narrowing: float
    tolerance: float

    def _seeds(self, locations: DataFrame) -> dict[str, list[Location]]:
        k, scale = self.k, np.array([1, self.narrowing])

        def initialize_group(cells):
            points = np.column_stack([cells[axis] for axis in _AXES]).round(9) * scale
            centers = initialize_centers(points, cells["n"].to_numpy(), k) / scale
            return pa.table(
                {"group": cells["group"][:1], "centers": [centers.tolist()]}
            )

        cell_keys = (
            floor(col(axis) / _SEED_CELL_DEGREES).alias(f"{axis}_no") for axis in _AXES
        )
        seeds = (
            locations.groupBy("group", *cell_keys)
            .agg(
                F.sum("n").alias("n"),
                *(_weighted_mean(axis).alias(axis) for axis in _AXES),
            )
            .groupBy("group")
            .applyInArrow(
                initialize_group, "group string, centers array<array<double>>"
            )
        )
        return {
            group: sorted(map(tuple, centers)) for group, centers in seeds.collect()
        }

    def _assign(
        self, locations: DataFrame, centers: Mapping[str, Sequence[Location]]
    ) -> DataFrame:
        """Assign points to the nearest centre (first on ties) and summarise non-empty clusters."""
        centers_by_group = from_json(
            lit(json.dumps(centers)), "map<string, array<array<double>>>"
        )
        squared_distances = [
            f"pow(latitude - get(centers, {i})[0], 2)"
            f" + pow((longitude - get(centers, {i})[1]) * {self.narrowing}D, 2)"
            for i in range(self.k)
        ]
        nearest = element_at("centers", array_position("gaps", col("gap")).cast("int"))
        return (
            locations.withColumn("centers", centers_by_group[col("group")])
            .withColumn("gaps", array(*map(expr, squared_distances)))
            .withColumn("gap", array_min("gaps"))
            .groupBy("group", nearest.alias("center"))
            .agg(
                F.sum("n").alias("n"),
                array(*map(_weighted_mean, _AXES)).alias("mean"),
                F.sum(col("gap") * col("n")).alias("squared_error"),
                F.max(struct("gap", *_AXES)).alias("farthest"),
            )
        )

    def _improved(self, clusters: Sequence[Row]) -> list[Location] | None:
        """Return one group's centres for the next iteration, or None if they have converged.

        With fewer than `k` clusters, the point farthest from its centre becomes a new centre.
        """
        max_squared_distance, *outlier = max(cluster.farthest for cluster in clusters)
        if len(clusters) < self.k and max_squared_distance > 0:
            return sorted(
                {tuple(cluster.center) for cluster in clusters} | {tuple(outlier)}
            )

        def center_shift(cluster: Row) -> float:
            delta_lat, delta_lon = np.subtract(cluster.mean, cluster.center)
            return math.hypot(delta_lat, delta_lon * self.narrowing)

        mse = sum(cluster.squared_error for cluster in clusters) / sum(
            cluster.n for cluster in clusters
        )
        if max(map(center_shift, clusters)) <= min(
            self.tolerance, math.sqrt(mse) / 20 + _FLOAT_TOLERANCE
        ):
            return None
        return sorted({tuple(cluster.mean) for cluster in clusters})

    def fit(self, points: DataFrame, group_column: str) -> DataFrame:
        """Return each group's centres as `latitude` and `longitude`, with a positive `n_points`.

        A group with fewer than `k` distinct locations gets one centre per location. The number of
        groups must be small, because their centres are embedded in the query plan.
        """
        by_location = points.groupBy(col(group_column).alias("group"), *_AXES)
        locations = materialize(by_location.agg(count("*").alias("n")))
        centers = self._seeds(locations)
        for _ in range(_MAX_ITERATIONS):
            summary = materialize(self._assign(locations, centers))
            clusters = defaultdict(list)
            for cluster in summary.collect():
                clusters[cluster.group].append(cluster)
            updates = {
                group: updated
                for group, rows in clusters.items()
                if (updated := self._improved(rows))
            }
            if not updates:
                return summary.select(
                    col("group").alias(group_column),
                    *(get("center", i).alias(axis) for i, axis in enumerate(_AXES)),
                    col("n").alias("n_points"),
                )
            centers |= updates
        raise RuntimeError(
            f"The centres did not settle within {_MAX_ITERATIONS} passes"
        )
