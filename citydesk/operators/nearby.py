"""Count events near each query point in space and time, without materializing the pairs.

Events are grouped into small blocks, each within one spatial subcell and one time slice. Each query
point is joined to the blocks in the surrounding grid cells. A block entirely within the proximity
threshold contributes its pre-aggregated count, so only boundary blocks are scanned. Counts are
aggregated per query point as they are produced. All times are in microseconds.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from citydesk.functions.dates import (
    from_micros,
    timedelta_to_micros,
    time_bucket_start,
    to_micros,
)
from citydesk.functions.geo import Point, ProximityThreshold, haversine_metres
from citydesk.operators.joins import join_large, join_summary
from citydesk.operators.ordering import range_partition_and_sort
from citydesk.storage import materialize

# Grid cell width, as a multiple of the search radius.
_CELL_SIZE_IN_RADII = 4

# Number of subcells per search radius, and of time slices per time threshold.
_SUBCELLS_PER_RADIUS = 4
_SLICES_PER_SPAN = 6

# A block holds at most 2 ** _BLOCK_BITS distinct (location, time) entries.
_BLOCK_BITS = 8

_CELL_KEYS = ["row", "col", "slot"]
_SPACE_TIME_COLUMNS = ["at", "latitude", "longitude"]


@dataclass(frozen=True)
class _Grid:
    """A grid of spatial cells and time buckets, each bucket as long as a query's time window."""

    reach: ProximityThreshold

    def _slot(self, micros: Column) -> Column:
        return time_bucket_start(micros, 2 * self.reach.span)

    def _steps(self, size_in_radii: float) -> list[Column]:
        axes = zip(_CELL_KEYS, Point.named(), self.reach.degrees)
        return [
            floor(degrees / (size_in_radii * radius)).alias(axis)
            for axis, degrees, radius in axes
        ]

    def cell(self) -> list[Column]:
        """Return the grid cell keys for a row's location and time."""
        return [*self._steps(_CELL_SIZE_IN_RADII), self._slot(col("at")).alias("slot")]

    def patch(self) -> Column:
        """Return a hash of a row's spatial subcell and time slice."""
        time_slice = time_bucket_start(col("at"), self.reach.span / _SLICES_PER_SPAN)
        return xxhash64(*self._steps(1 / _SUBCELLS_PER_RADIUS), time_slice)

    def around(self, query_points: DataFrame) -> DataFrame:
        """Explode each query point (`spot`) into one row per cell in its search range."""
        for axis, degrees, radius in zip(
            _CELL_KEYS, Point.named("spot."), self.reach.degrees
        ):
            bounds = (
                floor((degrees + offset) / (_CELL_SIZE_IN_RADII * radius))
                for offset in (-radius, radius)
            )
            query_points = query_points.withColumn(axis, explode(sequence(*bounds)))
        micros = col("spot.at")
        span = timedelta_to_micros(self.reach.span)
        return query_points.withColumn(
            "slot", explode(array(self._slot(micros - span), self._slot(micros + span)))
        )


def _is_near(
    a: Column, b: Column, threshold: ProximityThreshold, times: float = 1
) -> Column:
    """Check whether two (location, time) structs are within `threshold` scaled by `times`."""
    metres = haversine_metres(
        Point(a.latitude, a.longitude), Point(b.latitude, b.longitude)
    )
    return (F.abs(a.at - b.at) <= times * timedelta_to_micros(threshold.span)) & (
        metres <= times * threshold.metres
    )


def _count_by_location_and_time(
    observations: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Count events as `n`, grouped by location, time and their `earlier` observations.

    An event observed at several locations or times counts once per query point, at its first
    matching observation. Each observation therefore lists the earlier ones that could match the
    same query point, usually none. An event has at most one observation per load, so the date
    range bounds the list size.
    """
    history = sort_array(collect_set(struct(*_SPACE_TIME_COLUMNS))).alias("seen")
    preceding = F.slice("seen", 1, col("no"))
    earlier = F.filter(
        preceding, lambda other: _is_near(col("this"), other, threshold, times=2.001)
    )
    return (
        observations.groupBy("id")
        .agg(history)
        .select("seen", posexplode("seen").alias("no", "this"))
        .groupBy(
            *(f"this.{name}" for name in _SPACE_TIME_COLUMNS), earlier.alias("earlier")
        )
        .agg(count("*").alias("n"))
    )


def _build_blocks(event_counts: DataFrame, grid: _Grid) -> DataFrame:
    """Group rows into blocks of `members`, with total `n` and bounding box corners `low`, `high`.

    Dense subcells are split by location, then time. A high-volume address thus yields blocks that
    each cover one point and a short time range, distributed across as many tasks as needed.
    """
    indexed = event_counts.select("*", *grid.cell(), grid.patch().alias("patch"))
    chunk_id = shiftright(monotonically_increasing_id(), _BLOCK_BITS)
    low, high = (
        struct(*(agg_fn(x).alias(x) for x in _SPACE_TIME_COLUMNS))
        for agg_fn in (F.min, F.max)
    )
    return (
        range_partition_and_sort(
            indexed, ["patch", "latitude", "longitude", "at", "earlier"]
        )
        .withColumn("run", chunk_id)
        .groupBy(*_CELL_KEYS, "patch", "run", (size("earlier") == 0).alias("is_plain"))
        .agg(
            F.sum("n").alias("n"),
            low.alias("low"),
            high.alias("high"),
            collect_list(struct(*event_counts.columns)).alias("members"),
        )
    )


def _count_block_matches(threshold: ProximityThreshold) -> Column:
    """Return the count `n` and earliest time `first` of a block's events matching a query point."""
    query_point = col("spot")
    low = col("low")
    high = col("high")

    def make_result(n: Column, first: Column) -> Column:
        return struct(n.cast("bigint").alias("n"), first.cast("bigint").alias("first"))

    def select_box_point(selector) -> Column:
        return struct(
            *(
                selector(query_point[x], low[x], high[x]).alias(x)
                for x in _SPACE_TIME_COLUMNS
            )
        )

    def is_first_match(member: Column) -> Column:
        already_matched = exists(
            member.earlier, lambda other: _is_near(query_point, other, threshold)
        )
        return _is_near(query_point, member, threshold) & ~already_matched

    empty_result = make_result(lit(0), lit(None))
    scan_result = aggregate(
        F.filter("members", is_first_match),
        empty_result,
        lambda acc, member: make_result(
            acc.n + member.n, least(acc["first"], member.at)
        ),
    )
    # The margins allow for Earth's curvature: another point may be slightly nearer or farther.
    nearest = select_box_point(
        lambda value, lower, upper: greatest(lower, least(value, upper))
    )
    farthest = select_box_point(
        lambda value, lower, upper: when(
            value - lower > upper - value, lower
        ).otherwise(upper)
    )
    return (
        when(~_is_near(query_point, nearest, threshold, times=1.001), empty_result)
        .when(
            col("is_plain") & _is_near(query_point, farthest, threshold, 0.999),
            make_result(col("n"), low.at),
        )
        .otherwise(scan_result)
    )


def count_nearby(
    query_points: DataFrame, events: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Add the number of distinct events within `threshold` of each query point.

    Both inputs need a non-null `time`, and a `latitude` and `longitude` within `threshold.bounds`.
    Events also have an `id`, which need not be unique. Adds `n_nearby` and `first_nearby`, the
    earliest matching time, which is null when there are no matches.
    """
    grid = _Grid(threshold)
    micros = to_micros(col("time")).alias("at")
    query_points = materialize(
        query_points.withColumn("spot", struct(micros, "latitude", "longitude"))
    )
    probes = grid.around(query_points.select("spot").distinct())
    indexed = events.select("id", "latitude", "longitude", micros).select(
        "*", *grid.cell()
    )
    counts = materialize(
        _count_by_location_and_time(
            join_large(indexed, probes, _CELL_KEYS, "left_semi"), threshold
        )
    )
    totals = (
        join_large(probes, _build_blocks(counts, grid), _CELL_KEYS)
        .select("spot", _count_block_matches(threshold).alias("found"))
        .groupBy("spot")
        .agg(
            F.sum("found.n").alias("n_nearby"),
            from_micros(F.min("found.first")).alias("first_nearby"),
        )
    )
    return (
        join_summary(query_points, totals, ["spot"], "left")
        .fillna({"n_nearby": 0})
        .drop("spot")
    )
