"""Single-linkage clustering of events in space and time, without enumerating all linked pairs.

Space is divided into grid cells whose diagonal is the distance threshold, and time into buckets as
long as the time threshold. Events with the same kind, cell and bucket are therefore all linked and
collapse into one node. It remains to check whether neighbouring nodes share at least one link. This
check uses their distinct locations, so a high-volume address appears only once per bucket.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    hypot,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from citydesk.functions.dates import (
    DAY,
    timedelta_to_micros,
    time_bucket_start,
    to_micros,
)
from citydesk.functions.geo import Point, ProximityThreshold, haversine_metres
from citydesk.operators.components import connected_components
from citydesk.operators.joins import (
    join_large,
    join_summary,
    keys_equal,
    hint_shuffle_join,
)
from citydesk.storage import materialize

# Side length, in cells, of the square tiles used for the neighbour search.
_TILE_CELLS = 8


def _cell_degrees(threshold: ProximityThreshold) -> tuple[float, float]:
    return threshold.bounds.degrees_at_most(threshold.metres / math.sqrt(2))


def _may_link(a: str, b: str, threshold: ProximityThreshold) -> Column:
    """Check whether bounding boxes `a` and `b` are close enough that their events could link."""

    def axis_gap(min_field: str, max_field: str) -> Column:
        a_after_b = col(f"{a}.{min_field}") - col(f"{b}.{max_field}")
        b_after_a = col(f"{b}.{min_field}") - col(f"{a}.{max_field}")
        return greatest(a_after_b, b_after_a, lit(0))

    lat_radius, lon_radius = threshold.degrees
    within_radius = (
        hypot(
            axis_gap("south", "north") / lat_radius,
            axis_gap("west", "east") / lon_radius,
        )
        <= 1
    )
    return (
        axis_gap("first", "last") <= timedelta_to_micros(threshold.span)
    ) & within_radius


def _bounding_box(start_column: str, end_column: str) -> Column:
    """Aggregate a group's rows into a bounding box in space and time."""
    return struct(
        F.min("latitude").alias("south"),
        F.max("latitude").alias("north"),
        F.min("longitude").alias("west"),
        F.max("longitude").alias("east"),
        F.min(start_column).alias("first"),
        F.max(end_column).alias("last"),
    ).alias("extent")


def _find_candidate_pairs(nodes: DataFrame, threshold: ProximityThreshold) -> DataFrame:
    """Return the unique pairs of nodes `a` and `b` that could be linked.

    A tile has a fixed number of cells, which bounds the comparisons per node.
    """

    def tile_index(cell_index: Column) -> Column:
        return floor(cell_index / _TILE_CELLS)

    node_struct = struct("cell", "node", "extent")
    search_buckets = array(
        "cell.slot", col("cell.slot") + timedelta_to_micros(threshold.span)
    )
    probes = nodes.select(
        node_struct.alias("a"), "cell.kind", explode(search_buckets).alias("slot")
    )
    targets = nodes.select(node_struct.alias("b"), "cell.kind", "cell.slot")
    for axis, radius, cell_size in zip(
        ("row", "col"), threshold.degrees, _cell_degrees(threshold)
    ):
        n_cells = math.ceil(radius / cell_size)
        probe_cell = col(f"a.cell.{axis}")
        search_tiles = sequence(
            tile_index(probe_cell - n_cells), tile_index(probe_cell + n_cells)
        )
        probes = probes.withColumn(axis, explode(search_tiles))
        targets = targets.withColumn(axis, tile_index(col(f"b.cell.{axis}")))
    return (
        join_large(probes, targets, ["kind", "slot", "row", "col"])
        .where((col("a.cell.slot") < col("slot")) | (col("a.node") < col("b.node")))
        .where(_may_link("a.extent", "b.extent", threshold))
        .select("a", "b")
    )


def _find_edges(
    candidate_pairs: DataFrame, locations: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Return an edge for each candidate pair with at least one link.

    Only locations in `a` within the threshold of `b`'s bounding box are checked, and the semi join
    stops at the first match. Locations in the same or adjacent time buckets link if their closest
    timestamps do.

    Edges are partitioned by kind and week: the grid bounds the partition size, and few clusters
    span partitions.
    """
    left = hint_shuffle_join(locations.selectExpr("cell", "extent AS site"))
    right = hint_shuffle_join(
        locations.selectExpr("cell AS partner_cell", "extent AS partner")
    )
    is_candidate = keys_equal("cell", "a.cell") & _may_link(
        "site", "b.extent", threshold
    )
    distance = haversine_metres(
        Point(col("site.south"), col("site.west")),
        Point(col("partner.south"), col("partner.west")),
    )
    is_link = _may_link("site", "partner", threshold) & (distance <= threshold.metres)
    week = time_bucket_start(col("a.cell.slot"), 7 * DAY).alias("week")
    return (
        candidate_pairs.join(left, is_candidate)
        .join(right, keys_equal("partner_cell", "b.cell") & is_link, "left_semi")
        .select(col("a.node").alias("a"), col("b.node").alias("b"), "a.cell.kind", week)
        .distinct()
        .repartition("kind", "week")
    )


def _assign_cell_clusters(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `cluster_id` and `cluster_size` for each cell in a cluster with multiple events."""
    members = materialize(
        nodes.join(connected_components(edges), "node", "left")
        .where(isnotnull("component") | (col("n") > 1))
        .select("cell", "node", "n", coalesce("component", "node").alias("component"))
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.sum("n").alias("cluster_size")
    )
    return join_summary(members.select("cell", "component"), clusters, ["component"])


def link_events(events: DataFrame, threshold: ProximityThreshold) -> DataFrame:
    """Return each event's `id`, `cluster_id` (the cluster's smallest id) and `cluster_size`.

    Events have a unique `id`, a `kind`, a `time`, a `latitude` and a `longitude`. Two events of the
    same kind are linked if within `threshold`. Events with missing values or out-of-bounds
    coordinates form singleton clusters.
    """
    point, (lat_step, lon_step) = Point.named(), _cell_degrees(threshold)
    cell = struct(
        "kind",
        floor(point.latitude / lat_step).alias("row"),
        floor(point.longitude / lon_step).alias("col"),
        time_bucket_start(col("at"), threshold.span).alias("slot"),
    )
    is_linkable = isnotnull("kind") & isnotnull("at") & threshold.bounds.contains(point)
    events = materialize(
        events.withColumn("at", to_micros(col("time"))).select(
            "id", "latitude", "longitude", "at", when(is_linkable, cell).alias("cell")
        )
    )
    linkable_events = events.where(isnotnull("cell"))
    unlinkable_events = events.where(isnull("cell"))
    locations = materialize(
        linkable_events.groupBy("cell", "latitude", "longitude").agg(
            F.min("id").alias("node"), count("*").alias("n"), _bounding_box("at", "at")
        )
    )
    nodes = materialize(
        locations.groupBy("cell").agg(
            F.min("node").alias("node"),
            F.sum("n").alias("n"),
            _bounding_box("extent.first", "extent.last"),
        )
    )
    edges = _find_edges(_find_candidate_pairs(nodes, threshold), locations, threshold)
    return (
        join_summary(
            linkable_events, _assign_cell_clusters(nodes, edges), ["cell"], "left"
        )
        .unionByName(unlinkable_events, allowMissingColumns=True)
        .select(
            "id",
            coalesce("cluster_id", "id").alias("cluster_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )
