"""Connected components of a graph with integer node ids.

Each task runs union-find on its local edges. A node seen by several tasks is assigned to the root
with the lowest hash. The graph is then contracted to the edges between the resulting groups and
repartitioned, repeating until no edges remain. Hash ordering removes a constant fraction of the
nodes per iteration, even on a long chain (Boegeholz, Brand and Todor, "In-database connected
component analysis", 2020). The first iteration removes most edges of spatially partitioned input.
"""

import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from citydesk.operators.joins import join_summary
from citydesk.storage import save_table, new_scratch_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of edges a task processes at a time, using about 150 MB of memory.
EDGES_PER_TASK = 1_000_000

# Odd 64-bit multiplier derived from the golden ratio, used to spread consecutive ids.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest id in each node's component, given edges between 0-based node ids."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent


def _hashed_order(nodes: np.ndarray, seed: int) -> np.ndarray:
    mixed = (nodes.view(np.uint64) + np.uint64(seed)) * _HASH_MULTIPLIER
    return ((mixed ^ (mixed >> np.uint64(32))) * _HASH_MULTIPLIER).view(np.int64)


def _chunks(batches: Iterable[pa.RecordBatch], chunk_size: int) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
        n_buffered += batch.num_rows
        if n_buffered >= chunk_size:
            yield np.hstack(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.hstack(buffer)


def _find_local_components(
    edges: DataFrame, seed: int, edges_per_task: int
) -> DataFrame:
    """Reduce each task's edges to star graphs: `node`, local `root` and the root's hash `order`."""

    def run_union_find(batches):
        for endpoints in _chunks(batches, edges_per_task):
            hashes, first_indices, inverse = np.unique(
                _hashed_order(endpoints.ravel(), seed),
                return_index=True,
                return_inverse=True,
            )
            nodes = endpoints.ravel()[first_indices]
            roots = find_roots(len(first_indices), *inverse.reshape(2, -1))
            yield pa.record_batch(
                {"node": nodes, "root": nodes[roots], "order": hashes[roots]}
            )

    return edges.mapInArrow(run_union_find, "node bigint, root bigint, order bigint")


def _contract_graph(stars: DataFrame, representatives: DataFrame) -> DataFrame:
    """Contract each group to its representative and return the distinct edges between groups."""
    root_edges = (
        stars.join(representatives, "node")
        .select("root", col("leader").alias("a"))
        .distinct()
    )
    pairs = join_summary(root_edges, representatives.toDF("root", "b"), ["root"]).where(
        "a != b"
    )
    return pairs.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _partition_by_node(edges: DataFrame, n_partitions: int) -> DataFrame:
    """Range-partition edges by node. A high-degree node may span several partitions."""
    bidirectional_edges = edges.union(edges.select("b", "a"))
    return bidirectional_edges.repartitionByRange(n_partitions, "a", "b")


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with a representative node as its `component`.

    The first iteration uses the input's existing partitioning.
    """
    scratch_dir = new_scratch_folder(edges.sparkSession)
    edges = edges.select(col("a").cast("bigint"), col("b").cast("bigint"))
    merges: list[DataFrame] = []
    # Save each iteration as a table. Unlike a checkpoint, this also resets the planner's size
    # estimates, which otherwise multiply with every join.
    while True:
        step = len(merges)
        stars = save_table(
            _find_local_components(edges, step, edges_per_task),
            f"{scratch_dir}/stars-{step}",
        )
        merges.append(
            stars.groupBy("node").agg(min_by("root", "order").alias("leader"))
        )
        contracted = save_table(
            _contract_graph(stars, merges[step]), f"{scratch_dir}/edges-{step}"
        )
        if not (n_remaining := contracted.count()):
            break
        edges = _partition_by_node(
            contracted, math.ceil(2 * n_remaining / edges_per_task)
        )

    labels = merges.pop().toDF("node", "component")
    for representatives in reversed(merges):
        propagated = join_summary(
            representatives, labels.toDF("leader", "component"), ["leader"], "left"
        )
        labels = propagated.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels
