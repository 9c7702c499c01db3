"""Minimum-cost binary labelling of a small graph using max-flow/min-cut."""

from collections import deque
from collections.abc import Iterable, Sequence


def source_side(
    terminals: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut.

    A positive `terminals[node]` is the capacity from the source to the node, and a negative value
    is the capacity from the node to the sink. `edges` are undirected (node, node, capacity) tuples.
    Ties between minimum cuts are broken in favour of the smallest source side.

    Flow is pushed from one node at a time along shortest augmenting paths. Once a node cannot reach
    the sink it never will again, so later searches skip it.
    """
    excess = list(terminals)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity
    is_source_side = [False] * len(excess)

    def find_augmenting_path(start: int) -> list[int]:
        """Return a shortest path to the sink, reversed. If none, mark visited nodes source-side."""
        parents, queue = {start: start}, deque([start])
        while queue:
            node = queue.popleft()
            if excess[node] < 0:
                path = [node]
                while path[-1] != start:
                    path.append(parents[path[-1]])
                return path
            for neighbour, capacity in residual[node].items():
                if (
                    capacity
                    and neighbour not in parents
                    and not is_source_side[neighbour]
                ):
                    parents[neighbour] = node
                    queue.append(neighbour)
        for node in parents:
            is_source_side[node] = True
        return []

    for start in range(len(excess)):
        while excess[start] > 0 and (path := find_augmenting_path(start)):
            path_edges = list(zip(path[1:], path))
            flow = min(
                excess[start],
                -excess[path[0]],
                *(residual[a][b] for a, b in path_edges),
            )
            excess[start] -= flow
            excess[path[0]] += flow
            for a, b in path_edges:
                residual[a][b] -= flow
                residual[b][a] += flow
    return is_source_side
