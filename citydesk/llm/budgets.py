"""Allocate a token budget across a weighted hierarchy, capped by each branch's supply."""

from collections import defaultdict
from collections.abc import Callable, Mapping
from fractions import Fraction

# A tree node, identified by its value at each level from the top down.
Path = tuple[str | None, ...]


def _split_by_weight(
    total: int, limits: dict[Path, int], get_weight: Callable[[Path], float]
) -> dict:
    """Split `total` among siblings by weight, redistributing any excess over a node's limit.

    Shares are rounded to integers that preserve the sum, each within 1 of its exact value.
    """
    weights = {
        node: Fraction(get_weight(node)) for node, limit in limits.items() if limit
    }
    remaining = Fraction(total)
    remaining_weight = sum(weights.values())
    shares = dict.fromkeys(limits, 0)
    for node in sorted(
        weights, key=lambda node: (limits[node] / weights[node], repr(node))
    ):
        exact_share = min(limits[node], remaining * weights[node] / remaining_weight)
        shares[node] = int(remaining) - int(remaining - exact_share)
        remaining = remaining - exact_share
        remaining_weight = remaining_weight - weights[node]
    return shares


def allocate_quotas(
    total: int, supply: Mapping[Path, int], get_weight: Callable[[Path], float]
) -> dict[Path, int]:
    """Return each leaf's quota of `total`, capped at its `supply`. Leaves must have equal depth.

    A branch keeps its weighted share as long as its leaves have enough combined supply. A leaf's
    shortfall is therefore covered by its siblings first, and passes to an ancestor's siblings only
    when that ancestor's subtree is exhausted. A branch of weight 0 gets nothing, even if `total`
    is not met.
    """
    child_limits: dict[Path, dict[Path, int]] = defaultdict(lambda: defaultdict(int))
    for leaf, available in supply.items():
        path_nodes = [leaf[: depth + 1] for depth in range(len(leaf))]
        usable = available if all(get_weight(node) > 0 for node in path_nodes) else 0
        for node in path_nodes:
            child_limits[node[:-1]][node] += usable

    quotas = {(): total}
    for parent in sorted(child_limits, key=len):
        quotas |= _split_by_weight(quotas[parent], child_limits[parent], get_weight)
    return {leaf: quotas[leaf] for leaf in supply}
