"""Best-fit-decreasing bin packing over a size histogram rather than individual items.

Items of equal size are interchangeable, and the best-fit bin for one remains the best fit until
it cannot hold another. Each run of such items can therefore be assigned in a single step, with
the same result as assigning them individually.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

from citydesk.llm import avl


class Run(NamedTuple):
    """An assignment of the next `n_items`, in descending size order, to bin `bin_no`."""

    bin_no: int
    n_items: int


def balanced_capacity(histogram: Mapping[int, int], n_bins: int) -> int:
    """Return the capacity that balances `n_bins` bins, giving each oversized item its own bin."""
    remaining_size = sum(size * n_items for size, n_items in histogram.items())
    for size, n_items in sorted(histogram.items(), reverse=True):
        if size * n_bins <= remaining_size:
            break
        remaining_size = remaining_size - size * n_items
        n_bins = n_bins - n_items
    return -(-remaining_size // n_bins)


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int, n_bins: int | None = None
) -> Iterator[Run]:
    """Yield bin assignments for `histogram` (item count by size) in descending size order.

    Each item goes into the bin with the least free space that fits it, found in an AVL tree keyed
    by (free space, bin number). If none fits, a new bin is opened, even if the item exceeds its
    capacity. Once `n_bins` are open, such items go into the bin with the most free space. Each run
    either exhausts a size or at least halves a bin's free space, which bounds the number of runs
    regardless of the item count.
    """
    bins, n_open = None, 0
    for size, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            target_bin = avl.ceiling(bins, (size, 0))
            if target_bin is None and n_open != n_bins:
                target_bin = (capacity, n_open)
                n_open = n_open + 1
            else:
                target_bin = target_bin or avl.max_key(bins)
                bins = avl.remove(bins, target_bin)
            free_space, bin_no = target_bin
            n_items = min(n_remaining, max(free_space // size, 1))
            bins = avl.insert(bins, (free_space - n_items * size, bin_no))
            n_remaining -= n_items
            yield Run(bin_no, n_items)
