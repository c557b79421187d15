"""Best-fit-decreasing bin packing of a histogram of item sizes.

Placing an item only tightens a bin's fit, so equal-sized items go to the same bin until no more
fit. They can therefore be placed in one batch with the same result as placing them individually.
Runtime scales with the number of distinct sizes and bins rather than the number of items.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

Histogram = Sequence[tuple[int, int]]
_BinSpace = tuple[int, int]


class Placement(NamedTuple):
    """Assignment of items [`first`, `end`) of one histogram entry to a bin."""

    entry: int
    first: int
    end: int
    bin: int


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[Placement]:
    """Pack (size, count) entries into bins using the best-fit heuristic.

    Sizes must be positive and in descending order. Ties go to the lowest-numbered bin. An item
    that exceeds the capacity gets its own bin.
    """
    open_bins, num_bins, placements = None, 0, []
    for entry, (size, count) in enumerate(histogram):
        first = 0
        while first < count:
            open_bins, best_fit = _pop_ceiling(open_bins, (size, 0))
            free_space, bin_id = best_fit or (capacity, num_bins)
            num_bins = max(num_bins, bin_id + 1)
            num_items = min(max(free_space // size, 1), count - first)
            placements.append(Placement(entry, first, first + num_items, bin_id))
            if free_space > num_items * size:
                open_bins = _insert(open_bins, (free_space - num_items * size, bin_id))
            first += num_items
    return placements


def capacity_for(histogram: Histogram, num_bins: int) -> int:
    """Find a capacity that balances the items across `num_bins` bins.

    The items fit at this capacity but not at one less. Items larger than an even share of the
    remaining total get their own bins and do not increase the capacity.
    """
    remaining_size = sum(size * count for size, count in histogram)
    shared_bins = num_bins
    for size, count in histogram:
        if size * shared_bins <= remaining_size:
            break
        remaining_size = remaining_size - size * count
        shared_bins = shared_bins - count

    def fits(capacity: int) -> bool:
        return all(
            placement.bin < num_bins
            for placement in best_fit_decreasing(histogram, capacity)
        )

    lower_bound = max(-(-remaining_size // shared_bins) - 1, 0)
    step = 1
    while not fits(lower_bound + step):
        lower_bound, step = lower_bound + step, 2 * step
    while step := step // 2:
        if not fits(lower_bound + step):
            lower_bound += step
    return lower_bound + 1


class _AVLNode(NamedTuple):
    """Node in an AVL tree of open bins, keyed by (remaining capacity, bin id)."""

    left: _AVLNode | None
    space: _BinSpace
    right: _AVLNode | None
    height: int


def _height(tree: _AVLNode | None) -> int:
    return tree.height if tree else 0


def _make_node(
    left: _AVLNode | None, space: _BinSpace, right: _AVLNode | None
) -> _AVLNode:
    return _AVLNode(left, space, right, max(_height(left), _height(right)) + 1)


def _rebalance(
    left: _AVLNode | None, space: _BinSpace, right: _AVLNode | None
) -> _AVLNode:
    if _height(left) > _height(right) + 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot, _make_node(inner, space, right))
        return _make_node(
            _make_node(outer, pivot, inner.left),
            inner.space,
            _make_node(inner.right, space, right),
        )
    if _height(right) > _height(left) + 1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, space, inner), pivot, outer)
        return _make_node(
            _make_node(left, space, inner.left),
            inner.space,
            _make_node(inner.right, pivot, outer),
        )
    return _make_node(left, space, right)


def _insert(tree: _AVLNode | None, space: _BinSpace) -> _AVLNode:
    if not tree:
        return _make_node(None, space, None)
    if space < tree.space:
        return _rebalance(_insert(tree.left, space), tree.space, tree.right)
    return _rebalance(tree.left, tree.space, _insert(tree.right, space))


def _pop_ceiling(
    tree: _AVLNode | None, min_space: _BinSpace
) -> tuple[_AVLNode | None, _BinSpace | None]:
    """Remove the smallest key >= `min_space`. Return the new tree and that key (None if absent)."""
    if not tree:
        return None, None
    if tree.space < min_space:
        right, ceiling = _pop_ceiling(tree.right, min_space)
        return _rebalance(tree.left, tree.space, right), ceiling
    left, ceiling = _pop_ceiling(tree.left, min_space)
    if ceiling:
        return _rebalance(left, tree.space, tree.right), ceiling
    right, successor = _pop_ceiling(tree.right, min_space)
    return (_rebalance(left, successor, right) if successor else left), tree.space
