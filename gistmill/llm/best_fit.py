"""Best-fit decreasing bin packing over a histogram of item sizes, with open bins indexed in an AVL tree."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple


class Run(NamedTuple):
    """A run of equal-sized items packed contiguously into one bin, starting at ``offset``."""

    size: int
    items: int
    bin: int
    offset: int


def best_fit_decreasing(
    histogram: Iterable[tuple[int, int]], capacity: int
) -> list[Run]:
    """Pack ``(size, count)`` items, largest first, each into the bin where it leaves the least free space.

    Bins are numbered from 0 as they are opened. An item larger than ``capacity`` gets its own bin. A bin remains the
    best fit as long as it can hold another item of the same size, so equal-sized items are placed in runs.
    """
    tree, runs, num_bins = None, [], 0
    for size, remaining in sorted(histogram, reverse=True):
        while remaining:
            if best_fit := _find_ceiling(tree, size):
                free_space = best_fit.room
                bin_id = best_fit.bins.pop()
                tree = tree if best_fit.bins else _remove(tree, free_space)
            else:
                free_space = capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            run_length = min(remaining, max(free_space // size, 1))
            runs.append(Run(size, run_length, bin_id, capacity - free_space))
            remaining -= run_length
            if free_space > run_length * size:
                tree = _insert(tree, free_space - run_length * size, bin_id)
    return runs


def bin_count(runs: Iterable[Run]) -> int:
    """Return the number of bins used by a packing."""
    return max((run.bin + 1 for run in runs), default=0)


@dataclass(slots=True)
class _Node:
    """An AVL tree node holding the bins whose free space equals its key, ``room``."""

    room: int
    bins: list[int]
    children: list["_Node | None"]
    height: int = 1


def _find_ceiling(node: _Node | None, size: int) -> _Node | None:
    ceiling = None
    while node:
        ceiling = node if node.room >= size else ceiling
        node = node.children[node.room < size]
    return ceiling


def _insert(node: _Node | None, free_space: int, bin_id: int) -> _Node:
    if node is None:
        return _Node(free_space, [bin_id], [None, None])
    if free_space == node.room:
        node.bins.append(bin_id)
        return node
    side = free_space > node.room
    node.children[side] = _insert(node.children[side], free_space, bin_id)
    return _rebalance(node)


def _remove(node: _Node, free_space: int) -> _Node | None:
    if free_space == node.room:
        if not all(node.children):
            return node.children[0] or node.children[1]
        successor = _find_ceiling(node.children[1], free_space)
        node.room, node.bins, free_space = (
            successor.room,
            successor.bins,
            successor.room,
        )
    side = free_space >= node.room
    node.children[side] = _remove(node.children[side], free_space)
    return _rebalance(node)


def _rebalance(node: _Node) -> _Node:
    balance = _update_height_and_get_balance(node)
    if abs(balance) < 2:
        return node
    side = balance > 0
    if _update_height_and_get_balance(node.children[side]) * balance < 0:
        node.children[side] = _rotate(node.children[side], not side)
    return _rotate(node, side)


def _rotate(node: _Node, side: bool) -> _Node:
    child = node.children[side]
    node.children[side], child.children[not side] = child.children[not side], node
    _update_height_and_get_balance(node)
    _update_height_and_get_balance(child)
    return child


def _update_height_and_get_balance(node: _Node) -> int:
    """Update the node's height and return its balance factor (right height minus left height)."""
    left, right = [child.height if child else 0 for child in node.children]
    node.height = max(left, right) + 1
    return right - left
