"""BK-trees over 64-bit values under Hamming distance. Many trees are built and searched at once, level by level."""

from collections.abc import Iterator

import numpy as np

# Distances range from 0 to 64, so ``parent * 65 + distance`` is a unique edge key.
_NUM_DISTANCES = 65
_VISITS_PER_BATCH = 1 << 16


def build_trees(values: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Return each value's parent index, given the index of its tree's root. A root is its own parent.

    Among values at the same distance from a node, the first becomes the child and the rest go into its subtree.
    """
    parents = roots.astype(np.int64)
    pending = np.flatnonzero(parents != np.arange(len(values)))
    while len(pending):
        _, first, inverse = np.unique(
            _edge_keys(values, parents, pending), return_index=True, return_inverse=True
        )
        child = pending[first][inverse]
        should_descend = child != pending
        pending = pending[should_descend]
        parents[pending] = child[should_descend]
    return parents


def search_trees(
    values: np.ndarray,
    parents: np.ndarray,
    probes: np.ndarray,
    roots: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``(probe indexes, value indexes)`` for matches within ``radius``.

    Each probe starts at its own root. From a node at distance ``d``, only the edges keyed ``d - radius`` to
    ``d + radius`` can lead to a match.
    """
    children = np.flatnonzero(parents != np.arange(len(values)))
    children = children[np.argsort(_edge_keys(values, parents, children))]
    edges = _edge_keys(values, parents, children)
    stack = [(np.arange(len(probes)), roots.astype(np.int64))]
    while stack:
        probe, node = stack.pop()
        if len(probe) > _VISITS_PER_BATCH:
            stack += zip(np.array_split(probe, 2), np.array_split(node, 2))
            continue
        distance = np.bitwise_count(probes[probe] ^ values[node]).astype(np.int64)
        yield probe[distance <= radius], node[distance <= radius]
        start = np.searchsorted(
            edges, node * _NUM_DISTANCES + np.maximum(distance - radius, 0)
        )
        count = (
            np.searchsorted(
                edges,
                node * _NUM_DISTANCES
                + np.minimum(distance + radius + 1, _NUM_DISTANCES),
            )
            - start
        )
        if count.any():
            edge_indexes = np.repeat(
                start - np.cumsum(count) + count, count
            ) + np.arange(count.sum())
            stack.append((np.repeat(probe, count), children[edge_indexes]))


def _edge_keys(
    values: np.ndarray, parents: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    return parents[nodes] * _NUM_DISTANCES + np.bitwise_count(
        values[nodes] ^ values[parents[nodes]]
    )
