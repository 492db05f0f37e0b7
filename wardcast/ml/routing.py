"""Route batches of rows through shallow trees. Node membership is a bitset, so one AND handles eight rows per byte."""

from functools import cache
from typing import NamedTuple

import numpy as np


class NodeAssignment(NamedTuple):
    """Assignment of rows to nodes at one level of one or more trees."""

    position: np.ndarray
    """Position of the assigned node within the level, indexed by tree and row."""
    members: np.ndarray
    """Row membership bitsets, indexed by node and tree."""
    nodes: np.ndarray
    """Position within the level of each node in ``members``."""


def route_rows(
    goes_right: np.ndarray, splits: np.ndarray, n_rows: int
) -> NodeAssignment:
    """Assign rows to nodes in the level just below ``splits``.

    ``splits`` is indexed by node ID and, for multiple trees, by tree. Each entry is the index of a
    bitset in ``goes_right``, which has one bit per row.
    """
    members = np.empty((*splits.shape, goes_right.shape[1]), np.uint8)
    nodes = _get_left_first_order(1)
    members[0], position = 0xFF, np.zeros(
        (*splits.shape[1:], n_rows), np.min_scalar_type(len(splits) - 1)
    )
    while (n_nodes := len(nodes)) < len(splits):
        left = members[:n_nodes]
        right = members[n_nodes : 2 * n_nodes]
        goes_right.take(
            splits[n_nodes:].take(nodes, axis=0), axis=0, out=right, mode="clip"
        )
        right &= left
        left ^= right
        position += position
        position += np.unpackbits(
            np.bitwise_or.reduce(right, axis=0), axis=-1, count=n_rows
        )
        nodes = _get_left_first_order(2 * n_nodes)
    return NodeAssignment(position, members, nodes)


@cache
def _get_left_first_order(level_width: int) -> np.ndarray:
    """Return a level's node positions when every level lists all left children before all right children."""
    if level_width == 1:
        return np.zeros(1, int)
    parents = _get_left_first_order(level_width // 2)
    return np.concatenate([2 * parents, 2 * parents + 1])
