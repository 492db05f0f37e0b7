"""An R-tree over count vectors that generates candidate pairs for a set similarity join.

A set's tokens are hashed into a fixed number of buckets, and its vector holds the count per bucket. In
each bucket, two sets share at most the smaller of their counts, so the sum of the element-wise minima
is an upper bound on their overlap. Applied to the upper corners of two bounding boxes, the same bound
holds for all vectors inside them.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

N_GROUPS = 256

_FAN_OUT = 4
_PARENT_PAIR_BATCH_SIZE = 1024

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def count_vectors(token_hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build each set's count vector from the concatenated token hashes of all sets."""
    flat_indices = np.repeat(np.arange(len(sizes)) * N_GROUPS, sizes) + (
        token_hashes & N_GROUPS - 1
    ).view(np.int64)
    return np.bincount(flat_indices, minlength=len(sizes) * N_GROUPS).reshape(
        -1, N_GROUPS
    )


def is_similar(
    overlap: np.ndarray,
    left_size: np.ndarray,
    right_size: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return whether sets with these sizes and overlap meet the Jaccard threshold, using integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (left_size + right_size - overlap) * threshold.numerator
    )


class _Level(NamedTuple):
    """The bounding boxes of one tree level: their upper corners, set size ranges and cell ranges."""

    corners: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    first_cell: np.ndarray
    last_cell: np.ndarray

    def parents(self) -> "_Level":
        group_starts = np.arange(0, len(self.corners), _FAN_OUT)
        reducers = (np.maximum, np.minimum, np.maximum, np.minimum, np.maximum)
        return _Level(
            *(
                reducer.reduceat(values, group_starts)
                for reducer, values in zip(reducers, self)
            )
        )


class CountTree:
    """A packed R-tree over count vectors partitioned into cells. Only vectors in the same cell are paired."""

    def __init__(self, vectors: np.ndarray, cells: np.ndarray, threshold: Fraction):
        sizes = vectors.sum(axis=1, dtype=np.int64)
        self._threshold = threshold
        self._order = np.lexsort((vectors[:, 0], sizes, cells))
        sizes = sizes[self._order]
        cells = cells[self._order]
        corners = vectors.astype(np.min_scalar_type(vectors.max()))[self._order]
        self._levels = [_Level(corners, sizes, sizes, cells, cells)]
        while len(self._levels[-1].corners) > 1:
            self._levels.append(self._levels[-1].parents())

    def surviving_pairs(
        self, predicate: PairPredicate
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the pairs that satisfy ``predicate`` and are not pruned by the bound, in batches of a few thousand.

        ``predicate`` is evaluated lazily, so it may depend on the pairs yielded so far.
        """
        root = np.zeros(1, np.int64)
        return self._descend(len(self._levels) - 1, root, root, predicate)

    def _descend(
        self, height: int, left: np.ndarray, right: np.ndarray, predicate: PairPredicate
    ) -> Iterator[tuple]:
        level = self._levels[height]
        is_candidate = level.last_cell[left] >= level.first_cell[right]
        if not height:
            is_candidate &= (left != right) & predicate(
                self._order[left], self._order[right]
            )
        left = left[is_candidate]
        right = right[is_candidate]
        max_overlap = np.minimum(level.corners[left], level.corners[right]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            max_overlap, np.minimum(level.largest[left], level.largest[right])
        )
        passes_bound = is_similar(
            max_overlap, level.smallest[left], level.smallest[right], self._threshold
        )
        left = left[passes_bound]
        right = right[passes_bound]
        if not height:
            yield self._order[left], self._order[right]
            return
        left_child, right_child = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
        for start in range(0, len(left), _PARENT_PAIR_BATCH_SIZE):
            batch = slice(start, start + _PARENT_PAIR_BATCH_SIZE)
            lefts = left[batch, None] * _FAN_OUT + left_child
            rights = right[batch, None] * _FAN_OUT + right_child
            is_valid = (lefts <= rights) & (
                rights < len(self._levels[height - 1].corners)
            )
            yield from self._descend(
                height - 1, lefts[is_valid], rights[is_valid], predicate
            )
