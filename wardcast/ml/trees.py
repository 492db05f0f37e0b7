"""Decision tree ensembles as flat arrays, and their serialized form with one row per tree.

Node 1 is the root of a tree, and node n has children 2n and 2n + 1. A serialized leaf has one score per
class. An internal node has no scores; it has a feature slot, a threshold and a direction for missing values.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardcast.ml.blocks import feature_matrix
from wardcast.ml.routing import route_rows

LEAF = -1

# Number of bits (rows x nodes) that a task processes per batch, sized to fit in the CPU cache.
_BITS_PER_STEP = 2**22

# For deeper or sparser trees, following each vector's path is cheaper than keeping a bitset per possible node.
_MAX_NODES_FOR_BITS = 512
_MAX_EMPTINESS = 32

# Also fall back to path traversal above this many rows x distinct split conditions, to bound memory for any model size.
_MAX_TEST_BITS = 2**27


class TreeEnsemble(NamedTuple):
    """Parallel arrays with one entry per node, sorted by tree and node number. Leaves have slot ``LEAF``."""

    tree: np.ndarray
    node: np.ndarray
    slot: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    scores: np.ndarray


def select_nodes(trees: TreeEnsemble, selector: np.ndarray) -> TreeEnsemble:
    """Select nodes by boolean mask or index array."""
    return TreeEnsemble(*(column[selector] for column in trees))


def sort_nodes(trees: TreeEnsemble) -> TreeEnsemble:
    return select_nodes(trees, np.lexsort((trees.node, trees.tree)))


def get_left_child_indices(trees: TreeEnsemble) -> np.ndarray:
    """Return the index of each internal node's left child. The right child is at the next index."""
    return np.searchsorted(
        _encode_node_key(trees, trees.node), _encode_node_key(trees, 2 * trees.node)
    )


def with_subtree_totals(trees: TreeEnsemble) -> TreeEnsemble:
    """Set each internal node's scores to the sum of the leaf scores in its subtree."""
    internal = np.flatnonzero(trees.slot != LEAF)
    left = get_left_child_indices(trees)[internal]
    scores = trees.scores.copy()
    for _ in range(get_max_depth(trees)):
        scores[internal] = scores[left] + scores[left + 1]
    return trees._replace(scores=scores)


def get_max_depth(trees: TreeEnsemble) -> int:
    return int(trees.node.max()).bit_length() - 1


class TreeTraverser:
    """Routes vectors through all trees: left if below the threshold, or in the default direction if ``missing``.

    The vectors at a node are tracked as a bitset, and a split condition shared by several nodes is evaluated once.
    """

    def __init__(self, trees: TreeEnsemble, missing: float = np.nan):
        self.missing = missing
        self.n_nodes = len(trees.node)
        self.roots = np.flatnonzero(trees.node == 1)

        # Deduplicate the split conditions (tests), then group (internal node, left child, test) by tree level.
        internal = np.flatnonzero(trees.slot != LEAF)
        thresholds, rank = np.unique(trees.threshold[internal], return_inverse=True)
        keys = (
            trees.slot[internal].astype(np.int64) * len(thresholds) + rank
        ) * 2 + trees.missing_left[internal]
        _, unique_idx, test_ids = np.unique(
            keys, return_index=True, return_inverse=True
        )
        self.tests = [
            column[internal[unique_idx]]
            for column in (trees.slot, trees.threshold, trees.missing_left)
        ]
        node_info = np.stack(
            [internal, get_left_child_indices(trees)[internal], test_ids]
        )
        depth = np.frexp(trees.node[internal])[1]
        self.levels = [
            node_info[:, depth == level].astype(np.int32) for level in np.unique(depth)
        ]

        # Leaves are numbered by rank within their tree or, for bitset traversal, by the position that their
        # leftmost descendant would have in the last level.
        self.leaves = np.flatnonzero(trees.slot == LEAF)
        leaf_offsets = np.searchsorted(self.leaves, self.roots)
        tree_idx = np.cumsum(trees.node == 1) - 1
        self.leaf_numbers = (
            np.arange(len(self.leaves)) - leaf_offsets[tree_idx[self.leaves]]
        )
        self.splits = None
        level_width = 2 ** get_max_depth(trees)
        leaf_nodes = trees.node[self.leaves]
        if 2 * level_width <= min(
            _MAX_NODES_FOR_BITS, _MAX_EMPTINESS * self.n_nodes / len(self.roots)
        ):
            self.splits = np.zeros(
                (level_width, len(self.roots)), np.min_scalar_type(len(unique_idx))
            )
            self.splits[trees.node[internal], tree_idx[internal]] = test_ids + 1
            self.leaf_numbers = (
                leaf_nodes << level_width.bit_length() - np.frexp(leaf_nodes)[1]
            ) - level_width
        self.leaf_numbers = self.leaf_numbers.astype(
            np.min_scalar_type(self.leaf_numbers.max())
        )

        # A boosted tree scores only one class, so skip the classes whose scores are all 0 in a tree.
        self.classes = trees.scores.shape[1]
        by_tree = (
            np.split(by_leaf, leaf_offsets[1:])
            for by_leaf in (self.leaf_numbers, trees.scores[self.leaves])
        )
        self.leaf_scores = [
            {
                label: np.bincount(leaf_numbers, values)
                for label, values in enumerate(scores.T)
                if values.any()
            }
            for leaf_numbers, scores in zip(*by_tree)
        ]

    def running_scores(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cumulative leaf scores after each tree, with shape (classes, vectors)."""
        totals = np.zeros((self.classes, len(features)))
        for leaf_numbers, scores in zip(
            self._leaves_reached(features), self.leaf_scores
        ):
            for label, values in scores.items():
                totals[label] += values.take(leaf_numbers)
            yield totals

    def total_scores(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf scores summed over all trees, with shape (vectors, classes)."""
        *_, totals = self.running_scores(features)
        return totals.T

    def _leaves_reached(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Return an iterator over the trees that gives each vector's leaf number."""
        if (
            self.splits is not None
            and len(self.tests[0]) * len(features) <= _MAX_TEST_BITS
        ):
            return self._leaf_members(features)
        leaf_number_by_node = np.zeros(self.n_nodes, int)
        leaf_number_by_node[self.leaves] = self.leaf_numbers
        return map(leaf_number_by_node.take, self._path_ends(features))

    def _path_ends(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's terminal node index per tree, using path traversal. A leaf is its own left child."""
        slot = np.zeros(self.n_nodes, int)
        threshold = np.full(self.n_nodes, np.nan)
        left_child = np.arange(self.n_nodes)
        missing_right = np.zeros(self.n_nodes, bool)
        for nodes, left, test_ids in self.levels:
            slot[nodes], threshold[nodes], missing_left = (
                column[test_ids] for column in self.tests
            )
            left_child[nodes], missing_right[nodes] = left, ~missing_left
        flat_features = features.ravel()
        row_offsets = np.arange(len(features)) * features.shape[1]
        has_missing = (flat_features == self.missing).any()
        for root in self.roots:
            node = np.full(len(features), root)
            for _ in self.levels:
                values = flat_features.take(row_offsets + slot.take(node))
                goes_right = values >= threshold.take(node)
                if has_missing:
                    goes_right = np.where(
                        values == self.missing, missing_right.take(node), goes_right
                    )
                node = left_child.take(node) + goes_right
            yield node

    def _leaf_members(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's leaf number per tree, using bitset traversal. Split 0 routes every vector left."""
        goes_right = np.zeros(
            (len(self.tests[0]) + 1, (len(features) + 7) // 8), np.uint8
        )
        for slot, tests in groupby(zip(*self.tests, goes_right[1:]), itemgetter(0)):
            values = features[:, slot].copy()
            is_missing = np.packbits(values == self.missing)
            for _, threshold, missing_left, bitset in tests:
                meets_threshold = np.packbits(values >= threshold)
                bitset[:] = (
                    meets_threshold & ~is_missing
                    if missing_left
                    else meets_threshold | is_missing
                )
        batch_size = 1 + _BITS_PER_STEP // (len(self.splits) * max(1, len(features)))
        for start in range(0, len(self.roots), batch_size):
            yield from route_rows(
                goes_right, self.splits[:, start : start + batch_size], len(features)
            ).position


def to_table(trees: TreeEnsemble) -> pa.Table:
    """Serialize the ensemble to an Arrow table with one row per tree."""
    is_leaf = trees.slot == LEAF
    score_offsets = (
        np.cumsum(np.append(0, is_leaf), dtype=np.int32) * trees.scores.shape[1]
    )
    fields = {
        "node": pa.array(trees.node, pa.int32()),
        "slot": pa.array(trees.slot, pa.int32(), mask=is_leaf),
        "threshold": pa.array(trees.threshold, mask=is_leaf),
        "missing_left": pa.array(trees.missing_left, mask=is_leaf),
        "scores": pa.ListArray.from_arrays(
            score_offsets, trees.scores[is_leaf].ravel(), mask=pa.array(~is_leaf)
        ),
    }
    roots = np.flatnonzero(trees.node == 1)
    nodes = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    offsets = np.append(roots, len(nodes)).astype(np.int32)
    return pa.table(
        {
            "tree_id": trees.tree[roots].astype(np.int64),
            "nodes": pa.ListArray.from_arrays(offsets, nodes),
        }
    )


def from_table(table: pa.Table, classes: int) -> TreeEnsemble:
    """Deserialize trees from an Arrow table, ordered by tree ID. The input is assumed to be well-formed."""
    node_lists = table.sort_by("tree_id")["nodes"].combine_chunks()
    nodes = pa.RecordBatch.from_struct_array(pc.list_flatten(node_lists))
    is_leaf = np.asarray(nodes["scores"].is_valid())
    scores = np.zeros((nodes.num_rows, classes))
    scores[is_leaf] = feature_matrix(nodes["scores"].drop_null(), classes)
    trees = TreeEnsemble(
        tree=np.asarray(pc.list_parent_indices(node_lists)),
        node=np.asarray(nodes["node"]).astype(np.int64),
        slot=np.where(is_leaf, LEAF, nodes["slot"].fill_null(LEAF)),
        threshold=np.asarray(nodes["threshold"]),
        missing_left=np.asarray(nodes["missing_left"].fill_null(False)),
        scores=scores,
    )
    return sort_nodes(trees)


def _encode_node_key(trees: TreeEnsemble, node: np.ndarray) -> np.ndarray:
    return trees.tree.astype(np.int64) * 2**34 + node
