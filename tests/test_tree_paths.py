import tracemalloc

import numpy as np

from wardcast.ml import trees


def test_deep_trees_use_path_traversal_and_match_bitset_scores(monkeypatch):
    rng = np.random.default_rng(0)
    node_ids = np.concatenate([np.arange(1, 2048), [1], np.arange(1, 8)])
    tree_ids = np.cumsum(node_ids == 1) - 1
    split_features = np.where(
        node_ids < np.array([1024, 1, 4])[tree_ids],
        rng.integers(0, 30, len(node_ids)),
        trees.LEAF,
    )
    thresholds = rng.integers(0, 3, len(node_ids)).astype(float)
    missing_left = rng.random(len(node_ids)) < 0.5
    traverser = trees.TreeTraverser(
        trees.TreeEnsemble(
            tree_ids,
            node_ids,
            split_features,
            thresholds,
            missing_left,
            rng.random((len(node_ids), 2)),
        ),
        -999,
    )
    features = rng.choice([-999.0, -1, 0, 1, 2], (500, 30))
    with monkeypatch.context() as patch:
        patch.delattr(trees.TreeTraverser, "_leaf_members")
        path_scores = traverser.total_scores(features)
        assert traverser.total_scores(features[:0]).shape == (0, 2)
    monkeypatch.setattr(trees, "_MAX_NODES_FOR_BITS", len(node_ids))
    assert path_scores.tolist() == traverser.total_scores(features).tolist()


def test_many_shallow_trees_are_scored_in_chunks_with_bounded_memory(monkeypatch):
    rng = np.random.default_rng(0)
    node_ids = np.tile(np.arange(1, 30), 600)
    split_features = np.where(
        node_ids < 15, rng.integers(0, 5, len(node_ids)), trees.LEAF
    )
    thresholds = rng.integers(0, 3, len(node_ids)).astype(float)
    missing_left = rng.random(len(node_ids)) < 0.5
    model = trees.TreeEnsemble(
        np.cumsum(node_ids == 1),
        node_ids,
        split_features,
        thresholds,
        missing_left,
        rng.random((len(node_ids), 2)),
    )
    traverser = trees.TreeTraverser(model, -999)
    features = rng.choice([-999.0, -1, 0, 1, 2], (10_001, 5))
    tracemalloc.start()
    try:
        bitset_scores = traverser.total_scores(features)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 600 * len(features) / 2
    assert traverser.total_scores(features[:0]).shape == (0, 2)
    monkeypatch.setattr(trees, "_MAX_TEST_BITS", 0)
    assert bitset_scores.tolist() == traverser.total_scores(features).tolist()
