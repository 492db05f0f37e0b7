"""Check stored-model scoring against row-by-row reference tree traversals and dot products."""

import math

import numpy as np
import pytest

from tests.support import assert_same_rows, read_table_rows, usable_vector
from tests.toy_examples import to_examples_df, make_toy_dataset
from wardcast import plans
from wardcast.ml import model_store, trees
from wardcast.ml.boosting import BoostedTrees
from wardcast.ml.forest import RandomForest
from wardcast.ml.logistic import OneVsRestLogistic
from wardcast.sources.tables import TABLE_SCHEMAS, TREE_SCHEMA

SPLIT = (1, 0, 0.5, True, None)
LEFT = (2, None, None, None, [1.0, 0.0])
RIGHT = (3, None, None, None, [0.0, 1.0])


def make_leaf_scorer(data_dir, model, goes_left):
    """Return a function that maps a feature vector to its leaf scores in each of the model's trees."""
    rows = read_table_rows(data_dir, "model_trees")
    ensemble = [
        {node["node"]: node for node in row["nodes"]}
        for row in rows
        if row["model"] == model
    ]

    def traverse(tree, features, node_id=1):
        node = tree[node_id]
        return node["scores"] or traverse(
            tree, features, 2 * node_id + (not goes_left(features[node["slot"]], node))
        )

    return lambda features: np.array([traverse(tree, features) for tree in ensemble])


def assert_probabilities(scored_df, data_dir, predict_proba):
    rows_by_id = {row.example_id: row for row in scored_df.collect()}
    for example in read_table_rows(data_dir, "case_vectors"):
        row = rows_by_id.pop(example["example_id"])
        if usable_vector(example["features"]):
            expected = predict_proba(example["features"])
            assert (
                row.probabilities == pytest.approx(expected, abs=1e-12)
                and row.prediction == expected.argmax()
            )
        else:
            assert row.probabilities is None and row.prediction is None
    assert not rows_by_id


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_boosted_model_matches_reference(spark, data_dir, monkeypatch):
    monkeypatch.setattr(trees, "_BITS_PER_STEP", 1)
    scorer = make_leaf_scorer(
        data_dir,
        "boosted",
        lambda x, n: n["missing_left"] if x == -999 else x < n["threshold"],
    )

    def predict_proba(features):
        exp_scores = np.exp(scorer(features).sum(axis=0))
        return exp_scores / exp_scores.sum()

    assert_probabilities(
        plans.score_with_boosted_model(spark, data_dir), data_dir, predict_proba
    )


def test_forest_model_matches_reference(spark, data_dir):
    scorer = make_leaf_scorer(
        data_dir, "forest", lambda x, node: x <= node["threshold"]
    )

    def predict_proba(features):
        counts = scorer(features)
        return (counts / counts.sum(axis=1, keepdims=True)).mean(axis=0)

    assert_probabilities(
        plans.score_with_forest_model(spark, data_dir), data_dir, predict_proba
    )


def test_linear_models_match_reference(spark, data_dir):
    actual = {
        (row.example_id, row.model): row[2:]
        for row in plans.score_with_linear_models(spark, data_dir).collect()
    }
    for model in read_table_rows(data_dir, "linear_models"):
        for example in read_table_rows(data_dir, "case_vectors"):
            expected = (None, None)
            if usable_vector(example["features"]):
                class_params = zip(model["intercepts"], model["weights"])
                scores = [
                    intercept + math.sumprod(weights, example["features"])
                    for intercept, weights in class_params
                ]
                expected = (scores.index(max(scores)), max(scores))
            assert actual.pop((example["example_id"], model["model"])) == pytest.approx(
                expected
            )
    assert not actual


def test_single_leaf_tree_is_valid_and_ties_resolve_to_lowest_class(spark):
    tree_df = spark.createDataFrame(
        [(7, [(1, None, None, None, [0.0, 2.0, 2.0])])], TREE_SCHEMA
    )
    model = model_store.read_boosted_model(tree_df, classes=3, width=1, missing=-999.0)
    assert (
        model.transform(spark.createDataFrame([([0.0],)], "features array<double>"))
        .first()
        .prediction
        == 1
    )


@pytest.mark.parametrize(
    "nodes",
    [
        [],
        [LEFT, RIGHT],
        [SPLIT, LEFT],
        [SPLIT, LEFT, RIGHT, RIGHT],
        [SPLIT, LEFT, RIGHT, None],
        [SPLIT, LEFT, RIGHT, (4, *LEFT[1:])],
        [(1, 5, 0.5, True, None), LEFT, RIGHT],
        [(1, 0, math.nan, True, None), LEFT, RIGHT],
        [(1, 0, 0.5, None, None), LEFT, RIGHT],
        [SPLIT, LEFT, (*RIGHT[:4], [1.0])],
        [SPLIT, LEFT, (*RIGHT[:4], [1.0, None])],
        [SPLIT, LEFT, (*RIGHT[:4], [1.0, math.inf])],
    ],
)
def test_malformed_tree_error_includes_tree_id(spark, nodes):
    trees_df = spark.createDataFrame(
        [(7, [SPLIT, LEFT, RIGHT]), (8, nodes)], TREE_SCHEMA
    )
    with pytest.raises(ValueError, match="tree_id 8 needs"):
        model_store.read_boosted_model(trees_df, classes=2, width=5, missing=-999.0)


def test_rejects_empty_forests_empty_leaves_and_oversized_models(spark):
    def read_forest(*rows, **limits):
        return model_store.read_forest_model(
            spark.createDataFrame(list(rows), TREE_SCHEMA), 2, 1, **limits
        )

    with pytest.raises(ValueError, match="no trees"):
        read_forest()
    with pytest.raises(ValueError, match="row counts"):
        read_forest((1, [SPLIT, LEFT, (*RIGHT[:4], [0.0, 0.0])]))
    with pytest.raises(ValueError, match="too many"):
        read_forest((1, [SPLIT, LEFT, RIGHT]), max_parts=2)


@pytest.mark.parametrize(
    ("intercepts", "weights"),
    [
        ([0.0], [[1.0], [1.0]]),
        ([0.0, math.nan], [[1.0], [1.0]]),
        ([0.0, 0.0], [[1.0], None]),
        ([0.0, 0.0], [[1.0], []]),
    ],
)
def test_malformed_linear_model_error_includes_model_name(spark, intercepts, weights):
    models_df = spark.createDataFrame(
        [("bent", intercepts, weights)], TABLE_SCHEMAS["linear_models"]
    )
    with pytest.raises(ValueError, match="model bent needs"):
        model_store.read_linear_models(models_df, classes=2, width=1)


@pytest.mark.parametrize(
    "learner",
    [
        OneVsRestLogistic(),
        BoostedTrees(rounds=2, max_depth=3, missing=0.5),
        RandomForest(),
    ],
)
def test_save_load_round_trip_preserves_scores(spark, tmp_path, learner):
    df = to_examples_df(spark, *make_toy_dataset())
    model = learner.fit(df)
    model.store(spark, str(tmp_path))
    assert_same_rows(
        model_store.load_model(spark, str(tmp_path)).transform(df), model.transform(df)
    )
