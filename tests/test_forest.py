import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array

from tests.support import gain_over_majority_baseline
from tests.test_lost_executors import simulate_executor_loss
from tests.toy_examples import to_examples_df, make_toy_dataset
from wardcast import plans
from wardcast.ml import blocks, forest
from wardcast.ml.base import Trial
from wardcast.ml.forest import ForestModel, RandomForest


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr(forest, "MAX_MLLIB_ROWS", 0)
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 200)
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *_: pytest.fail("the rows were copied for one forest"),
    )


def test_large_table_trees_are_bootstrapped_with_counts_consistent_with_thresholds(
    spark, as_if_large
):
    values = np.arange(1200) // 3 % 8 - 999.0
    labels = np.digitize(values, [-997, -993])
    examples = to_examples_df(spark, values[:, None], labels)
    full_model, holdout_model, two_bin_model = RandomForest(classes=4).fit_trials(
        examples, [Trial({}), Trial({}, 1), Trial({"max_bins": 2})]
    )
    for model, n_rows in ((full_model, 1200), (holdout_model, 800)):
        sample_sizes = model.trees.scores[model.trees.node == 1].sum(axis=1)
        assert len(set(sample_sizes)) > 10 and sample_sizes.mean() == pytest.approx(
            n_rows, rel=0.03
        )
        assert model.scorer()(values[:, None]).tolist() == np.eye(4)[labels].tolist()
        assert len(model.trees.node) == 5 * 20
    assert len(set(two_bin_model.trees.threshold[two_bin_model.trees.slot == 0])) == 1


def test_large_table_forest_is_independent_of_other_trials_and_executor_loss(
    spark, as_if_large, monkeypatch
):
    examples = to_examples_df(spark, *make_toy_dataset())
    original_end_pass = blocks.CachedBlocks.end_pass
    completed_passes = []
    (standalone_model,) = RandomForest().fit_trials(
        examples, [Trial({"max_depth": 3}, 0)]
    )

    def end_pass_with_executor_loss(self):
        original_end_pass(self)
        completed_passes.append(self)
        if len(completed_passes) == 11:
            simulate_executor_loss(spark)

    monkeypatch.setattr(blocks.CachedBlocks, "end_pass", end_pass_with_executor_loss)
    trials = [
        Trial({"max_depth": 3}, 0),
        Trial({"max_depth": 6}, 0),
        Trial({"max_bins": 3, "max_depth": 1}, 1),
    ]
    truncated_model, deep_model, _ = RandomForest().fit_trials(examples, trials)
    assert (
        truncated_model.to_table()
        == standalone_model.to_table()
        != deep_model.to_table()
    )


def test_forest_trained_in_shared_passes_predicts_held_out_examples(
    spark, medium_dir, as_if_large
):
    test_pdf = (
        plans.random_forest_fit(spark, medium_dir).where("split = 'test'").toPandas()
    )
    assert gain_over_majority_baseline(test_pdf.label, test_pdf.prediction) >= 0.1


def test_converted_forest_matches_mllib_probabilities_and_feature_importances(spark):
    examples = to_examples_df(spark, *make_toy_dataset()).withColumn(
        "features", array_to_vector("features")
    )
    mllib_model = RandomForestClassifier(numTrees=7, maxDepth=9, seed=1).fit(examples)
    converted_model = ForestModel.from_mllib(spark, mllib_model)
    expected = (
        mllib_model.transform(examples)
        .orderBy("id")
        .select(vector_to_array("probability"))
        .collect()
    )
    actual = (
        converted_model.transform(examples)
        .orderBy("id")
        .select("probabilities")
        .collect()
    )
    assert np.array(actual) == pytest.approx(np.array(expected))
    assert converted_model.slot_importance()["importance"].to_numpy() == pytest.approx(
        mllib_model.featureImportances.toArray()
    )
    assert converted_model.slot_importance()["n_splits"][
        0
    ].as_py() == mllib_model.toDebugString.count("If (feature 0 ")


def test_truncated_forest_matches_shallower_fit(spark):
    examples = to_examples_df(spark, *make_toy_dataset())
    truncated_model, deep_model = RandomForest().fit_trials(
        examples, [Trial({"max_depth": 3}, 0), Trial({"max_depth": 6}, 0)]
    )
    (shallow_model,) = RandomForest().fit_trials(examples, [Trial({"max_depth": 3}, 0)])
    assert (
        truncated_model.to_table() == shallow_model.to_table() != deep_model.to_table()
    )


def test_class_without_training_rows_has_zero_probability(spark):
    examples = to_examples_df(spark, *make_toy_dataset(60))
    probabilities = np.stack(
        RandomForest(classes=5)
        .fit(examples)
        .transform(examples)
        .toPandas()
        .probabilities
    )
    assert probabilities.shape == (60, 5) and not probabilities[:, 3:].any()


def test_fits_single_class_and_single_fold(spark):
    examples = to_examples_df(spark, np.ones((1, 2)), np.zeros(1))
    for model in RandomForest().fit_trials(
        examples, [Trial({}), Trial({}, held_out=0)]
    ):
        assert model.transform(examples).first().probabilities == [1.0]
        assert model.slot_importance()["importance"].to_pylist() == [0, 0]


def test_forest_predicts_held_out_examples(spark, medium_dir):
    test_pdf = (
        plans.random_forest_fit(spark, medium_dir).where("split = 'test'").toPandas()
    )
    assert np.stack(test_pdf.probabilities).sum(axis=1) == pytest.approx(1)
    assert (
        test_pdf.prediction == np.stack(test_pdf.probabilities).argmax(axis=1)
    ).all()
    assert gain_over_majority_baseline(test_pdf.label, test_pdf.prediction) >= 0.1


def test_importance_ranks_most_predictive_feature_first(spark, medium_dir):
    importance_pdf = (
        plans.forest_slot_importance(spark, medium_dir).toPandas().set_index("slot")
    )
    assert sorted(importance_pdf.index) == list(range(100))
    assert importance_pdf.importance.idxmax() == 95
    assert importance_pdf.importance.sum() == pytest.approx(1)
    assert importance_pdf.n_splits.sum() <= 620
    assert ((importance_pdf.importance > 0) == (importance_pdf.n_splits > 0)).all()
