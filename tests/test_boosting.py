import math
import pickle
import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from tests.support import load_example_arrays, gain_over_majority_baseline
from tests.toy_examples import to_examples_df, make_toy_dataset
from wardcast import plans
from wardcast.ml import blocks, boosting, trees
from wardcast.ml.base import Trial
from wardcast.ml.boosting import BoostedTrees
from wardcast.ml.first_trees import FirstTrees
from wardcast.plans.examples import read_examples, train_rows

MISSING = -999.0


def brute_force_tree(features, gradient, hessian, rows, depth, node=1):
    """Grow a tree by exhaustive split search on unbinned rows. Yield (node, rows, split), with split None for leaves."""

    def score(indices):
        return gradient[indices].sum() ** 2 / (hessian[indices].sum() + 1)

    candidates = []
    for slot in range(features.shape[1] if depth else 0):
        values = features[rows, slot]
        for threshold, missing_left in product(
            np.unique(values[values != MISSING]), (True, False)
        ):
            goes_left = np.where(values == MISSING, missing_left, values < threshold)
            left, right = rows[goes_left], rows[~goes_left]
            if min(hessian[left].sum(), hessian[right].sum()) >= 1:
                candidates.append(
                    (
                        (
                            slot,
                            threshold,
                            missing_left,
                            score(left) + score(right) - score(rows),
                        ),
                        left,
                        right,
                    )
                )
    best_gain = max((split[3] for split, _, _ in candidates), default=0)
    if best_gain <= 1e-6:
        yield node, rows, None
        return
    split, left, right = next(
        candidate
        for candidate in candidates
        if candidate[0][3] >= best_gain * (1 - 1e-9)
    )
    yield node, rows, split
    yield from brute_force_tree(features, gradient, hessian, left, depth - 1, 2 * node)
    yield from brute_force_tree(
        features, gradient, hessian, right, depth - 1, 2 * node + 1
    )


def brute_force_margins(features, labels, rounds, learning_rate, depth):
    margins = np.zeros((len(labels), 3))
    for _ in range(rounds):
        probabilities = np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True)
        for label, probability in enumerate(probabilities.T):
            gradient = probability - (labels == label)
            hessian = probability * (1 - probability)
            for _, rows, split in brute_force_tree(
                features, gradient, hessian, np.arange(len(labels)), depth
            ):
                if split is None:
                    margins[rows, label] -= (
                        learning_rate * gradient[rows].sum() / (hessian[rows].sum() + 1)
                    )
    return margins


def assert_first_trees(nodes_df, data_dir):
    features, labels, _ = load_example_arrays(data_dir, "train")
    expected = []
    for label in range(6):
        gradient = 1 / 6 - (labels == label)
        hessian = np.full(len(labels), 5 / 36)
        for node, rows, split in brute_force_tree(
            features, gradient, hessian, np.arange(len(labels)), 4
        ):
            value = -0.1 * gradient[rows].sum() / (hessian[rows].sum() + 1)
            expected.append(
                (
                    label,
                    node,
                    len(rows),
                    (labels[rows] == label).sum(),
                    value,
                    *(split or [None] * 4),
                )
            )
    assert sorted(map(tuple, nodes_df.collect())) == [
        pytest.approx(row, abs=1e-9) for row in sorted(expected)
    ]


@pytest.fixture
def gappy_problem():
    features, labels = make_toy_dataset()
    features[::7, 0] = MISSING
    features[(labels == 2) & (features[:, 3] == 1), 2] = MISSING
    return features, labels


def test_margins_match_brute_force_boosting(spark, gappy_problem):
    model = BoostedTrees(rounds=3, learning_rate=0.3, max_depth=5).fit(
        to_examples_df(spark, *gappy_problem)
    )
    expected = brute_force_margins(*gappy_problem, rounds=3, learning_rate=0.3, depth=5)
    assert model.scorer()(gappy_problem[0]) == pytest.approx(expected, abs=1e-3)


def test_trees_are_independent_of_other_trials_and_partitioning(
    spark, gappy_problem, monkeypatch
):
    examples = to_examples_df(spark, *gappy_problem)
    standalone_model = BoostedTrees(rounds=2, max_depth=3).fit(
        examples.where("fold != 2")
    )

    monkeypatch.setattr(blocks, "MAX_PARTITION_ROWS", 30)
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 11)
    other_trials = [Trial({"rounds": 3, "learning_rate": 0.5}), Trial({"max_bins": 2})]
    batched_model = BoostedTrees(rounds=2, max_depth=1).fit_trials(
        examples, [*other_trials, Trial({"max_depth": 3}, 2)]
    )[2]
    assert batched_model.to_table() == standalone_model.to_table()


def test_checkpoint_truncates_lineage_for_later_passes(spark, gappy_problem):
    examples = to_examples_df(spark, *gappy_problem).selectExpr(
        "features", "int(label) AS label", "fold"
    )
    with blocks.cached_blocks(examples, 5) as cached:
        boosting._bin_blocks(cached, {-1}, 5, 32, MISSING)
        assert (
            cached.total(lambda block: np.array(block[-1].n_rows), np.zeros(1, int))
            == 600
        )
        assert b"Checkpoint" in cached.partial_sums(len).toDebugString()


def test_partial_counts_with_large_combined_size_are_reduced_on_executors(
    spark, gappy_problem
):
    def add_on_executor(left, right):
        return left + right if TaskContext.get() else None

    with blocks.cached_blocks(
        to_examples_df(spark, *gappy_problem).repartition(6), 5
    ) as cached:
        counts = cached.total(
            lambda block: np.full(50_000, len(block.labels)),
            np.zeros(50_000, int),
            add_on_executor,
        )
    assert set(counts) == {600}


def test_bin_edges_are_exact_quantiles_with_many_duplicates(spark):
    features = np.random.default_rng(0).normal([0, 1e9, 0], [5, 1e-3, 1], (15_000, 3))
    features[:6_000] = features[0]
    features[::7, 2] = MISSING
    folds = np.arange(len(features)) % 3
    with blocks.cached_blocks(to_examples_df(spark, features, folds), 3) as cached:
        bins_by_fold = boosting._bin_blocks(cached, {1, -1}, 3, 32, MISSING)
    for held_out_fold, slot in product((1, -1), range(3)):
        values = np.sort(
            features[(folds != held_out_fold) & (features[:, slot] != MISSING), slot]
        )
        expected = {*values[np.arange(1, 32) * len(values) // 32], values[-1]}
        assert bins_by_fold[held_out_fold].edges[slot].tolist() == sorted(expected)


def test_block_counts_binary_and_numeric_values_by_group():
    features = np.array(
        [[1, 2.5, 0], [0, -0.0, 0], [1, 2.5, 0], [1, 0.0, 0], [0, -3, 0]]
    )
    block = blocks.Block(features, np.zeros(5), np.zeros(5))
    value_counts = block.value_counts([np.array([0, 1, 2]), np.array([3, 4])])
    assert [(values.tolist(), counts.tolist()) for values, counts in value_counts] == [
        ([0, 1], [[1, 2], [1, 1]]),
        ([-3, 0, 2.5], [[0, 1, 2], [1, 1, 0]]),
        ([0, 1], [[3, 0], [2, 0]]),
    ]


def test_held_out_fold_features_do_not_leak_into_model(spark):
    features, labels = make_toy_dataset()
    features += np.random.default_rng(0).normal(0, 0.3, features.shape)
    estimator = BoostedTrees(rounds=2, max_depth=3)
    examples = to_examples_df(spark, features, labels)
    standalone_model = estimator.fit(examples.where("fold != 1"))

    features[1::3] = np.where(features[1::3] > 1, MISSING, 50 * features[1::3])
    model_without_fold, model_with_fold = estimator.fit_trials(
        to_examples_df(spark, features, labels), [Trial({}, 1), Trial({}, 0)]
    )
    assert (
        model_without_fold.to_table()
        == standalone_model.to_table()
        != model_with_fold.to_table()
    )


def test_binning_folds_separately_produces_same_trees(
    spark, gappy_problem, monkeypatch
):
    examples = to_examples_df(spark, *gappy_problem)
    estimator = BoostedTrees(rounds=2, max_depth=3)
    trials = [Trial({}), Trial({"max_depth": 2}, 1), Trial({}, 2)]
    expected = [model.to_table() for model in estimator.fit_trials(examples, trials)]
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 70)
    monkeypatch.setattr(boosting, "MAX_BINNED_ROWS", 140)
    assert [
        model.to_table() for model in estimator.fit_trials(examples, trials)
    ] == expected


def test_binning_with_many_splits_keeps_all_rows_and_bounds_block_size(spark):
    def count_rows_by_fold(block):
        return np.array(
            [block[fold].n_rows if fold in block else 0 for fold in (-1, 1)]
        )

    features = np.random.default_rng(0).random((75_000, 20))
    features[::7] = MISSING
    examples = to_examples_df(spark, features, np.zeros(75_000)).selectExpr(
        "features", "int(label) AS label", "fold"
    )
    with blocks.cached_blocks(examples.repartition(1), 20) as cached:
        boosting._bin_blocks(cached, {-1, 1}, 20, 200, MISSING)
        assert cached.total(count_rows_by_fold, np.zeros(2, int)).tolist() == [
            75_000,
            50_000,
        ]
        assert cached.total(lambda block: len(pickle.dumps(block)), 0, max) < 64 << 20


def test_distinguishes_missing_sentinel_from_zero_and_lower_values(spark):
    values = np.repeat([-2000.0, MISSING, 0.0], 40)[:, None]
    examples = to_examples_df(spark, values, np.repeat([0, 1, 0], 40))
    model = BoostedTrees(rounds=1, max_depth=1).fit(examples)
    assert model.transform(examples).where("prediction != label").count() == 0


def test_works_with_mllib_cross_validator(spark):
    estimator = BoostedTrees(rounds=1, learning_rate=0.5)
    cv_model = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(estimator.max_depth, [1, 4])
        .build(),
        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
        numFolds=2,
        parallelism=2,
        seed=1,
    ).fit(to_examples_df(spark, *make_toy_dataset()))
    assert cv_model.avgMetrics[1] > cv_model.avgMetrics[0] > 0.5


@pytest.mark.parametrize(
    "settings",
    [{"max_depth": 0}, {"max_depth": 30}, {"rounds": 0}, {"leaf_penalty": 0.0}],
)
def test_rejects_invalid_hyperparameters(spark, settings):
    with pytest.raises(ValueError, match="must"):
        BoostedTrees(**settings).fit(to_examples_df(spark, *make_toy_dataset(10)))


@pytest.mark.slow
def test_full_fit_predicts_held_out_examples(spark, medium_dir):
    test_pdf = (
        plans.boosted_trees_fit(spark, medium_dir).where("split = 'test'").toPandas()
    )
    probabilities = np.stack(test_pdf.probabilities)
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert (test_pdf.prediction == probabilities.argmax(axis=1)).all()
    assert gain_over_majority_baseline(test_pdf.label, test_pdf.prediction) >= 0.15
    assert (
        -np.log(
            probabilities[np.arange(len(test_pdf)), test_pdf.label.astype(int)]
        ).mean()
        < 1.55
    )


@pytest.mark.slow
def test_loss_starts_at_uniform_baseline_and_train_loss_never_increases(
    spark, medium_dir
):
    curve = plans.boosting_loss_curve(spark, medium_dir).orderBy("round_no").toPandas()
    assert list(curve.round_no) == list(range(101))
    assert set(curve.n_test) == {len(load_example_arrays(medium_dir, "test")[2])}
    assert [curve.train_loss[0], curve.test_loss[0]] == pytest.approx([math.log(6)] * 2)
    assert curve.train_loss.is_monotonic_decreasing
    assert curve.test_loss[100] < 1.4


def test_loss_by_round_matches_models_with_fewer_rounds(spark, gappy_problem):
    features, labels = gappy_problem
    examples = to_examples_df(spark, features, labels).selectExpr("*", "'all' AS part")
    model = BoostedTrees(rounds=2, learning_rate=0.3, max_depth=2).fit(examples)
    for row in model.loss_by_round(examples, "part").collect():
        exp_margins = np.exp(
            brute_force_margins(features, labels, row.round_no, 0.3, 2)
        )
        assert row.loss == pytest.approx(
            np.log(
                exp_margins.sum(axis=1) / exp_margins[np.arange(600), labels]
            ).mean(),
            abs=1e-4,
        )


def test_loss_computation_peak_memory_is_below_batch_size():
    rng = np.random.default_rng(0)
    node = np.tile(np.arange(1, 32), 600)
    tree = np.cumsum(node == 1) - 1
    slot = np.where(node < 16, rng.integers(0, 100, len(node)), trees.LEAF)
    traverser = trees.TreeTraverser(
        trees.TreeEnsemble(
            tree, node, slot, np.ones(len(node)), node > 0, np.eye(6)[tree % 6]
        ),
        MISSING,
    )
    vectors = blocks.matrix_to_list_array(rng.random((10_000, 100)).round())
    batch = pa.record_batch(
        {"group": ["all"] * 10_000, "label": np.arange(10_000) % 6, "x": vectors}
    )
    tracemalloc.start()
    try:
        curves = list(boosting._losses_by_round([batch] * 3, traverser, 100))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < batch.nbytes
    assert sum(curve["loss"].to_numpy() for curve in curves) == pytest.approx(
        [30_000 * math.log(6)] * 101
    )


def test_loss_is_null_for_empty_input(spark, empty_dir):
    curve = plans.boosting_loss_curve(spark, empty_dir, rounds=2)
    assert sorted(map(tuple, curve.collect())) == [
        (round_no, 0, 0, None, None) for round_no in range(3)
    ]


@pytest.mark.parametrize("tables", ["small_dir", "empty_dir"])
def test_first_trees_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_first_trees(plans.boosting_first_trees(spark, data_dir), data_dir)


def test_first_trees_break_ties_consistently_across_value_ranges(spark, awkward_dir):
    tree_builder = FirstTrees(classes=6, width=100, missing=MISSING, rows_per_range=20)
    assert_first_trees(
        tree_builder.grow(train_rows(read_examples(spark, awkward_dir))), awkward_dir
    )
