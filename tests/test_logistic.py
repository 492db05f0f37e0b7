import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression, OneVsRest
from pyspark.ml.functions import array_to_vector

from tests.support import (
    load_example_arrays,
    gain_over_majority_baseline,
    physical_plan,
)
from tests.toy_examples import to_examples_df, make_toy_dataset
from wardcast import plans
from wardcast.ml import base, logistic
from wardcast.ml.base import Trial
from wardcast.ml.blocks import Block
from wardcast.ml.logistic import OneVsRestLogistic


def assert_affine(features: np.ndarray, scores: np.ndarray) -> None:
    design = np.column_stack(
        [features / np.maximum(features.std(axis=0), 1), np.ones(len(features))]
    )
    assert design @ np.linalg.lstsq(design, scores)[0] == pytest.approx(
        scores, abs=1e-6
    )


@pytest.mark.parametrize(
    ("penalty", "elastic_net", "fit_intercept"), [(0.1, 0.0, True), (0.01, 0.8, False)]
)
def test_converged_weights_match_mllib(spark, penalty, elastic_net, fit_intercept):
    examples_df = to_examples_df(spark, *make_toy_dataset()).withColumn(
        "features", array_to_vector("features")
    )
    actual = OneVsRestLogistic(
        penalty=penalty,
        elastic_net=elastic_net,
        fit_intercept=fit_intercept,
        max_iter=200,
        tolerance=1e-8,
    ).fit(examples_df)
    lr = LogisticRegression(
        regParam=penalty,
        elasticNetParam=elastic_net,
        fitIntercept=fit_intercept,
        tol=1e-12,
    )
    expected = (
        OneVsRest(classifier=lr, parallelism=3).fit(examples_df.coalesce(1)).models
    )
    assert actual.weights == pytest.approx(
        np.array([model.coefficients.toArray() for model in expected]), abs=1e-4
    )
    assert actual.intercepts == pytest.approx(
        [model.intercept for model in expected], abs=1e-4
    )


def test_batched_trial_matches_standalone_fit_on_training_folds(spark):
    examples_df = to_examples_df(spark, *make_toy_dataset())
    trials = [
        Trial({"penalty": 0.3}),
        Trial({"penalty": 0.01, "elastic_net": 0.5}, held_out=1),
    ]
    batched = OneVsRestLogistic().fit_trials(examples_df, trials)[1]
    standalone = OneVsRestLogistic(penalty=0.01, elastic_net=0.5).fit(
        examples_df.where("fold != 1")
    )
    assert batched.weights == pytest.approx(standalone.weights, abs=1e-8)
    assert batched.intercepts == pytest.approx(standalone.intercepts, abs=1e-8)


def test_constant_features_and_missing_classes_get_zero_weights(spark):
    features, labels = make_toy_dataset()
    features[:, 2] = 0.1
    model = OneVsRestLogistic(classes=4).fit(to_examples_df(spark, features, labels))
    assert not model.weights[:, 2].any() and not model.weights[3].any()
    assert np.isfinite(model.intercepts).all()
    assert sorted(model.objectives) == [0, 1, 2]


def test_fit_rejects_invalid_examples(spark):
    rows = [
        ([1.0, 2.0], 0.0),
        ([1.0], 1.0),
        ([float("nan"), 0.0], 1.0),
        ([0.0, 0.0], 0.5),
        (None, 0.0),
    ]
    with pytest.raises(ValueError, match="4 examples"):
        OneVsRestLogistic().fit(
            spark.createDataFrame(rows, "features array<double>, label double")
        )


def test_binary_fit_ranks_longest_stays_first(spark, medium_dir):
    features, labels, ids = load_example_arrays(medium_dir, "test")
    test_pdf = (
        plans.logistic_binary_fit(spark, medium_dir)
        .toPandas()
        .set_index("example_id")
        .loc[ids]
    )
    probability = test_pdf.probability.to_numpy()
    assert (probability[labels == 5, None] > probability[labels != 5]).mean() >= 0.85
    assert (test_pdf.prediction == (probability > 0.5)).all()
    assert_affine(features, np.log(probability / (1 - probability)))


def test_one_vs_rest_beats_majority_baseline(spark, medium_dir):
    features, _, ids = load_example_arrays(medium_dir, "test")
    test_pdf = (
        plans.one_vs_rest_fit(spark, medium_dir)
        .toPandas()
        .set_index("example_id")
        .loc[ids]
    )
    assert gain_over_majority_baseline(test_pdf.label, test_pdf.prediction) >= 0.15
    assert (test_pdf.prediction == np.stack(test_pdf.scores).argmax(axis=1)).all()
    assert_affine(features, np.stack(test_pdf.scores))


@pytest.mark.parametrize(
    "job", [plans.logistic_binary_fit, plans.one_vs_rest_fit, plans.random_forest_fit]
)
def test_scores_all_valid_examples_and_no_others(spark, awkward_dir, job):
    valid_ids = [
        *load_example_arrays(awkward_dir, "train")[2],
        *load_example_arrays(awkward_dir, "test")[2],
    ]
    scored_pdf = job(spark, awkward_dir).toPandas()
    assert sorted(scored_pdf.example_id) == sorted(valid_ids)
    assert scored_pdf.prediction.notna().all()


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_converged_weights_satisfy_optimality_conditions(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    features, labels, _ = load_example_arrays(data_dir, "train")
    weights_pdf = (
        plans.logistic_converged_weights(spark, data_dir).toPandas().sort_values("slot")
    )
    assert set(weights_pdf.label) == set(labels)
    for label, class_pdf in weights_pdf.groupby("label"):
        assert list(class_pdf.slot) == list(range(-1, 100))
        intercept = class_pdf.weight.iloc[0]
        weights = class_pdf.weight.to_numpy()[1:]
        std = features.std(axis=0, ddof=1)
        scores = features @ weights + intercept
        y_true = labels == label
        scaled, active = weights * std, std > 0
        objective = np.mean(np.logaddexp(0, scores) - y_true * scores) + 0.01 * sum(
            abs(scaled) / 2 + scaled**2 / 4
        )
        assert class_pdf.objective.to_numpy() == pytest.approx(objective, abs=1e-10)
        assert not weights[~active].any()

        residual = 1 / (1 + np.exp(-scores)) - y_true
        standardised = (features - features.mean(axis=0))[:, active] / std[active]
        grad = residual @ standardised / len(labels) + 0.005 * scaled[active]
        violation = np.where(
            scaled[active] == 0,
            abs(grad) - 0.005,
            abs(grad + 0.005 * np.sign(scaled[active])),
        )
        assert max(violation.max(), abs(residual.mean())) < 1e-6


@pytest.mark.parametrize("is_spread", [True, False])
def test_large_input_is_shuffled_only_if_unevenly_partitioned(
    spark, monkeypatch, is_spread
):
    df = spark.range(0, 640, numPartitions=16 if is_spread else 1)
    examples_df = df.selectExpr(
        "array(double(id % 7), double(id % 5)) AS features",
        "int(id % 7 > id % 4) AS label",
    )
    learner = OneVsRestLogistic(max_iter=3)
    original_cached_blocks = logistic.cached_blocks
    captured_plans = []
    expected = learner.fit(examples_df)

    def spy_cached_blocks(partitioned_df, width):
        captured_plans.append(physical_plan(partitioned_df))
        return original_cached_blocks(partitioned_df, width)

    monkeypatch.setattr(base, "FEW_EXAMPLES", 100)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    monkeypatch.setattr(logistic, "cached_blocks", spy_cached_blocks)
    assert learner.fit(examples_df).weights == pytest.approx(expected.weights, abs=1e-9)
    assert ("Exchange" not in captured_plans[0]) == is_spread


def test_gradients_and_losses_match_reference_without_unpacking_full_block(monkeypatch):
    features, labels = make_toy_dataset(3000)
    folds, fits = np.arange(3000) % 2, np.arange(200)
    coefficients = (
        np.random.default_rng(0).normal(size=(200, features.shape[1] + 1))
        * fits[:, None] ** 2
        / 100
    )
    monkeypatch.delattr(Block, "features")
    sums = logistic._compute_gradients_and_losses(
        Block(features, labels, folds), coefficients, fits % 3, fits % 4 - 1
    )

    design = np.column_stack([features, np.ones(3000)])
    train_mask = folds != (fits % 4 - 1)[:, None]
    sign = np.where(labels == (fits % 3)[:, None], -1, 1)
    losses = np.logaddexp(0, sign * (coefficients @ design.T))
    assert sums[:, -1] == pytest.approx((train_mask * losses).sum(axis=1), rel=1e-12)
    assert sums[:, :-1] == pytest.approx(
        (train_mask * sign * -np.expm1(-losses)) @ design, abs=1e-8
    )
