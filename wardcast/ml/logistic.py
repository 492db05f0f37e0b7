"""Logistic regression: a single binary model with MLlib, or many one-vs-rest models trained in shared passes.

A grid search over 18 parameter combinations, 5 folds and 6 classes needs 540 binary fits. Run sequentially,
they would scan the data several thousand times. Here each pass multiplies a block of rows by the weights
of all pending fits at once, so the whole search takes about twenty passes.
"""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame

from wardcast.ml.base import (
    Classifier,
    Learner,
    Scorer,
    DatasetShape,
    Trial,
    declare_param,
)
from wardcast.ml.blocks import Block, CachedBlocks, cached_blocks
from wardcast.ml.quasi_newton import minimise

MAX_ITER = 10
TOLERANCE = 1e-6

# Small enough that a chunk fits in the CPU cache and a product of one factor (at most 2) per row can't overflow.
_ROWS_PER_STEP = 512
_FITS_PER_STEP = 96


def fit_logistic_regression(
    train: DataFrame, **params: object
) -> LogisticRegressionModel:
    """Fit MLlib's binary logistic regression with this library's default iteration limit and tolerance."""
    return LogisticRegression(
        **{"family": "binomial", "maxIter": MAX_ITER, "tol": TOLERANCE, **params}
    ).fit(train)


class LinearModel(Classifier):
    """Linear classifier with an intercept and a weight vector per class. Its ``scores`` are log-odds.

    On a newly fitted model, ``objectives`` holds the final objective value for each class that could be fitted.
    """

    kind = "linear"
    output_column = "scores"

    def __init__(
        self,
        intercepts: ArrayLike,
        weights: ArrayLike,
        objectives: Mapping[int, float] | None = None,
    ):
        self.intercepts = np.array(intercepts, float)
        self.weights = np.array(weights, float)
        self.objectives = dict(objectives or {})
        super().__init__(*self.weights.shape)

    def scorer(self) -> Scorer:
        intercepts = self.intercepts
        weights = self.weights
        # Unlike a BLAS matrix product, einsum rounds the same way regardless of a row's position in the batch.
        return lambda features: np.einsum("rs,cs->rc", features, weights) + intercepts

    def to_table(self) -> pa.Table:
        return pa.table(
            {
                "intercepts": [self.intercepts.tolist()],
                "weights": [self.weights.tolist()],
            }
        )


class OneVsRestLogistic(Learner):
    """One-vs-rest logistic regression with an elastic-net penalty. Predicts the class with the highest score.

    The objective matches MLlib's: mean logistic loss plus a penalty on the weights of features scaled to
    unit variance. The intercept is not penalised, and constant features get a weight of 0.
    """

    penalty = declare_param(
        "penalty", "strength of the penalty", TypeConverters.toFloat
    )
    elastic_net = declare_param(
        "elastic_net",
        "share of the penalty that is L1; the rest is L2",
        TypeConverters.toFloat,
    )
    fit_intercept = declare_param(
        "fit_intercept", "whether each class has an intercept", TypeConverters.toBoolean
    )
    max_iter = declare_param(
        "max_iter", "most quasi-Newton steps per class", TypeConverters.toInt
    )
    tolerance = declare_param(
        "tolerance", "slope at which a fit has converged", TypeConverters.toFloat
    )

    defaults = {
        "penalty": 0.0,
        "elastic_net": 0.0,
        "fit_intercept": True,
        "max_iter": MAX_ITER,
        "tolerance": TOLERANCE,
    }
    makes_many_passes = False
    takes_packed = True

    def _fit_trials(
        self, examples: DataFrame, shape: DatasetShape, trials: Sequence[Trial]
    ) -> list[LinearModel]:
        with cached_blocks(examples, shape.width) as blocks:
            fold_stats = _FoldStatistics(
                blocks, shape, sorted({trial.held_out for trial in trials})
            )
            fits_by_trial = [
                [_BinaryFit(trial, label, fold_stats) for label in range(shape.classes)]
                for trial in trials
            ]
            while pending := [
                fit
                for class_fits in fits_by_trial
                for fit in class_fits
                if fit.objective is None
            ]:
                coefficients = np.array([fit.coefficients() for fit in pending])
                evaluate_block = partial(
                    _compute_gradients_and_losses,
                    coefficients=coefficients,
                    labels=np.array([fit.label for fit in pending]),
                    held_out=np.array([fit.held_out for fit in pending]),
                )
                for fit, sums in zip(
                    pending,
                    blocks.total(
                        evaluate_block, np.zeros((len(pending), shape.width + 2))
                    ),
                ):
                    fit.advance(gradient=sums[:-1], loss=sums[-1])
        return [_build_linear_model(class_fits) for class_fits in fits_by_trial]


class _FoldStatistics:
    """Training-set statistics per held-out fold: class counts and each feature's mean and inverse standard deviation."""

    # Treat a feature as constant if its standard deviation relative to its mean is within this rounding tolerance.
    _ROUNDING = 1e-11

    def __init__(self, blocks: CachedBlocks, shape: DatasetShape, held_out: list[int]):
        compute_sums = partial(
            _compute_class_counts_and_sums, held_out=held_out, classes=shape.classes
        )
        totals = blocks.total(
            compute_sums, np.zeros((len(held_out), shape.classes + shape.width))
        )
        counts = totals[:, : shape.classes]
        n_rows = counts.sum(axis=1, keepdims=True)
        means = totals[:, shape.classes :] / np.maximum(n_rows, 1)
        sum_squares = blocks.total(
            partial(_sum_squared_deviations, held_out=held_out, means=means),
            np.zeros_like(means),
        )
        stddevs = np.sqrt(sum_squares / np.maximum(n_rows - 1, 1))
        scales = np.divide(
            1,
            stddevs,
            out=np.zeros_like(stddevs),
            where=stddevs > self._ROUNDING * np.abs(means),
        )
        self.class_counts = dict(zip(held_out, counts))
        self.means = dict(zip(held_out, means))
        self.scales = dict(zip(held_out, scales))


class _BinaryFit:
    """Optimiser state for one class of one trial, in standardised feature space with the intercept last.

    The data itself is not standardised, because each fold needs different scaling. Instead, weights are
    converted to the original scale before each pass and the gradient is converted back afterwards.
    """

    def __init__(self, trial: Trial, label: int, fold_stats: _FoldStatistics):
        settings = trial.settings
        counts = fold_stats.class_counts[trial.held_out]
        self.label, self.held_out = label, trial.held_out
        self.objective: float | None = None
        self._n_rows = max(counts.sum(), 1)
        self._scale = np.append(
            fold_stats.scales[trial.held_out], settings["fit_intercept"]
        )
        self._centre = np.append(
            fold_stats.means[trial.held_out] * settings["fit_intercept"], 0
        )

        penalties = np.append(np.full(len(self._scale) - 1, settings["penalty"]), 0)
        self._l2 = penalties * (1 - settings["elastic_net"])
        n_positive = counts[label]
        n_negative = counts.sum() - counts[label]
        initial_point = np.zeros_like(self._scale)
        initial_point[-1] = np.log((n_positive + 0.5) / (n_negative + 0.5))
        # Without both positive and negative rows there is no optimum, so keep the initial smoothed log-odds.
        self.has_optimum = n_positive > 0 and n_negative > 0
        max_iter = settings["max_iter"] if self.has_optimum else 0
        self._descent = minimise(
            initial_point,
            penalties * settings["elastic_net"],
            max_iter,
            settings["tolerance"],
        )
        self._point = next(self._descent)

    def coefficients(self) -> np.ndarray:
        """Return the current weights on the original feature scale, followed by the intercept."""
        unscaled = self._point * self._scale
        unscaled[-1] -= unscaled @ self._centre
        return unscaled

    def advance(self, gradient: np.ndarray, loss: float) -> None:
        """Advance the optimiser, given the gradient and loss summed over the training rows at the current coefficients."""
        l2_gradient = self._l2 * self._point
        standardised_gradient = (gradient - gradient[-1] * self._centre) * self._scale
        loss_and_gradient = (
            loss / self._n_rows + l2_gradient @ self._point / 2,
            standardised_gradient / self._n_rows + l2_gradient,
        )
        try:
            self._point = self._descent.send(loss_and_gradient)
        except StopIteration as stop:
            self._point, self.objective = stop.value


def _build_linear_model(classes: Sequence[_BinaryFit]) -> LinearModel:
    coefficients = np.array([fit.coefficients() for fit in classes])
    objectives = {fit.label: fit.objective for fit in classes if fit.has_optimum}
    return LinearModel(coefficients[:, -1], coefficients[:, :-1], objectives)


def _compute_class_counts_and_sums(
    block: Block, held_out: list[int], classes: int
) -> np.ndarray:
    train_mask = block.folds != np.array(held_out)[:, None]
    return train_mask.astype(float) @ np.hstack(
        [block.labels[:, None] == np.arange(classes), block.features()]
    )


def _sum_squared_deviations(
    block: Block, held_out: list[int], means: np.ndarray
) -> np.ndarray:
    features = block.features()
    return np.array(
        [
            np.square(features[block.folds != fold] - mean).sum(0)
            for fold, mean in zip(held_out, means)
        ]
    )


def _compute_gradients_and_losses(
    block: Block, coefficients: np.ndarray, labels: np.ndarray, held_out: np.ndarray
) -> np.ndarray:
    """Return one row per fit: the gradient followed by the loss, summed over the block excluding its held-out fold."""
    sums = np.zeros((len(coefficients), coefficients.shape[1] + 1))
    for fold in np.unique(block.folds):
        fit_indices = np.flatnonzero(held_out != fold)
        row_indices = np.flatnonzero(block.folds == fold)
        for row_chunk in _split_into_chunks(row_indices, _ROWS_PER_STEP):
            features = block.with_intercept(row_chunk)
            class_signs = np.where(
                np.arange(labels.max() + 1)[:, None] == block.labels[row_chunk],
                -1.0,
                1.0,
            )
            for fit_chunk in _split_into_chunks(fit_indices, _FITS_PER_STEP):
                signs = class_signs[labels[fit_chunk]]
                neg_margins = coefficients[fit_chunk] @ features.T
                neg_margins *= signs
                losses, errors = _compute_losses_and_errors(neg_margins)
                errors *= signs
                sums[fit_chunk, :-1] += errors @ features
                sums[fit_chunk, -1] += losses
    return sums


def _compute_losses_and_errors(
    neg_margins: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each fit's total log loss and each row's wrong-label probability, using one exp per row and one log per fit."""
    errors = np.abs(neg_margins)
    np.exp(np.negative(errors, out=errors), out=errors)
    denominators = errors + 1
    losses = np.maximum(neg_margins, 0).sum(axis=1) + np.log(denominators.prod(axis=1))
    np.maximum(errors, neg_margins > 0, out=errors)
    errors /= denominators
    return losses, errors


def _split_into_chunks(indices: np.ndarray, size: int) -> list[np.ndarray]:
    return [indices[start : start + size] for start in range(0, len(indices), size)]
