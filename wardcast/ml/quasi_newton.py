"""Quasi-Newton optimiser driven by losses and gradients aggregated in Spark.

Implements OWL-QN (orthant-wise limited-memory quasi-Newton; Andrew and Gao, 2007), which reduces to L-BFGS
without an L1 penalty. It is written as a generator so that hundreds of fits can share each pass over the data.
"""

from collections import deque
from collections.abc import Generator, Sequence

import numpy as np

_HISTORY_SIZE = 10
_MAX_LINE_SEARCH_STEPS = 20
_SUFFICIENT_DECREASE = 1e-4

OptimiserGenerator = Generator[
    np.ndarray, tuple[float, np.ndarray], tuple[np.ndarray, float]
]


def minimise(
    point: np.ndarray, l1: np.ndarray, max_iter: int, tolerance: float
) -> OptimiserGenerator:
    """Minimise ``f(x) + l1 @ abs(x)``, starting from ``point``.

    Yields each point at which to evaluate ``f``; the caller sends back the value and gradient.
    Returns the best point and its objective after ``max_iter`` iterations, when no pseudo-gradient
    component exceeds ``tolerance`` in magnitude, or when the line search fails.
    """
    loss, gradient = yield point
    objective = loss + l1 @ np.abs(point)
    history = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_iter):
        is_nondifferentiable = (point == 0) & (l1 > 0)
        pseudo_gradient = np.where(
            is_nondifferentiable,
            gradient - np.clip(gradient, -l1, l1),
            gradient + l1 * np.sign(point),
        )
        if np.abs(pseudo_gradient).max() <= tolerance:
            break
        direction = -_apply_inverse_hessian(pseudo_gradient, history)
        direction[is_nondifferentiable & (direction * pseudo_gradient >= 0)] = 0

        for n_backtracks in range(_MAX_LINE_SEARCH_STEPS):
            candidate = point + direction / 2**n_backtracks
            candidate[(l1 > 0) & (candidate * point < 0)] = 0
            loss, next_gradient = yield candidate
            next_objective = loss + l1 @ np.abs(candidate)
            if next_objective < objective + _SUFFICIENT_DECREASE * min(
                0, pseudo_gradient @ (candidate - point)
            ):
                break
        else:
            break

        step = candidate - point
        gradient_delta = np.where(step != 0, next_gradient - gradient, 0)
        if step @ gradient_delta > 0:
            history.append((step, gradient_delta, step @ gradient_delta))
        point = candidate
        gradient = next_gradient
        objective = next_objective
    return point, float(objective)


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple]
) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    result, alphas = gradient.copy(), []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(step @ result / curvature)
        result -= alphas[-1] * gradient_delta
    _, gradient_delta, curvature = history[-1]
    result *= curvature / (gradient_delta @ gradient_delta)
    for step, gradient_delta, curvature in history:
        result += (alphas.pop() - gradient_delta @ result / curvature) * step
    return result
