"""Newton's method for low-dimensional problems, detecting when no solution exists.

MLlib's solvers return their last iterate whether or not a maximum exists. An audit must not
report odds ratios for a model that has no maximum likelihood estimate.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Convergence is quadratic, so a step this small leaves an error of about its square.
TOLERANCE = 1e-5
SINGULAR_CONDITION = 1e12
MAX_HALVINGS = 40

# A large step with a predicted relative gain below this means the objective is near an asymptote.
GAIN_TOLERANCE = 1e-9


class ConvergenceError(ArithmeticError):
    """The solver hit its iteration limit without converging or showing that no solution exists."""


class ObjectiveEvaluation(NamedTuple):
    """The value, gradient and negative Hessian of a concave objective."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray


def maximise(
    evaluate: Callable[[np.ndarray], ObjectiveEvaluation],
    feature_bounds: np.ndarray,
    max_steps: int,
    ceiling: float = np.inf,
) -> np.ndarray | None:
    """Return the coefficients at the unique finite maximum, or ``None`` if there is none.

    ``feature_bounds`` bounds each feature's magnitude, so convergence is measured by the largest
    change a step can make to any linear predictor. When the maximum lies at infinity, each step
    changes some predictor by about 1 while the objective plateaus, or the objective exceeds
    ``ceiling``, an upper bound on any finite maximum. When the maximum is not unique, the Hessian is
    singular. Raises :class:`ConvergenceError` if the iteration limit is reached without converging
    or detecting any of these conditions.
    """
    coefficients = np.zeros(len(feature_bounds))
    current = evaluate(coefficients)
    for _ in range(max_steps):
        step = _newton_step(current)
        if step is None or current.value > ceiling:
            return None
        if np.abs(step) @ feature_bounds < TOLERANCE:
            return coefficients + step
        has_plateaued = current.gradient @ step < GAIN_TOLERANCE * max(
            abs(current.value), 1
        )
        for _ in range(MAX_HALVINGS):
            candidate = evaluate(coefficients + step)
            if candidate.value >= current.value - 1e-10 * abs(current.value):
                break
            step /= 2
        else:
            raise ConvergenceError("no step along Newton's direction improves the fit")
        coefficients = coefficients + step
        current = candidate
    if has_plateaued:
        return None
    raise ConvergenceError(f"the fit was still improving after {max_steps} steps")


def _newton_step(evaluation: ObjectiveEvaluation) -> np.ndarray | None:
    scale = np.sqrt(np.diag(evaluation.curvature))
    if not (np.isfinite(evaluation.curvature).all() and scale.all()):
        return None
    scaled_curvature = evaluation.curvature / scale / scale[:, None]
    if np.linalg.cond(scaled_curvature) > SINGULAR_CONDITION:
        return None
    return np.linalg.solve(scaled_curvature, evaluation.gradient / scale) / scale
