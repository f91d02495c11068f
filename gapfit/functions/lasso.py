"""Fit lasso (L1-regularized) regression from a scatter matrix."""

import numpy as np

from gapfit.functions.moments import Scatter

# Convergence threshold: the duality gap guarantees the objective is within this relative
# tolerance of the optimum.
_DUALITY_GAP_TOLERANCE = 1e-7
_MAX_SWEEPS = 200_000


def deviations(scatter: Scatter) -> np.ndarray:
    """Return the sample standard deviation of each feature."""
    return np.sqrt(np.diag(scatter.matrix)[:-1] / max(scatter.rows - 1, 1))


def solve_lasso(
    scatter: Scatter, penalty: float, initial_weights: np.ndarray
) -> np.ndarray:
    """Minimize half the MSE plus `penalty` times the L1 norm of the standardized weights.

    Uses coordinate descent, warm-started from `initial_weights`. Constant features get zero weight.
    """
    if penalty <= 0:
        raise ValueError(f"the penalty must be positive, not {penalty}")
    scale = np.append(deviations(scatter), 1.0)
    inv_scale = np.divide(1, scale, out=np.zeros_like(scale), where=scale > 0)
    products = scatter.matrix * np.outer(inv_scale, inv_scale) / scatter.rows
    gram = products[:-1, :-1]
    label_cov = products[:-1, -1]
    label_var = products[-1, -1]
    weights = initial_weights * scale[:-1]
    for _ in range(_MAX_SWEEPS):
        neg_gradient = label_cov - gram @ weights
        mse = label_var - weights @ (label_cov + neg_gradient)
        objective = mse / 2 + penalty * np.abs(weights).sum()
        dual_scale = penalty / np.abs(neg_gradient).max(initial=penalty)
        dual_objective = (
            dual_scale * (label_var - weights @ label_cov) - dual_scale**2 * mse / 2
        )
        if objective - dual_objective <= _DUALITY_GAP_TOLERANCE * objective:
            return weights * inv_scale[:-1]
        for j in np.flatnonzero(inv_scale[:-1]):
            rho = label_cov[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = np.sign(rho) * max(abs(rho) - penalty, 0.0) / gram[j, j] + 0.0
    raise ArithmeticError(f"the fit with penalty {penalty} did not converge")
