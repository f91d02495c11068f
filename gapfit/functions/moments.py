"""Mergeable summary statistics for numeric matrices in which NaN marks a missing value.

Each task aggregates its own rows and the partial aggregates are merged, so their size depends only
on the number of columns. Sums are mean-centered for numerical stability: raw sums of squares would
lose the variance of a column such as a latitude in millionths of a degree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from gapfit.functions.batches import register_pickle_by_value

register_pickle_by_value(__name__)

# Variance below this fraction of the largest variance is treated as floating-point noise.
NOISE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for least squares after imputing missing values with any constants.

    The fill values can be chosen after the scan, so a single pass gives both the column means and
    the fit on the mean-imputed rows. Entry ``[i, j]`` of each matrix covers the rows where columns
    ``i`` and ``j`` are both non-missing.
    """

    rows: int
    totals: np.ndarray
    low: np.ndarray
    high: np.ndarray
    pair_rows: np.ndarray
    deviations: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, block: np.ndarray) -> Moments:
        """Compute the moments of a matrix of shape (rows, columns)."""
        observed = ~np.isnan(block)
        low = np.fmin.reduce(block, axis=0, initial=np.inf)
        high = np.fmax.reduce(block, axis=0, initial=-np.inf)
        mask = observed.astype(float)
        centered = np.where(observed, block, 0.0)
        totals = centered.sum(axis=0)
        pair_rows = mask.T @ mask
        centered -= _clipped_means(totals, np.diag(pair_rows), low, high)
        centered *= mask
        return cls(
            len(block),
            totals,
            low,
            high,
            pair_rows,
            centered.T @ mask,
            centered.T @ centered,
        )

    @classmethod
    def empty(cls, n_cols: int) -> Moments:
        """Return the moments of a matrix with no rows."""
        return cls.of(np.empty((0, n_cols)))

    @classmethod
    def from_bytes(cls, data: bytes, n_cols: int) -> Moments:
        """Deserialize the output of `to_bytes`."""
        table = np.frombuffer(data, "<f8").reshape(-1, n_cols)
        return cls(int(table[0, 0]), *table[1:4], *np.split(table[4:], 3))

    def to_bytes(self) -> bytes:
        """Serialize the moments for storage in a binary column."""
        vectors = [
            np.full_like(self.totals, self.rows),
            self.totals,
            self.low,
            self.high,
        ]
        table = np.vstack([*vectors, self.pair_rows, self.deviations, self.products])
        return table.astype("<f8").tobytes()

    @property
    def known(self) -> np.ndarray:
        """The number of non-missing values in each column."""
        return np.diag(self.pair_rows)

    @property
    def means(self) -> np.ndarray:
        """The mean of each column's non-missing values, or 0 if all are missing."""
        return _clipped_means(self.totals, self.known, self.low, self.high)

    def __add__(self, other: Moments) -> Moments:
        totals = self.totals + other.totals
        pair_rows = self.pair_rows + other.pair_rows
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        means = _clipped_means(totals, np.diag(pair_rows), low, high)
        deviations, products = np.add(self._about(means), other._about(means))
        return Moments(
            self.rows + other.rows, totals, low, high, pair_rows, deviations, products
        )

    def _about(self, center: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shift = self.means - center
        cross_terms = self.deviations * shift
        return (
            self.deviations + shift[:, None] * self.pair_rows,
            self.products
            + cross_terms
            + cross_terms.T
            + np.outer(shift, shift) * self.pair_rows,
        )

    def filled(self, fill_values: Sequence[float | None]) -> Scatter:
        """Return the scatter after imputation. A fill value of None imputes the column mean."""
        n_observed, means = self.known, self.means
        fills = np.array(fill_values, dtype=float)
        n_missing = self.rows - n_observed
        delta = np.where(np.isnan(fills) | (n_missing == 0), 0.0, fills - means)
        n_both_missing = self.rows - n_observed[:, None] - n_observed + self.pair_rows
        cross_terms = (np.diag(self.deviations)[:, None] - self.deviations) * delta
        mean_shift = (np.diag(self.deviations) + n_missing * delta) / max(self.rows, 1)
        matrix = (
            self.products
            + cross_terms
            + cross_terms.T
            + np.outer(delta, delta) * n_both_missing
        )
        matrix -= np.outer(mean_shift, mean_shift) * self.rows
        has_variance = (n_observed > 0) & ((self.low < self.high) | (delta != 0))
        return Scatter(
            self.rows, means + mean_shift, matrix * np.outer(has_variance, has_variance)
        )


@dataclass(frozen=True)
class Scatter:
    """Means and centered cross products of complete rows, with the label in the last column."""

    rows: int
    means: np.ndarray
    matrix: np.ndarray

    def solve(
        self, feature_indices: Sequence[int] | None = None
    ) -> tuple[float, np.ndarray]:
        """Return the least-squares intercept and weights for `feature_indices` (default: all).

        Constant features get zero weight. If the solution is not unique, the pseudo-inverse of the
        correlation matrix selects the one with minimum-norm standardized weights.
        """
        weights = np.zeros(len(self.means) - 1)
        candidates = range(len(weights)) if feature_indices is None else feature_indices
        active = [
            feature for feature in candidates if self.matrix[feature, feature] > 0
        ]
        if active:
            scale = np.sqrt(np.diag(self.matrix)[active])
            correlation = self.matrix[np.ix_(active, active)] / np.outer(scale, scale)
            rhs = self.matrix[active, -1] / scale
            weights[active] = (
                np.linalg.lstsq(correlation, rhs, rcond=NOISE_TOLERANCE)[0] / scale
            )
        return float(self.means[-1] - weights @ self.means[:-1]), weights

    def mse(self, intercept: float, weights: np.ndarray) -> float:
        """Compute the mean squared error of any linear model on the summarized rows."""
        coefs = np.append(-weights, 1.0)
        centered_rss = coefs @ self.matrix @ coefs
        if centered_rss < np.finfo(float).eps * (
            abs(coefs) @ abs(self.matrix) @ abs(coefs)
        ):
            centered_rss = 0.0
        bias = self.means[-1] - weights @ self.means[:-1] - intercept
        return float(centered_rss / self.rows + bias**2)


@dataclass(frozen=True)
class PairMoments:
    """Pairwise-complete statistics: ``[i, j]`` covers column ``i`` where ``j`` is also observed."""

    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    means: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, block: np.ndarray) -> PairMoments:
        """Compute the pairwise moments of a matrix of shape (rows, columns)."""
        columns = np.ascontiguousarray(block.T)
        n_cols = block.shape[1]
        counts, low, high, means, squares, products, centered_sums = np.zeros(
            (7, n_cols, n_cols)
        )
        for j in range(n_cols):
            subset = columns.compress(~np.isnan(columns[j]), axis=1)
            missing = np.isnan(subset)
            counts[:, j] = subset.shape[1] - np.count_nonzero(missing, axis=1)
            low[:, j] = np.fmin.reduce(subset, axis=1, initial=np.inf)
            high[:, j] = np.fmax.reduce(subset, axis=1, initial=-np.inf)
            np.putmask(subset, missing, 0.0)
            means[:, j] = _clipped_means(
                subset.sum(axis=1), counts[:, j], low[:, j], high[:, j]
            )
            subset -= means[:, j, None]
            subset *= ~missing
            squares[:, j] = np.einsum("ir,ir->i", subset, subset)
            products[:, j], centered_sums[:, j] = subset @ subset[j], subset.sum(axis=1)
        # Column j was centered on its overall mean; recenter it on each pairwise mean.
        products -= centered_sums * (means.T - np.diag(means))
        return cls(counts, low, high, means, squares, products)

    @classmethod
    def from_bytes(cls, data: bytes, n_cols: int) -> PairMoments:
        """Deserialize the output of `to_bytes`."""
        return cls(*np.frombuffer(data, "<f8").reshape(-1, n_cols, n_cols))

    def to_bytes(self) -> bytes:
        """Serialize the moments for storage in a binary column."""
        return np.stack(list(vars(self).values())).astype("<f8").tobytes()

    def __add__(self, other: PairMoments) -> PairMoments:
        counts = self.rows + other.rows
        other_weight = other.rows / np.maximum(counts, 1)
        delta = other.means - self.means
        return PairMoments(
            counts,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.means + delta * other_weight,
            self.squares + other.squares + delta * delta * self.rows * other_weight,
            self.products + other.products + delta * delta.T * self.rows * other_weight,
        )

    def correlation(self, i: int, j: int) -> float | None:
        """Return Pearson's r over pairwise-complete rows, or None if either column is constant."""
        if self.low[i, j] >= self.high[i, j] or self.low[j, i] >= self.high[j, i]:
            return None
        denominator = np.sqrt(self.squares[i, j]) * np.sqrt(self.squares[j, i])
        return float(np.clip(self.products[i, j] / denominator, -1.0, 1.0))


def _clipped_means(
    totals: np.ndarray, counts: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    # Clip so that the mean of a constant column is exact despite rounding error.
    return np.where(counts > 0, np.clip(totals / np.maximum(counts, 1), low, high), 0.0)
