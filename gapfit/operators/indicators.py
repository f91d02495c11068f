"""Least squares with categorical indicator variables, computed from grouped counts and sums.

One-hot columns are never materialized. An indicator's cross products with numeric columns are
per-level sums, and its cross products with other indicators are co-occurrence counts.
"""

from collections.abc import Callable, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfit.functions.moments import Scatter
from gapfit.functions.sql import array_of, literal, quote
from gapfit.operators.columns import unpivot_expressions
from gapfit.session import run_concurrently

# Residuals this small, relative to the right-hand side and the solution, are rounding error.
_TOLERANCE = 1e-13


class IndicatorFit(NamedTuple):
    """Fitted weights for numeric features and for each column's levels, most frequent first."""

    intercept: float
    weights: list[float]
    level_weights: dict[str, dict[str, float]]
    mse: float


def fit_indicators(
    df: DataFrame,
    numeric_exprs: Sequence[str],
    scatter: Scatter,
    categorical: Sequence[str],
    max_groups: int,
) -> IndicatorFit:
    """Regress the last of `numeric_exprs` on the others and on the `categorical` indicators.

    `scatter` is the precomputed scatter of `numeric_exprs`. Each column's rarest level is its
    reference level, with weight 0. If the solution is not unique, returns the one with
    minimum-norm standardized weights, regardless of the number of levels.
    """
    levels, pairs = _grouped_sums(
        df, numeric_exprs, scatter.means, categorical, max_groups
    )
    counts = levels["count"].to_numpy(float)
    num_numeric = len(numeric_exprs) - 1
    sums = levels[[f"sum_{i}" for i in range(len(numeric_exprs))]].to_numpy(float)
    left, right = (
        levels.index.get_indexer(
            pd.MultiIndex.from_frame(pairs[[f"{side}_column", side]])
        )
        for side in ("first", "second")
    )
    left, right, pair_counts = (
        np.r_[left, right],
        np.r_[right, left],
        np.tile(pairs["count"], 2),
    )

    def apply_gram(weights: np.ndarray) -> np.ndarray:
        w_numeric = weights[:num_numeric]
        w_levels = weights[num_numeric:]
        numeric_block = (
            scatter.matrix[:num_numeric, :num_numeric] @ w_numeric
            + w_levels @ sums[:, :num_numeric]
        )
        level_block = counts * (w_levels - counts @ w_levels / scatter.rows)
        level_block += np.bincount(left, pair_counts * w_levels[right], len(counts))
        return np.r_[numeric_block, level_block + sums[:, :num_numeric] @ w_numeric]

    has_indicator = levels.index.get_level_values("position").duplicated(keep="last")
    level_sum_squares = has_indicator * counts * (1 - counts / scatter.rows)
    norms = np.sqrt(np.r_[np.diag(scatter.matrix)[:num_numeric], level_sum_squares])
    scale = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
    rhs = np.r_[scatter.matrix[:num_numeric, num_numeric], sums[:, num_numeric]]
    weights = scale * solve_min_norm(
        lambda x: scale * apply_gram(scale * x), scale * rhs
    )

    level_weights: dict[str, dict[str, float]] = {name: {} for name in categorical}
    for (position, value), weight in zip(levels.index, weights[num_numeric:].tolist()):
        level_weights[categorical[position]][value] = weight
    intercept = (
        scatter.means[num_numeric]
        - weights @ np.r_[scatter.means[:num_numeric], counts / scatter.rows]
    )
    mse = (
        max(scatter.matrix[num_numeric, num_numeric] - weights @ rhs, 0) / scatter.rows
    )
    return IndicatorFit(
        float(intercept), weights[:num_numeric].tolist(), level_weights, float(mse)
    )


def solve_min_norm(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve normal equations by conjugate gradients; starting at 0 gives the minimum norm."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(20 * len(rhs) + 100):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= _TOLERANCE**2 * (rhs @ rhs + solution @ solution):
            return solution
        product = matvec(direction)
        step = residual_norm_sq / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    raise ArithmeticError(f"the fit of {len(rhs)} weights did not converge")


def _grouped_sums(
    df: DataFrame,
    numeric_exprs: Sequence[str],
    means: np.ndarray,
    categorical: Sequence[str],
    max_groups: int,
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Collect per-level counts and centred sums, most frequent first, and co-occurrence counts."""
    string_exprs = [f"STRING({quote(name)})" for name in categorical]
    sum_cols = [f"sum_{i}" for i in range(len(numeric_exprs))]
    centred = [
        f"{x} - {literal(mean)} AS {name}"
        for x, mean, name in zip(numeric_exprs, means, sum_cols)
    ]
    level_stats = (
        unpivot_expressions(df, string_exprs, *centred)
        .groupBy("position", "value")
        .agg(
            F.count("*").alias("count"), *(F.sum(name).alias(name) for name in sum_cols)
        )
    )
    pairs_expr = array_of(
        f"({i} AS first_column, {x} AS first, {j} AS second_column, {y} AS second)"
        for (i, x), (j, y) in combinations(enumerate(string_exprs), 2)
    )
    pair_type = (
        "struct<first_column: int, first: string, second_column: int, second: string>"
    )
    pair_counts = df.selectExpr(f"inline(CAST({pairs_expr} AS array<{pair_type}>))")
    pair_counts = pair_counts.groupBy(pair_counts.columns).count()

    def collect(groups: DataFrame) -> pd.DataFrame:
        table = groups.limit(max_groups + 1).toArrow()
        if len(table) > max_groups:
            raise ValueError(
                f"{list(categorical)} have over {max_groups} values or pairs of values, too many "
                "for one model; raise max_groups, merge rare values or use fit_by_group"
            )
        return table.to_pandas()

    levels, pairs = run_concurrently(
        df.sparkSession, lambda: collect(level_stats), lambda: collect(pair_counts)
    )
    levels = levels.sort_values(
        ["position", "count", "value"], ascending=[True, False, True]
    )
    # Re-centre each column's sums to total 0, or its reference level absorbs all rounding error.
    totals = levels.groupby("position")[["count", *sum_cols]].transform("sum")
    levels[sum_cols] -= totals[sum_cols].mul(levels["count"] / totals["count"], axis=0)
    return levels.set_index(["position", "value"]), pairs.sort_values(list(pairs))
