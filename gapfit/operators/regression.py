"""Least squares regression with an intercept on data with missing values.

Moments are computed in a single pass and reused to fit any number of models with different fill
values, feature subsets, or merged groups. ``pyspark.ml``'s ``LinearRegression`` gives the same fit
when the solution is unique, but it requires imputed input and one pass per model, and its weights
for collinear features depend on where the optimizer stops.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from gapfit.functions.lasso import deviations, solve_lasso
from gapfit.functions.missing import as_double, is_integer, as_double_or_default
from gapfit.functions.moments import Moments, Scatter
from gapfit.functions.sql import literal, map_lookup, quote, with_expressions
from gapfit.operators.indicators import fit_indicators
from gapfit.operators.rows import drop_incomplete_rows
from gapfit.operators.summaries import collect_summaries, summarize
from gapfit.sources import filesystem
from gapfit.sources.workspace import create_local_dataframe

FillValues = Mapping[str, float | None]


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with weights on the original feature scale and imputation values.

    `level_weights` has one entry per categorical feature, with levels in descending frequency;
    the last is the reference level, with weight 0. A model fitted on no rows has no intercept.
    """

    intercept: float | None
    weights: dict[str, float]
    fill_values: dict[str, float | None]
    train_rows: int
    train_rmse: float | None
    level_weights: dict[str, dict[str, float]] = field(default_factory=dict)

    def expression(self, df: DataFrame) -> str:
        """Build the prediction SQL for `df`. Null or unseen categories give a null prediction."""
        terms = [f"DOUBLE({literal(self.intercept)})"]
        for name, weight in self.weights.items():
            if weight:
                value = as_double_or_default(df, name, literal(self.fill_values[name]))
                terms.append(f"{literal(weight)} * {value}")
        for name, levels in self.level_weights.items():
            terms.append(map_lookup(levels, f"STRING({quote(name)})"))
        return " + ".join(terms)

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Append the prediction to a batch or streaming DataFrame."""
        return with_expressions(df, {output: self.expression(df)})

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``term``: the intercept, features and ``column=value`` indicators."""
        rows = [("intercept", self.intercept, None)]
        rows += [
            (name, weight, self.fill_values[name])
            for name, weight in self.weights.items()
        ]
        for name, levels in self.level_weights.items():
            rows += [
                (f"{name}={level}", levels[level], None) for level in list(levels)[:-1]
            ]
        return create_local_dataframe(
            spark,
            [(*row, self.train_rows, self.train_rmse) for row in rows],
            "term string, weight double, fill_value double, train_rows bigint, train_rmse double",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its fill values to a new JSON file."""
        filesystem.create_text_file(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a model written by `save`."""
        return cls(**json.loads(filesystem.read_text(spark, path)))


@dataclass(frozen=True)
class RegressionSummary:
    """Sufficient statistics for a regression. Summaries of disjoint rows can be merged with ``+``.

    Unlabelled rows count toward the feature means but are excluded from fitting and scoring.
    """

    features: tuple[str, ...]
    integer_features: frozenset[str]
    labelled: Moments
    unlabelled: Moments

    @classmethod
    def of(
        cls,
        df: DataFrame,
        label: str,
        features: Sequence[str],
        labelled: Moments | None,
        unlabelled: Moments | None,
    ) -> RegressionSummary:
        """Validate the moments of a subset of `df` and build a summary; None means no rows."""
        empty = Moments.empty(len(features) + 1)
        labelled = labelled or empty
        unlabelled = unlabelled or empty
        for name, total in zip([*features, label], labelled.totals + unlabelled.totals):
            if not math.isfinite(total):
                raise ValueError(f"cannot fit on {name}: it holds infinite values")
        integer_features = frozenset(name for name in features if is_integer(df, name))
        return cls(tuple(features), integer_features, labelled, unlabelled)

    def __add__(self, other: RegressionSummary) -> RegressionSummary:
        labelled = self.labelled + other.labelled
        unlabelled = self.unlabelled + other.unlabelled
        return replace(self, labelled=labelled, unlabelled=unlabelled)

    def means(self) -> dict[str, float | None]:
        """Return each feature's mean, truncated toward zero for integers; None if all missing."""
        combined = self.labelled + self.unlabelled
        means = dict.fromkeys(self.features)
        for name, mean, count in zip(self.features, combined.means, combined.known):
            if count:
                means[name] = float(
                    math.trunc(mean) if name in self.integer_features else mean
                )
        return means

    def fit(
        self, fill_values: FillValues | None = None, use: Sequence[str] | None = None
    ) -> LinearModel:
        """Fit on the features in `use` (default: all), imputing with `fill_values` or the mean."""
        use = self.features if use is None else use
        fills = self.means()
        fills |= {
            c: float(fill)
            for c, fill in (fill_values or {}).items()
            if fill is not None
        }
        fills = {name: fills[name] for name in use}
        if not self.labelled.rows:
            return LinearModel(None, dict.fromkeys(use, 0.0), fills, 0, None)
        scatter = self._scatter(fills)
        indices = [self.features.index(name) for name in use]
        intercept, weights = scatter.solve(indices)
        rmse = math.sqrt(scatter.mse(intercept, weights))
        weight_map = dict(zip(use, weights[indices].tolist()))
        return LinearModel(intercept, weight_map, fills, scatter.rows, rmse)

    def lasso_path(
        self, penalties: Sequence[float]
    ) -> Iterator[tuple[LinearModel, float]]:
        """Yield a mean-imputed model and its objective per L1 penalty, if any rows are labelled."""
        if not self.labelled.rows:
            return
        fills = self.means()
        weights = np.zeros(len(self.features))
        scatter = self._scatter(fills)
        for penalty in penalties:
            weights = solve_lasso(scatter, penalty, weights)
            intercept = float(scatter.means[-1] - weights @ scatter.means[:-1])
            mse = scatter.mse(intercept, weights)
            weight_map = dict(zip(self.features, weights.tolist()))
            objective = mse / 2 + penalty * float(np.abs(weights) @ deviations(scatter))
            yield LinearModel(
                intercept, weight_map, fills, scatter.rows, math.sqrt(mse)
            ), objective

    def rmse(self, model: LinearModel) -> float | None:
        """Return the RMSE on these rows of a numeric-only model, which may be fitted elsewhere."""
        if model.intercept is None or not self.labelled.rows:
            return None
        weights = np.array([model.weights.get(name, 0.0) for name in self.features])
        return math.sqrt(self._scatter(model.fill_values).mse(model.intercept, weights))

    def _scatter(self, fill_values: FillValues) -> Scatter:
        return self.labelled.filled([*map(fill_values.get, self.features), None])


def summarize_regression(
    df: DataFrame, label: str, features: Sequence[str]
) -> RegressionSummary:
    """Compute the regression summary of all rows in a single pass."""
    single_group_df = df.selectExpr("*", "0 AS _part")
    return summarize_regression_parts(single_group_df, label, features, "_part", [0])[0]


def summarize_regression_parts(
    df: DataFrame, label: str, features: Sequence[str], by: str, keys: Sequence[Any]
) -> dict[Any, RegressionSummary]:
    """Compute a regression summary for each of the group `keys` in column `by`, in one pass."""
    filtered_df = df.where(f"{quote(by)} IN ({', '.join(map(literal, keys))})")
    moments = collect_summaries(
        moments_by_group(filtered_df, label, features, by), len(features) + 1
    )
    build_summary = partial(RegressionSummary.of, df, label, features)
    return {
        key: build_summary(moments.get((key, True)), moments.get((key, False)))
        for key in keys
    }


def moments_by_group(
    df: DataFrame, label: str, features: Sequence[str], by: str
) -> DataFrame:
    """Compute the moments of the features and label, grouped by `by` and ``_labelled``."""
    flagged_df = df.selectExpr("*", f"{as_double(label)} IS NOT NULL AS _labelled")
    return summarize(flagged_df, [*features, label], [by, "_labelled"])


def fit_linear(
    df: DataFrame,
    label: str,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    fill_values: FillValues | None = None,
    max_groups: int = 2_000_000,
) -> LinearModel:
    """Regress `label` on numeric and one-hot encoded categorical features, without regularization.

    Missing numeric values are imputed with `fill_values`, falling back to the column mean. Rows
    with a missing label or category are excluded. The least frequent level of each categorical
    feature is its reference level. Constant features get weight 0, and collinear features share
    their weight.

    The system is solved in memory, from one row per level and per pair of co-occurring levels.
    If either count exceeds `max_groups`, an error is raised to avoid running out of memory.
    """
    complete_df = drop_incomplete_rows(df, categorical)
    summary = summarize_regression(complete_df, label, numeric)
    model = summary.fit(fill_values)
    if not categorical or not model.train_rows:
        return model
    fills = model.fill_values
    numeric_exprs = [
        as_double_or_default(complete_df, name, literal(fill or 0.0))
        for name, fill in fills.items()
    ]
    scatter = summary.labelled.filled([*fills.values(), None])
    labelled_df = drop_incomplete_rows(complete_df, [label])
    fit = fit_indicators(
        labelled_df,
        [*numeric_exprs, as_double(label)],
        scatter,
        categorical,
        max_groups,
    )
    weights = dict(zip(fills, fit.weights))
    rmse = math.sqrt(fit.mse)
    return LinearModel(
        fit.intercept, weights, fills, scatter.rows, rmse, fit.level_weights
    )
