"""Imputers and models as ``pyspark.ml`` pipeline stages.

They can be combined with built-in stages in a ``Pipeline`` that is fitted on one DataFrame and
applied to another, and they support Spark ML tuning and persistence. A fitted stage consists only
of column expressions, so it also works on streaming DataFrames.
"""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from gapfit.functions.sql import quote, with_expressions
from gapfit.operators.fills import constant_fills, learn_means
from gapfit.operators.regression import fit_linear
from gapfit.operators.trees import fit_tree


class ExpressionModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted stage that adds or replaces columns using SQL expressions."""

    expressions = Param(
        Params._dummy(),
        "expressions",
        "JSON of column names and SQL",
        TypeConverters.toString,
    )

    def __init__(self, expressions: Mapping[str, str] | None = None):
        super().__init__()
        self._set(expressions=json.dumps(dict(expressions or {})))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_expressions(
            dataset, json.loads(self.getOrDefault(self.expressions))
        )


class _Stage(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, **params: Any):
        super().__init__()
        self._set(**params)


class _SupervisedStage(_Stage, HasLabelCol):
    categoricalCols = Param(
        Params._dummy(),
        "categoricalCols",
        "categorical features",
        TypeConverters.toListString,
    )

    def __init__(self, **params: Any):
        super().__init__(**params)
        self._setDefault(categoricalCols=[])


class MeanFiller(_Stage):
    """Impute missing values in ``inputCols`` with their training means."""

    def _fit(self, dataset: DataFrame) -> ExpressionModel:
        return ExpressionModel(
            constant_fills(dataset, learn_means(dataset, self.getInputCols()))
        )


class TreeFiller(_SupervisedStage):
    """Impute ``labelCol`` with a decision tree on numeric ``inputCols`` and ``categoricalCols``."""

    def _fit(self, dataset: DataFrame) -> ExpressionModel:
        target = self.getLabelCol()
        categorical = self.getOrDefault(self.categoricalCols)
        tree = fit_tree(dataset, target, categorical, self.getInputCols())
        return ExpressionModel(
            {target: f"coalesce({quote(target)}, {tree.expression()})"}
        )


class LeastSquares(_SupervisedStage, HasPredictionCol):
    """Predict ``labelCol`` from the numeric ``inputCols`` and from ``categoricalCols``."""

    def _fit(self, dataset: DataFrame) -> ExpressionModel:
        categorical = self.getOrDefault(self.categoricalCols)
        model = fit_linear(
            dataset, self.getLabelCol(), self.getInputCols(), categorical
        )
        return ExpressionModel({self.getPredictionCol(): model.expression(dataset)})
