"""Fit one linear model per group and score each row with its group's model.

Each row of a model table holds the group key, an ``intercept`` and two maps keyed by feature,
``weights`` and ``fill_values``.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gapfit.functions.missing import as_double_or_default, type_of
from gapfit.functions.moments import Moments
from gapfit.functions.sql import literal, quote
from gapfit.operators.joins import join_on_key
from gapfit.operators.regression import LinearModel, RegressionSummary, moments_by_group
from gapfit.operators.summaries import collect_summaries, merge_summaries
from gapfit.sources.workspace import create_local_dataframe, store

_MODEL_SCHEMA = (
    "intercept double, weights map<string, double>, fill_values map<string, double>"
)


def fit_by_group(
    df: DataFrame, label: str, features: Sequence[str], by: str, min_rows: int = 30
) -> DataFrame:
    """Fit one model per non-null value of `by`, imputing missing features with global means.

    Each model includes its ``train_rows``, ``rmse`` and ``r2``. Groups with fewer than `min_rows`
    labelled rows report only their row count. Input rows are never shuffled and groups are never
    collected to the driver, so there is no limit on the size or number of groups.
    """
    num_columns = len(features) + 1
    summaries = store(moments_by_group(df, label, features, by))
    overall = collect_summaries(
        merge_summaries(summaries.select("summary"), num_columns), num_columns
    )
    fill_values = RegressionSummary.of(
        df, label, features, None, overall.get(())
    ).means()
    schema = StructType.fromDDL(
        f"{quote(by)} {type_of(df, by)}, train_rows long, rmse double, r2 double, {_MODEL_SCHEMA}"
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_group(group: pa.Table) -> pa.Table:
        partials = (
            Moments.from_bytes(data, num_columns)
            for data in group["summary"].to_pylist()
        )
        scatter = reduce(add, partials).filled([*fill_values.values(), None])
        result = {by: group[by][0].as_py(), "train_rows": scatter.rows}
        if scatter.rows >= min_rows:
            intercept, weights = scatter.solve()
            mse = scatter.mse(intercept, weights)
            variance = scatter.matrix[-1, -1] / scatter.rows
            result |= {
                "rmse": math.sqrt(mse),
                "r2": 1 - mse / variance if variance else None,
                "intercept": intercept,
                "weights": dict(zip(features, weights.tolist())),
                "fill_values": fill_values,
            }
        return pa.Table.from_pylist([result], arrow_schema)

    train_summaries = summaries.where(f"_labelled AND {quote(by)} IS NOT NULL")
    return train_summaries.groupBy(quote(by)).applyInArrow(fit_group, schema)


def model_table(
    spark: SparkSession, models: Mapping[int, LinearModel], by: str
) -> DataFrame:
    """Build a model table from numeric-feature models keyed by an integer, such as a fold ID."""
    rows = [
        (key, fit.intercept, fit.weights, fit.fill_values)
        for key, fit in models.items()
    ]
    return create_local_dataframe(spark, rows, f"{quote(by)} int, {_MODEL_SCHEMA}")


def predict_by_group(
    df: DataFrame,
    models: DataFrame,
    features: Sequence[str],
    by: str,
    output_col: str = "prediction",
) -> DataFrame:
    """Append each row's prediction from its group's model, or null if the group has no model."""
    param_exprs = ["intercept AS _intercept"]
    terms = ["_intercept"]
    for i, name in enumerate(features):
        param_exprs.append(f"coalesce(weights[{literal(name)}], 0) AS _weight_{i}")
        param_exprs.append(f"coalesce(fill_values[{literal(name)}], 0) AS _fill_{i}")
        terms.append(f"_weight_{i} * {as_double_or_default(df, name, f'_fill_{i}')}")
    parameters = models.selectExpr(quote(by), *param_exprs)
    prediction = f"{' + '.join(terms)} AS {quote(output_col)}"
    return join_on_key(df, parameters, by, "left").selectExpr(
        *map(quote, df.columns), prediction
    )
