"""Residuals and error metrics, computed together in a single aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapfit.functions.missing import as_double
from gapfit.functions.sql import literal, quote, with_expressions
from gapfit.operators.joins import join_on_key
from gapfit.operators.profiling import describe_columns
from gapfit.sources.workspace import store

ERROR_METRICS = ("rmse", "mae", "mse", "explained_variance", "r2")


def with_residual(
    df: DataFrame, label: str, prediction: str = "prediction"
) -> DataFrame:
    """Append ``residual``, the label minus the prediction; null if either is missing."""
    return with_expressions(
        df, {"residual": f"{as_double(label)} - {as_double(prediction)}"}
    )


def regression_metrics(
    df: DataFrame, label: str, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``test_rows``, ``mean_residual`` and the `ERROR_METRICS`, overall or per group.

    ``test_rows`` counts the labelled rows; the metrics cover those that also have a prediction.
    ``explained_variance`` is the mean squared distance of the predictions from the mean label, as
    in ``RegressionEvaluator``, not a ratio. ``r2`` is null when the label is constant.
    """
    keys = [quote(name) for name in by]
    residuals = (
        df.where(f"{as_double(label)} IS NOT NULL")
        .selectExpr(
            *keys, f"{as_double(label)} AS _label", f"{as_double(prediction)} AS _p"
        )
        .selectExpr(
            *keys, "IF(_p IS NULL, NULL, _label) AS _y", "_p", "_label - _p AS _error"
        )
    )
    metrics = {
        "test_rows": "count(1)",
        "mean_residual": "avg(_error)",
        "rmse": "sqrt(avg(_error * _error))",
        "mae": "avg(abs(_error))",
        "mse": "avg(_error * _error)",
        "explained_variance": "var_pop(_p) + pow(avg(_error), 2)",
        "r2": "IF(min(_y) < max(_y), 1 - try_divide(avg(_error * _error), var_pop(_y)), NULL)",
    }
    return residuals.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in metrics.items())
    )


def confusion_matrix(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count`` by ``actual_class`` and ``predicted_class``, overall or per group.

    ``actual_share`` and ``predicted_share`` normalize the count by the respective class total, so
    on the diagonal they are recall and precision. ``accuracy`` is computed per group.
    """
    keys = [quote(name) for name in by]
    class_exprs = (
        f"{quote(actual)} AS actual_class",
        f"{quote(predicted)} AS predicted_class",
    )
    grouped = df.selectExpr(*keys, *class_exprs).groupBy(
        *keys, "actual_class", "predicted_class"
    )
    row_count = F.col("row_count")
    correct_count = F.expr("IF(actual_class = predicted_class, row_count, 0)")

    def sum_over(column: Column, *partition_cols: str) -> Column:
        return F.sum(column).over(Window.partitionBy(*keys, *partition_cols))

    return grouped.agg(F.count("*").alias("row_count")).withColumns(
        {
            "actual_share": row_count / sum_over(row_count, "actual_class"),
            "predicted_share": row_count / sum_over(row_count, "predicted_class"),
            "accuracy": sum_over(correct_count) / sum_over(row_count),
        }
    )


def with_rmse(df: DataFrame, label: str, outputs: Mapping[str, str]) -> DataFrame:
    """Append overall RMSE columns to every row; `outputs` maps each to its prediction column."""
    rmse_exprs = {
        output: f"sqrt(avg(pow({as_double(label)} - {as_double(prediction)}, 2)))"
        for output, prediction in outputs.items()
    }
    return df.withColumns(
        {output: df.selectExpr(sql).scalar() for output, sql in rmse_exprs.items()}
    )


def residual_summary(
    df: DataFrame, label: str, prediction: str = "prediction"
) -> DataFrame:
    """Summarize the label and the residual to show how much variation the model explains."""
    return describe_columns(with_residual(df, label, prediction), [label, "residual"])


def largest_residuals(
    df: DataFrame, top_n: int, tie_breakers: Sequence[str]
) -> DataFrame:
    """Return the `top_n` rows by absolute ``residual``, with a 1-based ``rank_no`` prepended."""
    order = [
        F.abs("residual").desc(),
        *(F.asc_nulls_last(quote(name)) for name in tie_breakers),
    ]
    top_rows = df.where("residual IS NOT NULL").orderBy(*order).limit(top_n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank_no"), "*"
    )


def predict_group_means(
    train: DataFrame,
    test: DataFrame,
    label: str,
    by: str,
    output_col: str = "prediction",
) -> DataFrame:
    """Append a baseline prediction to each test row: its group's mean training label.

    Null groups and groups unseen in training fall back to the global training mean.
    """
    group_stats = store(
        train.groupBy(quote(by)).agg(
            F.expr(f"sum({as_double(label)}) AS _total"),
            F.expr(f"count({as_double(label)}) AS _rows"),
        )
    )
    global_mean = group_stats.selectExpr("try_divide(sum(_total), sum(_rows))").first()[
        0
    ]
    mean_expr = f"coalesce(try_divide(_total, _rows), {literal(global_mean)}) AS {quote(output_col)}"
    return join_on_key(test, group_stats, by, "left").selectExpr(
        *map(quote, test.columns), mean_expr
    )
