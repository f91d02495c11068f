"""Prepare two periods of sales, fit logerror on one and evaluate on the other."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gapfit.operators.fill_statistics import FillStatistics
from gapfit.operators.fills import learn_means
from gapfit.operators.metrics import ERROR_METRICS, regression_metrics
from gapfit.operators.regression import summarize_regression
from gapfit.operators.validation import compare_models
from gapfit.plans.housing import (
    SALE_KEY,
    code_columns,
    fill_defaults,
    fit_logerror,
    read_files,
    read_sales,
    with_sale_key,
)
from gapfit.presets import DEFAULT_FILL_VALUES, LOGERROR, NUMERIC_COLUMNS, REGRESSORS
from gapfit.session import run_concurrently
from gapfit.sources.csv import save_csv
from gapfit.sources.workspace import store


def prepare(
    sales: DataFrame, statistics: FillStatistics | None = None
) -> tuple[DataFrame, FillStatistics]:
    """Impute joined sales with default values, then sampled category codes and numeric means.

    Returns the imputed DataFrame and the `statistics` used, computed from `sales` if not given.
    Defaults are applied first so those columns are never mean-imputed. The sales are materialized
    to avoid recomputing the join for the statistics and for downstream consumers. Codes are
    sampled independently for each row.
    """
    materialized_df = store(fill_defaults(with_sale_key(sales)))
    statistics = statistics or FillStatistics.learn(
        materialized_df, NUMERIC_COLUMNS, code_columns(materialized_df)
    )
    return statistics.fill(materialized_df, [SALE_KEY]).drop(SALE_KEY), statistics


def train_and_evaluate(train: DataFrame, test: DataFrame) -> DataFrame:
    """Fit on `train` and return one row of ``train_rows``, ``test_rows`` and test error metrics."""
    model = fit_logerror(train)
    metrics = regression_metrics(model.transform(test), LOGERROR)
    return metrics.selectExpr(
        f"{model.train_rows}L AS train_rows", "test_rows", *ERROR_METRICS
    )


def prepare_train_evaluate(
    spark: SparkSession,
    train_properties: str,
    train_transactions: str,
    test_properties: str,
    test_transactions: str,
    output: str,
    reuse_statistics: bool = False,
) -> DataFrame:
    """Prepare both periods from raw files, export them as CSV, fit and return the test metrics.

    The periods are written to ``train`` and ``test`` under `output`. Each is imputed from its own
    statistics; set `reuse_statistics` to use the training statistics for both.
    """
    train_sales, test_sales = run_concurrently(
        spark,
        partial(read_sales, spark, train_properties, train_transactions, keyed=True),
        partial(read_sales, spark, test_properties, test_transactions, keyed=True),
    )
    if reuse_statistics:
        train, statistics = prepare(train_sales)
        test, _ = prepare(test_sales, statistics)
    else:
        (train, _), (test, _) = run_concurrently(
            spark, partial(prepare, train_sales), partial(prepare, test_sales)
        )
    metrics, _, _ = run_concurrently(
        spark,
        partial(train_and_evaluate, train, test),
        partial(save_csv, train, f"{output}/train"),
        partial(save_csv, test, f"{output}/test"),
    )
    return metrics


def train_evaluate_prepared(spark: SparkSession, train: str, test: str) -> DataFrame:
    """Fit on one prepared file and report the error metrics on another."""
    return train_and_evaluate(*read_files(spark, train, test))


def compare_numeric_fills(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return the logerror model's test metrics for each numeric imputation ``strategy``.

    ``zero`` fills 0; ``training_mean`` fills both periods with the training mean; ``own_mean``
    fills each with its own mean; ``defaults_then_training_mean`` prefers a column's known default.
    """
    summary, test_means = run_concurrently(
        train.sparkSession,
        partial(summarize_regression, train, LOGERROR, REGRESSORS),
        partial(learn_means, test, REGRESSORS),
    )
    mean_imputed_model = summary.fit()
    test_fill_values = {name: mean or 0.0 for name, mean in test_means.items()}
    models = {
        "zero": summary.fit(dict.fromkeys(REGRESSORS, 0)),
        "training_mean": mean_imputed_model,
        "own_mean": replace(mean_imputed_model, fill_values=test_fill_values),
        "defaults_then_training_mean": summary.fit(DEFAULT_FILL_VALUES),
    }
    return compare_models(test, LOGERROR, models).withColumnRenamed("model", "strategy")
