"""Train on one period of house sales and test on another."""

import datetime

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession

from gapfit.operators import validation
from gapfit.operators.fills import fill_sentinel
from gapfit.operators.metrics import with_residual
from gapfit.operators.rows import drop_incomplete_rows
from gapfit.operators.stages import LeastSquares, MeanFiller
from gapfit.plans import backtests, training
from gapfit.plans.housing import SALE_KEY, fill_defaults
from gapfit.presets import (
    CATEGORICAL_COLUMNS,
    LOGERROR,
    NUMERIC_COLUMNS,
    PARCEL_ID,
    REGRESSORS,
    SALE_DATE,
)
from gapfit.queries.inputs import load_sales
from gapfit.sources.tables import table_path
from gapfit.sources.workspace import store, work_path


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2016 sales imputed with defaults, sampled category codes and numeric means."""
    prepared_df, _ = training.prepare(load_sales(spark, data_dir, 2016, keyed=True))
    return prepared_df


def prepare_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: prepare and export both years, fit on 2017 and evaluate on 2016."""
    return training.prepare_train_evaluate(
        spark,
        train_properties=table_path(data_dir, "properties_2017"),
        train_transactions=table_path(data_dir, "transactions_2017"),
        test_properties=table_path(data_dir, "properties_2016"),
        test_transactions=table_path(data_dir, "transactions_2016"),
        output=work_path(spark, "prepared"),
    )


def chained_stages_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the 2017 sales with a mean imputation and regression ML pipeline fitted on 2016."""
    train, test = (
        fill_defaults(load_sales(spark, data_dir, year)) for year in (2016, 2017)
    )
    stages = [
        MeanFiller(inputCols=NUMERIC_COLUMNS),
        LeastSquares(labelCol=LOGERROR, inputCols=NUMERIC_COLUMNS),
    ]
    predictions = Pipeline(stages=stages).fit(train).transform(test)
    return with_residual(
        predictions.select(PARCEL_ID, SALE_DATE, LOGERROR, "prediction"), LOGERROR
    )


def complete_case_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2016 model's 2017 RMSE and 2016 residual statistics, on complete cases only."""
    return backtests.complete_case_backtest(spark, data_dir)


def backtest_residual_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the backtest's scored 2016 sales as CSV and read their residuals back."""
    exported_df = backtests.export_residuals(
        spark, data_dir, work_path(spark, "residuals.csv")
    )
    return exported_df.select(PARCEL_ID, SALE_DATE, LOGERROR, "prediction", "residual")


def profiled_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest with sparse columns detected by profiling and missing codes imputed by sampling."""
    return backtests.profiled_backtest(
        spark, data_dir, work_path(spark, "null-ratios.parquet")
    )


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics for each month of 2017, fitting on all sales before that month."""
    sales = load_sales(spark, data_dir, 2016).union(load_sales(spark, data_dir, 2017))
    sales = store(sales.select(LOGERROR, SALE_DATE, *REGRESSORS))
    first_month = datetime.date(2017, 1, 1)
    monthly_metrics = validation.rolling_backtest(
        sales, LOGERROR, REGRESSORS, SALE_DATE, first_month, 12
    )
    return monthly_metrics.selectExpr(
        "month AS sale_month", "train_rows", "test_rows", "rmse", "mae"
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training (2016) and test (2017) RMSE with each regressor excluded in turn."""
    train = load_sales(spark, data_dir, 2016)
    test = load_sales(spark, data_dir, 2017)
    return validation.feature_ablation(train, test, LOGERROR, REGRESSORS)


def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2016 model's weights and 2017 RMSE for ten successively halved L1 penalties."""
    train = load_sales(spark, data_dir, 2016)
    test = load_sales(spark, data_dir, 2017)
    penalties = [0.02 / 2**step for step in range(10)]
    return validation.lasso_path(train, test, LOGERROR, REGRESSORS, penalties)


def sales_holdout_with_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all labelled 2016 sales using numeric and categorical features, with a 10% holdout."""
    sales = drop_incomplete_rows(
        load_sales(spark, data_dir, 2016, keyed=True), [LOGERROR]
    )
    sales = sales.select(
        SALE_KEY, PARCEL_ID, SALE_DATE, LOGERROR, *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS
    )
    sales = store(fill_sentinel(sales, CATEGORICAL_COLUMNS))
    scored_df = validation.holdout_regression(
        sales,
        LOGERROR,
        NUMERIC_COLUMNS,
        CATEGORICAL_COLUMNS,
        [SALE_KEY],
        predict_training=True,
    )
    return scored_df.select(
        PARCEL_ID, SALE_DATE, LOGERROR, "is_test", "prediction", "test_rmse"
    )


def compare_numeric_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2016 model's 2017 error metrics under four numeric imputation strategies."""
    train = load_sales(spark, data_dir, 2016)
    test = load_sales(spark, data_dir, 2017)
    comparison_df = training.compare_numeric_fills(train, test)
    return comparison_df.select("strategy", "test_rows", "rmse", "mae")
