"""Backtests that fit on one year's sales and score only rows with no missing values."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gapfit.functions.sql import array_literal
from gapfit.operators.columns import drop_columns, existing_columns
from gapfit.operators.draws import fill_weighted
from gapfit.operators.metrics import with_residual
from gapfit.operators.profiling import missingness_report
from gapfit.operators.regression import LinearModel, summarize_regression
from gapfit.operators.rows import drop_incomplete_rows
from gapfit.plans.housing import (
    SALE_KEY,
    clean_housing_data,
    code_columns,
    fill_defaults,
    fit_logerror,
    read_year,
)
from gapfit.presets import LOGERROR, SALE_OUTCOME_COLUMNS, REGRESSORS
from gapfit.session import run_concurrently
from gapfit.sources.csv import write_csv
from gapfit.sources.workspace import store


def score_complete_rows(model: LinearModel, sales: DataFrame) -> DataFrame:
    """Drop sales with any missing value, feature or not, and append prediction and residual."""
    return with_residual(model.transform(drop_incomplete_rows(sales)), LOGERROR)


def complete_case_backtest(
    spark: SparkSession, folder: str, train_year: int = 2016, test_year: int = 2017
) -> DataFrame:
    """Fit on `train_year`, then report its residual statistics and the RMSE on `test_year`.

    The fit uses every labelled row, with mean imputation; only complete rows are scored.
    """
    train, test = run_concurrently(
        spark,
        lambda: store(clean_housing_data(read_year(spark, folder, train_year))),
        lambda: clean_housing_data(read_year(spark, folder, test_year)),
    )
    summary = summarize_regression(train, LOGERROR, existing_columns(train, REGRESSORS))
    model = summary.fit()
    label_sql = f"DOUBLE({LOGERROR}) AS label"
    train_residuals = score_complete_rows(model, train).selectExpr(
        label_sql, "residual"
    )
    test_residuals = score_complete_rows(model, test).selectExpr(
        "residual AS test_residual"
    )
    aggregations = {"mean": "avg", "stddev": "stddev_samp", "min": "min", "max": "max"}
    return train_residuals.unionByName(
        test_residuals, allowMissingColumns=True
    ).selectExpr(
        f"{summary.labelled.rows + summary.unlabelled.rows}L AS joined_rows",
        "count_if(label IS NULL) AS test_rows",
        "sqrt(avg(test_residual * test_residual)) AS test_rmse",
        "count(label) AS summary_rows",
        *(
            f"{function}({column}) AS {column}_{name}"
            for column in ("label", "residual")
            for name, function in aggregations.items()
        ),
    )


def export_residuals(
    spark: SparkSession,
    folder: str,
    output: str,
    year: int = 2016,
    single_file: bool = False,
) -> DataFrame:
    """Write a year's complete-case sales, with prediction and residual, to `output` as CSV."""
    sales = clean_housing_data(read_year(spark, folder, year))
    scored_df = score_complete_rows(fit_logerror(sales), sales)
    return write_csv(scored_df, output, single_file=single_file)


def profiled_backtest(
    spark: SparkSession,
    folder: str,
    report: str,
    train_year: int = 2016,
    test_year: int = 2017,
) -> DataFrame:
    """Backtest after dropping columns profiled as sparse and imputing missing category codes.

    Each column's null ratio in the training year, and whether it was dropped, is written to
    `report`. Codes are sampled from each year's own distribution, which allows otherwise
    incomplete rows to be scored.
    """

    def load_year(year: int) -> DataFrame:
        return store(fill_defaults(read_year(spark, folder, year, keyed=True)))

    train, test = run_concurrently(
        spark, partial(load_year, train_year), partial(load_year, test_year)
    )
    null_ratios = store(
        missingness_report(drop_columns(train, SALE_OUTCOME_COLUMNS, [SALE_KEY])),
        report,
    )
    dropped_cols = sorted(
        row.column_name for row in null_ratios.where("excluded").collect()
    )

    def preprocess(sales: DataFrame) -> DataFrame:
        sales = sales.drop(*dropped_cols)
        return fill_weighted(sales, code_columns(sales), [SALE_KEY])

    model, imputed_test = run_concurrently(
        spark, lambda: fit_logerror(preprocess(train)), partial(preprocess, test)
    )
    return score_complete_rows(model, imputed_test).selectExpr(
        f"{array_literal(dropped_cols, 'string')} AS dropped_columns",
        f"{model.train_rows}L AS train_rows",
        "count(1) AS test_rows",
        "sqrt(avg(residual * residual)) AS rmse",
    )
