"""Fit the logerror model and apply it to parcels."""

from pyspark.sql import DataFrame, SparkSession

from gapfit.operators.group_models import fit_by_group
from gapfit.operators.regression import LinearModel, fit_linear
from gapfit.operators.rows import drop_incomplete_rows
from gapfit.plans.housing import fill_defaults, fit_logerror, score_parcels
from gapfit.plans.scoring import refresh_scores
from gapfit.presets import CITY, LOGERROR, NUMERIC_COLUMNS, REGRESSORS
from gapfit.queries.inputs import load_sales
from gapfit.sources.tables import load, table_path
from gapfit.sources.workspace import store, work_path


def linear_regression_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the 2016 logerror model, and return its weights and fill values."""
    model = LinearModel.load(spark, _save_model(spark, data_dir))
    return model.terms(spark).select("term", "weight", "fill_value")


def linear_regression_collinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model with collinear regressors on the complete cases of the 2016 sales."""
    sales = fill_defaults(load_sales(spark, data_dir, 2016))
    model = fit_linear(
        drop_incomplete_rows(sales, [LOGERROR, *NUMERIC_COLUMNS]),
        LOGERROR,
        NUMERIC_COLUMNS,
    )
    return model.terms(spark).drop("fill_value")


def score_all_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every 2017 parcel, sold or not, with the saved 2016 model and save the predictions."""
    model = LinearModel.load(spark, _save_model(spark, data_dir))
    scores = score_parcels(model, load(spark, data_dir, "properties_2017"))
    return store(scores, work_path(spark, "scores.parquet"))


def refresh_parcel_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a predictions table from the 2016 parcels, then merge in the 2017 snapshot."""
    model_path = _save_model(spark, data_dir)
    scores_path = work_path(spark, "scores")
    refresh_scores(
        spark, model_path, table_path(data_dir, "properties_2016"), 2016, scores_path
    )
    return refresh_scores(
        spark, model_path, table_path(data_dir, "properties_2017"), 2017, scores_path
    )


def regression_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-city models on the 2016 sales, save them as a table and return training metrics."""
    return _save_city_models(spark, data_dir).select(CITY, "train_rows", "rmse", "r2")


def city_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term weights of each per-city model, for comparison across cities."""
    weights_expr = "map_concat(map('intercept', intercept), weights)"
    fitted_models = _save_city_models(spark, data_dir).where("intercept IS NOT NULL")
    return fitted_models.selectExpr(CITY, f"explode({weights_expr}) AS (term, weight)")


def _save_model(spark: SparkSession, data_dir: str) -> str:
    path = work_path(spark, "model.json")
    fit_logerror(load_sales(spark, data_dir, 2016)).save(spark, path)
    return path


def _save_city_models(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = load_sales(spark, data_dir, 2016)
    models = fit_by_group(sales, LOGERROR, REGRESSORS, CITY, min_rows=30)
    return store(models, work_path(spark, "city-models.parquet"))
