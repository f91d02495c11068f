"""Regression models for restaurant revenue."""

from pyspark.sql import DataFrame, SparkSession

from gapfit.operators import validation
from gapfit.operators.regression import fit_linear
from gapfit.plans.restaurants import compare_revenue_models
from gapfit.presets import (
    RESTAURANT_ID,
    RESTAURANT_CATEGORICAL_COLUMNS,
    REVENUE,
    SITE_SCORE_COLUMNS,
)
from gapfit.sources.tables import load, table_path


def linear_regression_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress revenue on the site scores and two one-hot encoded columns, and return the weights."""
    restaurants = load(spark, data_dir, "restaurants")
    model = fit_linear(
        restaurants, REVENUE, SITE_SCORE_COLUMNS, RESTAURANT_CATEGORICAL_COLUMNS
    )
    return model.terms(spark).select("term", "weight")


def holdout_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a revenue model on 90% of the restaurants and evaluate it on the 10% holdout set."""
    restaurants = load(spark, data_dir, "restaurants")
    predictions = validation.holdout_regression(
        restaurants,
        REVENUE,
        SITE_SCORE_COLUMNS,
        RESTAURANT_CATEGORICAL_COLUMNS,
        keys=[RESTAURANT_ID],
    )
    return predictions.select(
        RESTAURANT_ID, REVENUE, "is_test", "prediction", "test_rmse"
    )


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout predictions and errors of models with and without categorical features."""
    path = table_path(data_dir, "restaurants")
    return compare_revenue_models(
        spark, path, RESTAURANT_ID, REVENUE, "p", RESTAURANT_CATEGORICAL_COLUMNS
    )


def cross_validated_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's out-of-fold prediction from 10-fold cross-validation."""
    restaurants = load(spark, data_dir, "restaurants")
    predictions = validation.cross_validate(
        restaurants, REVENUE, SITE_SCORE_COLUMNS, [RESTAURANT_ID], folds=10
    )
    return predictions.select(
        RESTAURANT_ID, REVENUE, "fold_no", "prediction", "fold_rmse"
    )


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rank ten site scores for the revenue model by forward selection."""
    restaurants = load(spark, data_dir, "restaurants")
    selected_features = validation.forward_selection(
        restaurants, REVENUE, SITE_SCORE_COLUMNS, steps=10
    )
    return selected_features.withColumnRenamed("step_no", "round_no")
