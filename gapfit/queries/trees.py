"""Queries that impute missing categorical values with decision trees."""

from pyspark.sql import DataFrame, SparkSession

from gapfit.operators.columns import select_existing
from gapfit.operators.trees import DecisionTree, fill_with_trees, fit_tree
from gapfit.plans import imputation
from gapfit.presets import (
    CATEGORICAL_COLUMNS,
    MODEL_COLUMNS,
    NUMERIC_COLUMNS,
    PARCEL_ID,
    BUILDING_QUALITY,
)
from gapfit.sources.tables import load, table_path
from gapfit.sources.workspace import work_path


def decision_tree_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the building quality tree on all labelled 2016 parcels and return its nodes."""
    tree = fit_tree(
        load(spark, data_dir, "properties_2016"),
        BUILDING_QUALITY,
        CATEGORICAL_COLUMNS,
        NUMERIC_COLUMNS,
    )
    return tree.table(spark).selectExpr(
        "node_no",
        "feature",
        "threshold",
        "INT(code) AS code",
        "row_count",
        "predicted",
        "gini",
    )


def fill_decision_tree(
    spark: SparkSession, data_dir: str, column: str = BUILDING_QUALITY
) -> DataFrame:
    """Write 2017 parcels with `column` imputed; return original, predicted and imputed values."""
    input_path = table_path(data_dir, "properties_2017")
    output_path = work_path(spark, "filled.parquet")
    return imputation.fill_category(spark, input_path, output_path, column)


def evaluate_saved_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved 2016 quality tree's confusion matrices on the 2016 and 2017 parcels."""
    train_df = load(spark, data_dir, "properties_2016")
    model_path = work_path(spark, "tree.json")
    fit_tree(train_df, BUILDING_QUALITY, CATEGORICAL_COLUMNS, NUMERIC_COLUMNS).save(
        spark, model_path
    )
    test_df = load(spark, data_dir, "properties_2017")
    return imputation.evaluate_tree(
        DecisionTree.load(spark, model_path), train_df, test_df
    )


def fill_categories_sequentially(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the six 2017 categorical columns in order, using earlier imputations as features."""
    parcels = select_existing(load(spark, data_dir, "properties_2017"), MODEL_COLUMNS)
    return fill_with_trees(
        parcels, CATEGORICAL_COLUMNS, CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
    ).select(PARCEL_ID, *CATEGORICAL_COLUMNS)


def sampled_tree_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the quality tree on a 1% sample of the 2016 parcels as a quick check."""
    return imputation.sampled_tree_training(
        spark, table_path(data_dir, "properties_2016")
    )


def sampled_tree_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute building quality in a 10% sample of 2017 sales with a tree trained on that sample."""
    properties_path = table_path(data_dir, "properties_2017")
    transactions_path = table_path(data_dir, "transactions_2017")
    return imputation.sampled_tree_imputation(spark, properties_path, transactions_path)


def compare_category_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tree and weighted random imputation on a 10% holdout of the 2017 quality labels."""
    parcels = select_existing(load(spark, data_dir, "properties_2017"), MODEL_COLUMNS)
    return imputation.compare_category_fills(parcels)
