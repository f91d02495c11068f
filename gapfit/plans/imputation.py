"""Impute missing building quality values and evaluate imputation accuracy."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfit.functions.sql import quote, with_expressions
from gapfit.operators.columns import existing_columns, select_existing
from gapfit.operators.draws import fill_weighted
from gapfit.operators.fills import learn_means
from gapfit.operators.metrics import confusion_matrix
from gapfit.operators.rows import number_duplicates, split_by_null
from gapfit.operators.sampling import mark_holdout, sample_fraction
from gapfit.operators.trees import DecisionTree, fit_tree
from gapfit.plans.housing import SALE_KEY, join_sales, read_files, with_sale_key
from gapfit.presets import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    SALE_OUTCOME_COLUMNS,
    PARCEL_ID,
    BUILDING_QUALITY,
)
from gapfit.session import run_concurrently
from gapfit.sources.workspace import store


def sampled_tree_training(
    spark: SparkSession,
    path: str,
    target: str = BUILDING_QUALITY,
    fraction: float = 0.01,
) -> DataFrame:
    """Train a decision tree on a sample, with coarse bins for speed, and score that sample.

    `path` contains parcels or joined sales. Sales of the same parcel are sampled independently.
    """
    (df,) = read_files(spark, path)
    labelled_df, _ = split_by_null(_select_model_columns(df, target), target)
    if existing_columns(df, SALE_OUTCOME_COLUMNS):
        numbered_df = number_duplicates(labelled_df, "copy_no")
    else:
        numbered_df = labelled_df.withColumn("copy_no", F.lit(0))
    sample = sample_fraction(numbered_df, fraction, [PARCEL_ID, "copy_no"])
    return _predict_sample(df, sample, target, max_bins=10)


def sampled_tree_imputation(
    spark: SparkSession,
    path: str,
    transactions: str | None = None,
    target: str = BUILDING_QUALITY,
    fraction: float = 0.1,
) -> DataFrame:
    """Sample sales, train a tree on the labelled rows and predict `target` for the whole sample.

    `path` contains joined sales, or parcels if `transactions` is given as a separate file.
    """
    if transactions is None:
        sales = _select_model_columns(*read_files(spark, path), target)
        return _predict_sample(sales, sample_fraction(sales, fraction), target)
    parcels, transactions_df = read_files(spark, path, transactions)
    sales = store(
        join_sales(
            with_sale_key(transactions_df.select(PARCEL_ID)),
            _select_model_columns(parcels, target),
        )
    )
    return _predict_sample(sales, sample_fraction(sales, fraction, [SALE_KEY]), target)


def fill_category(
    spark: SparkSession, path: str, output: str, target: str = BUILDING_QUALITY
) -> DataFrame:
    """Impute `target` and write the parcels to `output` as Parquet, with other columns unchanged.

    Returns each parcel's original, ``predicted`` and ``filled`` value.
    """
    (parcels,) = read_files(spark, path)
    tree = fit_tree(
        parcels,
        target,
        existing_columns(parcels, CATEGORICAL_COLUMNS),
        existing_columns(parcels, NUMERIC_COLUMNS),
    )
    tree.fill(parcels, target).write.parquet(output)
    filled_sql = f"coalesce({quote(target)}, predicted) AS filled"
    return tree.transform(parcels).selectExpr(
        PARCEL_ID, quote(target), "predicted", filled_sql
    )


def evaluate_tree(
    tree: DecisionTree,
    train: DataFrame,
    test: DataFrame,
    target: str = BUILDING_QUALITY,
) -> DataFrame:
    """Return the tree's confusion matrix for each ``cohort`` of labelled parcels.

    The cohorts are ``training`` and, for `test` parcels, ``returning`` and ``new``.
    """

    def score_labelled(parcels: DataFrame) -> DataFrame:
        labelled_df, _ = split_by_null(parcels, target)
        return tree.transform(labelled_df).select(PARCEL_ID, quote(target), "predicted")

    train_predictions = score_labelled(train)
    returning_lookup = train_predictions.select(
        PARCEL_ID, F.lit("returning").alias("cohort")
    )
    cohorts_df = train_predictions.withColumn("cohort", F.lit("training")).unionByName(
        score_labelled(test)
        .join(returning_lookup, PARCEL_ID, "left")
        .fillna({"cohort": "new"})
    )
    return confusion_matrix(cohorts_df, target, "predicted", by=["cohort"])


def compare_category_fills(
    parcels: DataFrame, target: str = BUILDING_QUALITY, holdout_fraction: float = 0.1
) -> DataFrame:
    """Compare decision tree and weighted random imputation on a masked holdout set.

    Returns every labelled parcel with ``is_hidden``, ``tree_value``, ``drawn_value`` and each
    method's holdout accuracy. Neither method is fitted on the holdout rows.
    """
    labelled_df, _ = split_by_null(parcels, target)
    split_df = mark_holdout(
        labelled_df, [PARCEL_ID], holdout_fraction, name="is_hidden"
    )
    masked_df = with_expressions(
        split_df, {"drawn_value": f"IF(is_hidden, NULL, {quote(target)})"}
    )
    tree, imputed_df = run_concurrently(
        parcels.sparkSession,
        partial(
            fit_tree,
            split_df.where("NOT is_hidden"),
            target,
            CATEGORICAL_COLUMNS,
            NUMERIC_COLUMNS,
        ),
        partial(fill_weighted, masked_df, ["drawn_value"], [PARCEL_ID]),
    )
    predictions = tree.transform(imputed_df, "tree_value").selectExpr(
        PARCEL_ID,
        quote(target),
        "is_hidden",
        "tree_value",
        "IF(is_hidden, drawn_value, NULL) AS drawn_value",
    )
    tree_accuracy, draw_accuracy = (
        predictions.where("is_hidden")
        .selectExpr(f"avg(INT({prediction_col} <=> {quote(target)}))")
        .scalar()
        for prediction_col in ("tree_value", "drawn_value")
    )
    return predictions.withColumns(
        {"tree_accuracy": tree_accuracy, "draw_accuracy": draw_accuracy}
    )


def _select_model_columns(df: DataFrame, target: str) -> DataFrame:
    """Select the key, target and feature columns, which exclude the sale outcome columns."""
    return select_existing(
        df, [PARCEL_ID, target, *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS]
    )


def _predict_sample(
    population: DataFrame, sample: DataFrame, target: str, max_bins: int = 32
) -> DataFrame:
    """Train on a sample and score it, imputing numeric features with the population means."""
    sample_df, means = run_concurrently(
        sample.sparkSession,
        partial(store, _select_model_columns(sample, target)),
        partial(learn_means, population, NUMERIC_COLUMNS),
    )
    categorical_cols = existing_columns(sample_df, CATEGORICAL_COLUMNS)
    numeric_cols = existing_columns(sample_df, NUMERIC_COLUMNS)
    tree = fit_tree(
        sample_df,
        target,
        categorical_cols,
        numeric_cols,
        max_bins=max_bins,
        means=means,
    )
    return tree.transform(sample_df).select(PARCEL_ID, quote(target), "predicted")
