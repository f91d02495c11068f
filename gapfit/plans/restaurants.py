"""Estimate restaurant revenue from site scores, with and without categorical features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gapfit.operators.columns import (
    matching_columns,
    existing_columns,
    resolve_column_names,
)
from gapfit.operators.validation import compare_feature_sets
from gapfit.sources.tables import read_table


def compare_revenue_models(
    spark: SparkSession,
    path: str,
    key: str = "Id",
    label: str = "revenue",
    numeric_prefix: str = "P",
    categorical: Sequence[str] = ("Type", "City Group"),
) -> DataFrame:
    """Compare revenue models with and without categorical features on the same 90/10 split.

    Numeric features are the columns whose name starts with `numeric_prefix`. The defaults match
    the source CSV files. Column names are case-insensitive, and the key column is optional.
    """
    restaurants = read_table(spark, path)
    key, label, *categorical = resolve_column_names(
        restaurants, [key, label, *categorical]
    )
    numeric = matching_columns(
        restaurants, prefix=numeric_prefix, exclude=[key, label, *categorical]
    )
    feature_sets = {"numeric": (numeric, ()), "mixed": (numeric, categorical)}
    keys = existing_columns(restaurants, [key]) or None
    comparison_df = compare_feature_sets(restaurants, label, feature_sets, keys)
    return comparison_df.drop(
        *(name for name in restaurants.columns if name not in (key, label))
    )
