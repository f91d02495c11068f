"""Shared steps for the house-sale jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gapfit import presets
from gapfit.functions.randomness import key_hash
from gapfit.operators.columns import (
    derive_columns,
    drop_columns,
    matching_columns,
    existing_columns,
    resolve_column_names,
)
from gapfit.operators.fills import fill_constants, fill_flags
from gapfit.operators.joins import join_on_key
from gapfit.operators.metrics import with_residual
from gapfit.operators.regression import LinearModel, fit_linear
from gapfit.operators.rows import number_duplicates
from gapfit.presets import LOGERROR, PARCEL_ID
from gapfit.session import run_concurrently
from gapfit.sources.tables import find_table, read_table
from gapfit.sources.workspace import store

SALE_KEY = "_sale_key"


def join_sales(transactions: DataFrame, properties: DataFrame) -> DataFrame:
    """Join transactions to their parcel attributes, returning one row per matched transaction."""
    return join_on_key(transactions, properties, PARCEL_ID)


def read_files(spark: SparkSession, *paths: str) -> list[DataFrame]:
    """Read CSV or Parquet files of parcels or sales, inferring their schemas concurrently.

    A numeric column is inferred as string if it is empty or contains lowercase NaN. Affected label
    and regressor columns are cast to double so that their missing values are detected. Model
    column names are matched case-insensitively.
    """

    def read_file(path: str) -> DataFrame:
        df, numeric_cols = read_table(spark, path), (LOGERROR, *presets.REGRESSORS)
        names = [*presets.MODEL_COLUMNS, *presets.SALE_OUTCOME_COLUMNS, *numeric_cols]
        df = df.withColumnsRenamed(
            {
                old: new
                for old, new in zip(resolve_column_names(df, names), names)
                if old != new
            }
        )
        cols_to_cast = [
            name
            for name, dtype in df.dtypes
            if dtype == "string" and name in numeric_cols
        ]
        return (
            derive_columns(df, casts=dict.fromkeys(cols_to_cast, "double"))
            if cols_to_cast
            else df
        )

    return run_concurrently(spark, *(partial(read_file, path) for path in paths))


def read_sales(
    spark: SparkSession,
    properties_path: str,
    transactions_path: str,
    keyed: bool = False,
) -> DataFrame:
    """Read and join a period's transactions and properties, adding `SALE_KEY` if `keyed`."""
    transactions, properties = read_files(spark, transactions_path, properties_path)
    return join_sales(
        with_sale_key(transactions) if keyed else transactions, properties
    )


def read_year(
    spark: SparkSession, folder: str, year: int, keyed: bool = False
) -> DataFrame:
    """Read and join the ``properties_<year>`` and ``transactions_<year>`` files in `folder`.

    The transactions file may also be named ``train_<year>``.
    """
    properties_path = find_table(spark, folder, f"properties_{year}")
    transactions_path = find_table(
        spark, folder, f"transactions_{year}", f"train_{year}"
    )
    return read_sales(spark, properties_path, transactions_path, keyed)


def fill_defaults(df: DataFrame) -> DataFrame:
    """Fill missing flags and counts that have a known default: false, 0 or 1."""
    return fill_constants(
        fill_flags(df, presets.DEFAULT_FALSE_COLUMNS), presets.DEFAULT_FILL_VALUES
    )


def clean_housing_data(df: DataFrame) -> DataFrame:
    """Fill default values and drop the columns that are known to be sparse."""
    return drop_columns(fill_defaults(df), presets.SPARSE_COLUMNS)


def code_columns(df: DataFrame) -> list[str]:
    """Return the category code columns: those with "id" in their name, except the parcel ID."""
    return matching_columns(df, contains="id", exclude=[PARCEL_ID])


def with_sale_key(sales: DataFrame) -> DataFrame:
    """Add the surrogate key `SALE_KEY` so that even duplicate sales get independent random draws.

    This requires a shuffle, so apply it to the narrow transactions table before the join.
    """
    if SALE_KEY in sales.columns:
        return sales
    numbered_df = number_duplicates(sales, SALE_KEY)
    return store(
        derive_columns(
            numbered_df, {SALE_KEY: key_hash(numbered_df, numbered_df.columns)}
        )
    )


def fit_logerror(sales: DataFrame) -> LinearModel:
    """Fit logerror on the available regressors, imputing missing values with the mean."""
    return fit_linear(sales, LOGERROR, existing_columns(sales, presets.REGRESSORS))


def score_parcels(model: LinearModel, properties: DataFrame) -> DataFrame:
    """Return each parcel's ID and ``prediction``."""
    return model.transform(properties).select(PARCEL_ID, "prediction")


def score_sales(transactions: DataFrame, parcel_scores: DataFrame) -> DataFrame:
    """Join each transaction to its parcel's ``prediction`` and append the ``residual``.

    Scoring the parcels first means the join carries one column instead of every regressor.
    """
    return with_residual(join_sales(transactions, parcel_scores), LOGERROR)
