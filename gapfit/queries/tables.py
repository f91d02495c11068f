"""Queries that join, project, split and sample the input tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gapfit import presets
from gapfit.operators import joins, rows, sampling
from gapfit.operators.columns import (
    derive_columns,
    drop_columns,
    matching_columns,
    select_existing,
)
from gapfit.plans.housing import clean_housing_data, code_columns
from gapfit.presets import (
    OPAQUE_CODE_COLUMNS,
    SALE_OUTCOME_COLUMNS,
    PARCEL_ID,
    BUILDING_QUALITY,
    RESTAURANT_ID,
    REVENUE,
    SPARSE_COLUMNS,
)
from gapfit.queries.inputs import (
    PROPERTY_TYPES,
    cleaned_sql,
    known_sql,
    load_sales,
    sales_sql,
)
from gapfit.session import run_concurrently
from gapfit.sources.tables import load
from gapfit.sources.workspace import store, work_path


def join_on_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the 2016 transactions to their parcel attributes."""
    return load_sales(spark, data_dir, 2016)


JOIN_ON_KEY_SQL = f"SELECT * FROM {sales_sql(2016)}"


def join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched rows, unmatched rows and duplicate keys in each year's parcel join."""
    audit_2016, audit_2017 = (
        joins.join_audit(
            load(spark, data_dir, f"transactions_{year}"),
            load(spark, data_dir, f"properties_{year}"),
            PARCEL_ID,
        ).selectExpr(f"{year} AS file_year", "*")
        for year in (2016, 2017)
    )
    return audit_2016.union(audit_2017).withColumnsRenamed(
        {
            "entity_rows": "property_rows",
            "observation_rows": "transaction_rows",
            "matched_keys": "sold_parcels",
            "repeated_keys": "resold_parcels",
            "max_rows_per_key": "max_rows_per_parcel",
        }
    )


JOIN_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT {year} AS file_year,
        (SELECT count(*) FROM properties_{year}) AS property_rows,
        (SELECT count(*) FROM transactions_{year}) AS transaction_rows,
        (SELECT count(*) FROM transactions_{year} WHERE parcelid IS NULL) AS null_key_rows,
        (
            SELECT count(parcelid)
            FROM transactions_{year} ANTI JOIN properties_{year} USING (parcelid)
        ) AS unmatched_rows,
        coalesce(sum(sales), 0)::BIGINT AS joined_rows,
        count(*) AS sold_parcels,
        count(*) FILTER (sales > 1) AS resold_parcels,
        coalesce(max(sales), 0) AS max_rows_per_parcel
    FROM (SELECT count(*) AS sales FROM {sales_sql(year)} GROUP BY parcelid)
    """ for year in (2016, 2017))


def replace_column_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2016 parcels that still exist in 2017, with their 2017 tax amount."""
    parcels_2016, parcels_2017 = (
        load(spark, data_dir, f"properties_{year}") for year in (2016, 2017)
    )
    return joins.replace_column_by_key(
        parcels_2016, parcels_2017, "taxamount", PARCEL_ID
    )


REPLACE_COLUMN_BY_KEY_SQL = """
    SELECT older.* REPLACE (newer.taxamount AS taxamount)
    FROM properties_2016 older JOIN properties_2017 newer USING (parcelid)
"""


def row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a stable surrogate key to the 2016 transactions, which have no natural key."""
    return rows.with_row_id(load(spark, data_dir, "transactions_2016"))


def select_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key, categorical codes and regressors used by the models from the 2017 parcels."""
    parcels = drop_columns(
        load(spark, data_dir, "properties_2017"),
        SPARSE_COLUMNS,
        OPAQUE_CODE_COLUMNS,
        SALE_OUTCOME_COLUMNS,
    )
    model_columns = [
        PARCEL_ID,
        *presets.CATEGORICAL_COLUMNS,
        *code_columns(parcels),
        *presets.REGRESSORS,
    ]
    return select_existing(parcels, model_columns)


SELECT_MODEL_COLUMNS_SQL = f"""
    SELECT parcelid, {", ".join(presets.CATEGORICAL_COLUMNS + presets.NUMERIC_COLUMNS)} FROM properties_2017
"""


def select_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each restaurant's site scores by column name prefix."""
    restaurants = load(spark, data_dir, "restaurants")
    return select_existing(
        restaurants, [RESTAURANT_ID, *matching_columns(restaurants, prefix="p")]
    )


SELECT_BY_PATTERN_SQL = "SELECT restaurant_id, COLUMNS('^p') FROM restaurants"


def derive_cast_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimate-to-price ratio, building age and living area for each 2016 sale."""
    derived_df = derive_columns(
        load_sales(spark, data_dir, 2016),
        {
            "estimate_ratio": "exp(logerror)",
            "age_at_sale": "year(transactiondate) - yearbuilt",
        },
        casts={"finishedsquarefeet12": "double"},
        renames={"finishedsquarefeet12": "living_area"},
    )
    return derived_df.select(PARCEL_ID, "estimate_ratio", "age_at_sale", "living_area")


DERIVE_CAST_RENAME_SQL = f"""
    SELECT parcelid, exp(logerror) AS estimate_ratio,
        year(transactiondate) - yearbuilt AS age_at_sale,
        finishedsquarefeet12::DOUBLE AS living_area
    FROM {sales_sql(2016)}
"""


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 joined sales of 2016, ordered by parcel ID and outcome columns."""
    return rows.preview(
        load_sales(spark, data_dir, 2016), [PARCEL_ID, *SALE_OUTCOME_COLUMNS]
    )


PREVIEW_SQL = f"""
    SELECT * FROM {sales_sql(2016)}
    ORDER BY parcelid, logerror NULLS FIRST, transactiondate NULLS FIRST LIMIT 20
"""


def split_by_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write parcels with and without a building quality to two tables and return their union."""
    parcels = drop_columns(
        load(spark, data_dir, "properties_2017"), OPAQUE_CODE_COLUMNS
    )
    non_null_df, null_df = rows.split_by_null(parcels, BUILDING_QUALITY)
    return _write_splits(spark, "side", known=non_null_df, missing=null_df).select(
        PARCEL_ID, BUILDING_QUALITY, "side"
    )


SPLIT_BY_NULL_SQL = """
    SELECT parcelid, buildingqualitytypeid,
        CASE WHEN buildingqualitytypeid IS NULL THEN 'missing' ELSE 'known' END AS side
    FROM properties_2017
"""


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete 2017 parcel rows after filling defaults and dropping sparse columns."""
    return rows.drop_incomplete_rows(
        clean_housing_data(load(spark, data_dir, "properties_2017"))
    )


DROP_INCOMPLETE_ROWS_SQL = (
    f"SELECT * FROM {cleaned_sql('properties_2017')} WHERE "
    + " AND ".join(
        f"{known_sql(name)} IS NOT NULL"
        for name in PROPERTY_TYPES
        if name not in SPARSE_COLUMNS
    )
)


def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of the 2017 parcels."""
    return sampling.sample_fraction(
        load(spark, data_dir, "properties_2017"), 0.1, [PARCEL_ID]
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 90/10 split of the restaurants to two tables and return their union."""
    train_df, test_df = sampling.train_test_split(
        load(spark, data_dir, "restaurants"), [RESTAURANT_ID]
    )
    splits_df = _write_splits(spark, "split_name", train=train_df, test=test_df)
    return splits_df.select(RESTAURANT_ID, REVENUE, "split_name")


def _write_splits(
    spark: SparkSession, split_column: str, **splits: DataFrame
) -> DataFrame:
    """Write two splits to separate tables and return their union, tagged with the split name."""

    def write_split(name: str) -> DataFrame:
        split_df = store(splits[name], work_path(spark, f"{name}.parquet"))
        return split_df.selectExpr("*", f"'{name}' AS {split_column}")

    first_df, second_df = run_concurrently(
        spark, *(partial(write_split, name) for name in splits)
    )
    return first_df.union(second_df)
