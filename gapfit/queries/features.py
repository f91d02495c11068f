"""Encode categorical columns as indexes and feature vectors."""

from pyspark.sql import DataFrame, SparkSession

from gapfit.operators import encoding
from gapfit.operators.columns import select_existing
from gapfit.operators.fills import fill_mean, fill_sentinel
from gapfit.presets import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    PARCEL_ID,
    BUILDING_QUALITY,
    RESTAURANT_ID,
    RESTAURANT_CATEGORICAL_COLUMNS,
)
from gapfit.queries.fills import FILL_MEAN_SQL
from gapfit.queries.inputs import unpivot_sql
from gapfit.session import run_concurrently
from gapfit.sources.tables import load

CODE_FEATURES = [name for name in CATEGORICAL_COLUMNS if name != BUILDING_QUALITY]


def string_index_mapping_sql(table: str, column: str, index_column: str) -> str:
    """Build DuckDB SQL that indexes a column's values from 0 by descending frequency."""
    return f"""(
        SELECT {column},
            (row_number() OVER (ORDER BY count(*) DESC, {column}::VARCHAR) - 1)::INT AS {index_column}
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}
    )"""


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the zoning labels and zip codes of the 2017 parcels by descending frequency."""
    index_columns = {"propertyzoningdesc": "zoning_index", "regionidzip": "zip_index"}
    parcels = load(spark, data_dir, "properties_2017").select(PARCEL_ID, *index_columns)
    labels = encoding.learn_labels(parcels, list(index_columns))
    for column, index_column in index_columns.items():
        parcels = encoding.index_labels(parcels, labels, column, index_column)
    return parcels.select(
        PARCEL_ID, *(name for pair in index_columns.items() for name in pair)
    )


STRING_INDEX_SQL = f"""
    SELECT parcelid, propertyzoningdesc, zoning_index, regionidzip, zip_index
    FROM properties_2017
    LEFT JOIN {string_index_mapping_sql("properties_2017", "propertyzoningdesc", "zoning_index")}
        USING (propertyzoningdesc)
    LEFT JOIN {string_index_mapping_sql("properties_2017", "regionidzip", "zip_index")} USING (regionidzip)
"""


def one_hot_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index and one-hot encode each restaurant's type and city group."""
    restaurants = load(spark, data_dir, "restaurants").select(
        RESTAURANT_ID, *RESTAURANT_CATEGORICAL_COLUMNS
    )
    labels = encoding.learn_labels(restaurants, RESTAURANT_CATEGORICAL_COLUMNS)
    for column, prefix in (("restaurant_type", "type"), ("city_group", "group")):
        restaurants = encoding.one_hot_labels(
            restaurants, labels, column, f"{prefix}_index", f"{prefix}_vector"
        )
    return restaurants.drop(*RESTAURANT_CATEGORICAL_COLUMNS)


def _one_hot_sql(column: str, prefix: str) -> str:
    return f"""(
        SELECT {column}, {prefix}_index,
            list_transform(range(width), lambda i: (i = {prefix}_index)::DOUBLE) AS {prefix}_vector
        FROM (
            SELECT *, count(*) OVER () - 1 AS width
            FROM {string_index_mapping_sql("restaurants", column, f"{prefix}_index")}
        )
    )"""


ONE_HOT_INDEXED_SQL = f"""
    SELECT restaurant_id, type_index, type_vector, group_index, group_vector
    FROM restaurants
    LEFT JOIN {_one_hot_sql("restaurant_type", "type")} USING (restaurant_type)
    LEFT JOIN {_one_hot_sql("city_group", "group")} USING (city_group)
"""


def one_hot_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the 2017 category codes to one-hot positions, using vector widths fitted on 2016."""
    train_df, test_df = (
        fill_sentinel(load(spark, data_dir, table), CODE_FEATURES)
        for table in ("properties_2016", "properties_2017")
    )
    return encoding.one_hot_codes(
        test_df, encoding.learn_code_widths(train_df, CODE_FEATURES), [PARCEL_ID]
    )


ONE_HOT_CODES_SQL = f"""
    SELECT parcelid, column_name, coalesce(value, 404) AS code, width,
        CASE WHEN code BETWEEN 0 AND width - 1 THEN code END AS hot_position,
        code BETWEEN 0 AND width AS is_valid
    FROM {unpivot_sql("properties_2017", CODE_FEATURES, "INT")}
    JOIN (
        SELECT column_name, max(coalesce(value, 404)) AS width
        FROM {unpivot_sql("properties_2016", CODE_FEATURES, "INT")} GROUP BY column_name
    ) USING (column_name)
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a sparse vector per 2017 parcel: one-hot codes, then mean-imputed numeric features."""
    columns = [PARCEL_ID, *CODE_FEATURES, *NUMERIC_COLUMNS]
    parcels = select_existing(load(spark, data_dir, "properties_2017"), columns)
    sentinel_filled_df = fill_sentinel(parcels, CODE_FEATURES)
    imputed_df, widths = run_concurrently(
        spark,
        lambda: fill_mean(sentinel_filled_df, NUMERIC_COLUMNS),
        lambda: encoding.learn_code_widths(sentinel_filled_df, CODE_FEATURES),
    )
    vectors = encoding.assemble_features(imputed_df, widths, NUMERIC_COLUMNS)
    return vectors.select(PARCEL_ID, "vector_size", "positions", "entries")


ASSEMBLE_FEATURES_SQL = f"""
    WITH codes AS (
        SELECT parcelid, column_name, coalesce(value, 404) AS code
        FROM {unpivot_sql("properties_2017", CODE_FEATURES, "INT")}
    ), blocks AS (
        SELECT column_name, width, sum(width) OVER () AS vector_size,
            sum(width) OVER (ORDER BY list_position({[*CODE_FEATURES, *NUMERIC_COLUMNS]}, column_name))
                - width AS first
        FROM (
            SELECT column_name, max(code) AS width FROM codes GROUP BY column_name
            UNION ALL SELECT unnest({list(NUMERIC_COLUMNS)}), 1
        )
    ), placed AS (
        SELECT parcelid, vector_size, (first + code)::INT AS place, entry,
            entry <> 0 AND code BETWEEN 0 AND width - 1 AS is_set
        FROM (
            SELECT *, 1.0::DOUBLE AS entry FROM codes
            UNION ALL
            SELECT parcelid, column_name, 0, coalesce(value, 0)
            FROM {unpivot_sql(f"({FILL_MEAN_SQL})", NUMERIC_COLUMNS, "DOUBLE")}
        ) JOIN blocks USING (column_name)
    )
    SELECT parcelid, min(vector_size)::INT AS vector_size,
        coalesce(list(place ORDER BY place) FILTER (is_set), []) AS positions,
        coalesce(list(entry ORDER BY place) FILTER (is_set), []) AS entries
    FROM placed GROUP BY parcelid
"""
