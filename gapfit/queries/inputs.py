"""Shared query inputs, as DataFrames and as DuckDB SQL."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gapfit.plans.housing import join_sales, with_sale_key
from gapfit.presets import DEFAULT_FILL_VALUES, PARCEL_ID, SPARSE_COLUMNS
from gapfit.sources.tables import PROPERTIES_SCHEMA, load

PROPERTY_TYPES = dict(column.split() for column in PROPERTIES_SCHEMA.split(","))
CODE_COLUMNS = [name for name in PROPERTY_TYPES if "id" in name and name != PARCEL_ID]


def load_sales(
    spark: SparkSession, data_dir: str, year: int, keyed: bool = False
) -> DataFrame:
    """Join a year's transactions to its parcels, applying `with_sale_key` first if `keyed`."""
    transactions = load(spark, data_dir, f"transactions_{year}")
    transactions = with_sale_key(transactions) if keyed else transactions
    return join_sales(transactions, load(spark, data_dir, f"properties_{year}"))


def sales_sql(year: int) -> str:
    """Build DuckDB SQL that joins a year's transactions to its parcels."""
    return (
        f"(SELECT * FROM transactions_{year} JOIN properties_{year} USING (parcelid))"
    )


def cleaned_sql(table: str) -> str:
    """Build DuckDB SQL that fills default values and drops sparse columns."""
    defaults = ", ".join(
        f"coalesce({name}, {value}) AS {name}"
        for name, value in DEFAULT_FILL_VALUES.items()
    )
    return f"""(
        SELECT * EXCLUDE ({", ".join(SPARSE_COLUMNS)})
            REPLACE (coalesce(fireplaceflag, false) AS fireplaceflag, {defaults})
        FROM {table}
    )"""


def unpivot_sql(table: str, columns: Iterable[str], sql_type: str) -> str:
    """Build DuckDB SQL that unpivots to ``(parcelid, column_name, value)`` rows, keeping nulls."""
    selects = (
        f"SELECT parcelid, '{name}' AS column_name, {name}::{sql_type} AS value FROM {table}"
        for name in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def known_sql(name: str) -> str:
    """Build DuckDB SQL that converts NaN to null in a parcel or sales column."""
    is_double = name == "logerror" or PROPERTY_TYPES.get(name) == "double"
    return f"if(isnan({name}), NULL, {name})" if is_double else name


def mean_sql(name: str, window: str = "") -> str:
    """Build DuckDB SQL for a parcel column's mean, truncated for integer columns."""
    mean = f"avg({known_sql(name)}) {window}"
    return mean if PROPERTY_TYPES[name] == "double" else f"trunc({mean})::INT"
