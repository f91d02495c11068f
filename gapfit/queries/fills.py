"""Drop sparse columns and impute missing values with constants, means and weighted sampling."""

from pyspark.sql import DataFrame, SparkSession

from gapfit.functions.sql import array_literal
from gapfit.operators import fills, profiling
from gapfit.operators.columns import select_existing
from gapfit.operators.draws import fill_weighted
from gapfit.operators.fill_statistics import FillStatistics
from gapfit.plans import housing
from gapfit.presets import (
    CATEGORICAL_COLUMNS,
    DEFAULT_FILL_VALUES,
    DEFAULT_FALSE_COLUMNS,
    MODEL_COLUMNS,
    NUMERIC_COLUMNS,
    PARCEL_ID,
    TEXT_CATEGORICAL_COLUMNS,
)
from gapfit.queries.inputs import (
    PROPERTY_TYPES,
    unpivot_sql,
    known_sql,
    load_sales,
    mean_sql,
    sales_sql,
)
from gapfit.sources.tables import load
from gapfit.sources.workspace import store, work_path


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the 2017 parcels without columns that are over 60% null, and list the retained columns."""
    pruned_df = profiling.drop_sparse_columns(load(spark, data_dir, "properties_2017"))
    saved_df = store(pruned_df, work_path(spark, "narrowed.parquet"))
    position_expr = (
        f"INT(array_position({array_literal(saved_df.columns, 'string')}, column_name))"
    )
    counts = profiling.null_counts(saved_df)
    return counts.selectExpr(
        "column_name", f"{position_expr} AS column_no", "non_null_count"
    )


DROP_SPARSE_COLUMNS_SQL = f"""
    SELECT column_name,
        row_number() OVER (ORDER BY list_position({list(PROPERTY_TYPES)}, column_name))::INT
            AS column_no,
        count(value) AS non_null_count
    FROM {unpivot_sql("properties_2017", PROPERTY_TYPES, "VARCHAR")}
    GROUP BY column_name HAVING 5 * count_if(value IS NULL) <= 3 * count(*)
"""


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill defaults in the 2017 flag and count columns where null means false, zero or one.

    The delinquency flag is a string and is left unchanged; ``is_delinquent`` is its boolean form.
    """
    parcels = housing.fill_defaults(load(spark, data_dir, "properties_2017"))
    delinquency_expr = "taxdelinquencyflag AS is_delinquent"
    flags = parcels.selectExpr(
        PARCEL_ID, *DEFAULT_FALSE_COLUMNS, delinquency_expr, *DEFAULT_FILL_VALUES
    )
    return fills.fill_flags(flags, ["is_delinquent"], true_values=["Y"])


FILL_DEFAULTS_SQL = f"""
    SELECT parcelid, fireplaceflag IS TRUE AS fireplaceflag, taxdelinquencyflag,
        taxdelinquencyflag IS NOT DISTINCT FROM 'Y' AS is_delinquent,
        {", ".join(f"coalesce({name}, {value}) AS {name}" for name, value in DEFAULT_FILL_VALUES.items())}
    FROM properties_2017
"""


def fill_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the categorical columns of the 2017 parcels with a sentinel code."""
    parcels = select_existing(
        load(spark, data_dir, "properties_2017"), [PARCEL_ID, *CATEGORICAL_COLUMNS]
    )
    return fills.fill_sentinel(parcels, CATEGORICAL_COLUMNS)


FILL_SENTINEL_SQL = f"""
    SELECT parcelid, {", ".join(f"coalesce({name}, 404) AS {name}" for name in CATEGORICAL_COLUMNS)}
    FROM properties_2017
"""


def fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric features of the 2017 parcels with the column mean."""
    parcels = select_existing(
        load(spark, data_dir, "properties_2017"), [PARCEL_ID, *NUMERIC_COLUMNS]
    )
    return fills.fill_mean(parcels, NUMERIC_COLUMNS)


FILL_MEAN_SQL = "SELECT parcelid, {} FROM properties_2017".format(
    ", ".join(
        f"coalesce({known_sql(name)}, {mean_sql(name, 'OVER ()')}) AS {name}"
        for name in NUMERIC_COLUMNS
    )
)


def fill_weighted_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing 2017 parcel codes by weighted sampling, preserving each distribution."""
    parcels = load(spark, data_dir, "properties_2017")
    columns = housing.code_columns(parcels)
    return fill_weighted(
        select_existing(parcels, [PARCEL_ID, *columns]), columns, [PARCEL_ID]
    )


def fill_weighted_large_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute string and bigint columns by weighted sampling; cardinality may be in the millions."""
    columns = [*TEXT_CATEGORICAL_COLUMNS, "censustractandblock"]
    parcels = load(spark, data_dir, "properties_2017").select(PARCEL_ID, *columns)
    return fill_weighted(parcels, columns, [PARCEL_ID])


def fill_from_training_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the model columns of the 2017 parcels using saved 2016 statistics."""
    stats_path = work_path(spark, "statistics")
    FillStatistics.learn(
        load(spark, data_dir, "properties_2016"),
        NUMERIC_COLUMNS,
        CATEGORICAL_COLUMNS,
        stats_path,
    )
    parcels = select_existing(load(spark, data_dir, "properties_2017"), MODEL_COLUMNS)
    return FillStatistics.load(spark, stats_path).fill(parcels, [PARCEL_ID])


# Model columns where a missing value does not imply a default.
CARRY_FORWARD_COLUMNS = [
    name
    for name in (*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS)
    if name not in DEFAULT_FILL_VALUES
]


def fill_from_previous_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing 2017 values from the same parcel's 2016 record, so fewer need to be estimated."""
    parcels, previous_parcels = (
        load(spark, data_dir, f"properties_{year}") for year in (2017, 2016)
    )
    return fills.fill_from_snapshot(
        parcels, previous_parcels, PARCEL_ID, CARRY_FORWARD_COLUMNS
    )


FILL_FROM_PREVIOUS_YEAR_SQL = """
    SELECT * EXCLUDE (gaps), (gaps - ({gaps}))::INT AS carried_count, ({gaps})::INT AS missing_count
    FROM (
        SELECT now.* REPLACE ({filled}), {gaps} AS gaps
        FROM properties_2017 now
        LEFT JOIN (SELECT parcelid, {earlier} FROM properties_2016) USING (parcelid)
    )
""".format(
    gaps=" + ".join(
        f"({known_sql(name)} IS NULL)::INT" for name in CARRY_FORWARD_COLUMNS
    ),
    filled=", ".join(
        f"coalesce({known_sql(c)}, old_{c}, {c}) AS {c}" for c in CARRY_FORWARD_COLUMNS
    ),
    earlier=", ".join(
        f"{known_sql(name)} AS old_{name}" for name in CARRY_FORWARD_COLUMNS
    ),
)


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report imputed counts and before/after statistics per numeric column of the 2016 sales."""
    return fills.imputation_audit(
        load_sales(spark, data_dir, 2016), NUMERIC_COLUMNS, DEFAULT_FILL_VALUES
    )


IMPUTATION_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, '{"constant" if name in DEFAULT_FILL_VALUES else "mean"}' AS fill_method,
        min(fill)::DOUBLE AS fill_value, count(filled) - count(known) AS filled_rows,
        avg(known) AS mean_before, avg(filled) AS mean_after,
        stddev_samp(known) AS stddev_before, stddev_samp(filled) AS stddev_after
    FROM (
        SELECT {known_sql(name)} AS known, {DEFAULT_FILL_VALUES.get(name, mean_sql(name, "OVER ()"))} AS fill,
            coalesce(known, fill) AS filled
        FROM {sales_sql(2016)}
    )
    """ for name in NUMERIC_COLUMNS)
