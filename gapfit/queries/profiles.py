"""Exact profiles of the parcels and sales: missing values, statistics and frequencies."""

from pyspark.sql import DataFrame, SparkSession

from gapfit.operators import frequencies, profiling
from gapfit.operators.draws import learn_distributions
from gapfit.operators.summaries import correlations
from gapfit.plans.housing import clean_housing_data, code_columns
from gapfit.presets import (
    CATEGORICAL_COLUMNS,
    LOGERROR,
    NUMERIC_COLUMNS,
    SALE_OUTCOME_COLUMNS,
    PARCEL_ID,
    REGRESSORS,
    SPARSE_COLUMNS,
    TEXT_CATEGORICAL_COLUMNS,
)
from gapfit.queries.inputs import (
    CODE_COLUMNS,
    PROPERTY_TYPES,
    unpivot_sql,
    cleaned_sql,
    known_sql,
    load_sales,
    mean_sql,
    sales_sql,
)
from gapfit.sources.tables import load

ATTRIBUTE_COLUMNS = [name for name in PROPERTY_TYPES if name != PARCEL_ID]
NUMBERS = [
    name
    for name in ATTRIBUTE_COLUMNS
    if PROPERTY_TYPES[name] in ("int", "bigint", "double")
]
SALES_COLUMNS = [*PROPERTY_TYPES, *SALE_OUTCOME_COLUMNS]


def non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, non-null and null counts for each column of the 2017 sales."""
    return profiling.null_counts(load_sales(spark, data_dir, 2017))


NON_NULL_COUNTS_SQL = f"""
    SELECT column_name, count(*) AS row_count, count(value) AS non_null_count,
        row_count - non_null_count AS null_count, null_count / row_count AS null_ratio
    FROM {unpivot_sql(sales_sql(2017), SALES_COLUMNS, "VARCHAR")} GROUP BY column_name
"""


def missingness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns of the 2016 sales by null count and flag those over 60% null."""
    return profiling.missingness_report(load_sales(spark, data_dir, 2016))


MISSINGNESS_REPORT_SQL = f"""
    SELECT *, null_ratio > 0.6 AS excluded,
        row_number() OVER (ORDER BY null_count DESC, column_name)::INT AS rank_no
    FROM (
        SELECT column_name, count(*) - count(value) AS null_count,
            null_count / count(*) AS null_ratio
        FROM {unpivot_sql(sales_sql(2016), SALES_COLUMNS, "VARCHAR")} GROUP BY column_name
    )
"""


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each regressor's mean and mean-imputation value over the 2016 parcels."""
    return profiling.column_means(load(spark, data_dir, "properties_2016"), REGRESSORS)


COLUMN_MEANS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count({known_sql(name)}) AS known_count,
        avg({known_sql(name)}) AS mean_value, ({mean_sql(name)})::DOUBLE AS fill_value
    FROM properties_2016
    """ for name in REGRESSORS)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every numeric attribute of the 2016 parcels."""
    return profiling.describe_columns(load(spark, data_dir, "properties_2016"), NUMBERS)


STATISTICS_SQL = """
    count(known) AS known_count, avg(known) AS mean_value, stddev_samp(known) AS stddev_value,
    min(known) AS min_value, max(known) AS max_value
"""

DESCRIBE_COLUMNS_SQL = f"""
    SELECT column_name, {STATISTICS_SQL}
    FROM (
        SELECT *, if(isnan(value), NULL, value) AS known
        FROM {unpivot_sql("properties_2016", NUMBERS, "DOUBLE")}
    )
    GROUP BY column_name
"""


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each code per categorical column of the 2017 parcels."""
    parcels = load(spark, data_dir, "properties_2017")
    counts = frequencies.value_counts(parcels, code_columns(parcels))
    return frequencies.with_shares(counts).withColumnRenamed("value", "code")


def code_frequencies_sql(table: str) -> str:
    """Build DuckDB SQL for the count and share of each category code in a table."""
    return f"""
        SELECT column_name, value AS code, count(*) AS row_count,
            count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
        FROM {unpivot_sql(table, CODE_COLUMNS, "INT")} WHERE value IS NOT NULL GROUP BY column_name, value
    """


VALUE_FREQUENCIES_SQL = code_frequencies_sql("properties_2017")


def cumulative_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative code distributions of the 2016 sales, used to sample fill values."""
    sales = load_sales(spark, data_dir, 2016)
    counts = learn_distributions(sales, code_columns(sales))
    cumulative_df = frequencies.cumulative_distribution(counts)
    return cumulative_df.withColumnRenamed("value", "code").drop("preceding_share")


CUMULATIVE_DISTRIBUTION_SQL = f"""
    SELECT column_name, code, row_count,
        sum(row_count) OVER (PARTITION BY column_name ORDER BY row_count, code)::BIGINT
            AS cumulative_count,
        cumulative_count / sum(row_count) OVER (PARTITION BY column_name) AS cumulative_share
    FROM ({code_frequencies_sql(sales_sql(2016))})
"""


def missingness_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the 2017 parcels for each combination of model columns with missing values."""
    parcels = load(spark, data_dir, "properties_2017")
    return profiling.missingness_patterns(
        parcels, CATEGORICAL_COLUMNS + NUMERIC_COLUMNS
    )


def _missing_columns_sql(columns: list[str]) -> str:
    case_exprs = ", ".join(
        f"CASE WHEN {known_sql(name)} IS NULL THEN '{name}' END" for name in columns
    )
    return f"list_sort(list_distinct([{case_exprs}]))"


MISSINGNESS_PATTERNS_SQL = f"""
    SELECT coalesce(array_to_string(gaps, ','), '') AS missing_columns,
        len(gaps)::INT AS missing_count, count(*) AS row_count,
        count(*) / sum(count(*)) OVER () AS share
    FROM (SELECT {_missing_columns_sql([*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS])} AS gaps FROM properties_2017) GROUP BY gaps
"""


def complete_case_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per column, how many 2017 test rows the backtest drops due to missing values."""
    return profiling.complete_case_attrition(
        clean_housing_data(load_sales(spark, data_dir, 2017))
    )


_CLEANED_COLUMNS = [name for name in SALES_COLUMNS if name not in SPARSE_COLUMNS]

COMPLETE_CASE_ATTRITION_SQL = f"""
    SELECT column_name, count(*) FILTER (list_contains(gaps, column_name)) AS missing_rows,
        count(*) FILTER (gaps = [column_name]) AS sole_cause_rows,
        sole_cause_rows + count(*) FILTER (len(gaps) = 0) AS complete_rows_without
    FROM (
        SELECT gaps, unnest({_CLEANED_COLUMNS}) AS column_name
        FROM (SELECT {_missing_columns_sql(_CLEANED_COLUMNS)} AS gaps FROM {cleaned_sql(sales_sql(2017))})
    )
    GROUP BY column_name
"""


def year_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift in parcel null ratios, column drop decisions and means from 2016 to 2017."""
    years = ("2016", "2017")
    parcels_2016, parcels_2017 = (
        load(spark, data_dir, f"properties_{year}").drop(PARCEL_ID) for year in years
    )
    return profiling.drift_report(
        parcels_2016, parcels_2017, REGRESSORS, suffixes=years
    )


def _year_profile_sql(year: int) -> str:
    selects = (f"""
        SELECT '{name}' AS column_name, count_if({name} IS NULL) / count(*) AS null_ratio_{year},
            {f"avg({known_sql(name)})" if name in REGRESSORS else "NULL"} AS mean_{year}
        FROM properties_{year}
        """ for name in ATTRIBUTE_COLUMNS)
    return " UNION ALL ".join(selects)


YEAR_DRIFT_REPORT_SQL = f"""
    SELECT column_name, null_ratio_2016, null_ratio_2017,
        (null_ratio_2016 > 0.6) <> (null_ratio_2017 > 0.6) AS decision_changed, mean_2016, mean_2017
    FROM ({_year_profile_sql(2016)}) JOIN ({_year_profile_sql(2017)}) USING (column_name)
"""


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2017 categories unseen by an encoder fitted on the 2016 sales."""
    sold_parcel_ids = (
        load(spark, data_dir, "transactions_2016").select(PARCEL_ID).distinct()
    )
    train_df = load(spark, data_dir, "properties_2016").join(
        sold_parcel_ids, PARCEL_ID, "semi"
    )
    test_df = load(spark, data_dir, "properties_2017")
    unseen_df = frequencies.unseen_values(
        train_df, test_df, CATEGORICAL_COLUMNS + TEXT_CATEGORICAL_COLUMNS
    )
    return unseen_df.withColumnRenamed("value", "category")


UNSEEN_CATEGORIES_SQL = f"""
    SELECT column_name, value AS category, count(*) AS row_count
    FROM {unpivot_sql("properties_2017", CATEGORICAL_COLUMNS + TEXT_CATEGORICAL_COLUMNS, "VARCHAR")}
    ANTI JOIN {unpivot_sql(sales_sql(2016), CATEGORICAL_COLUMNS + TEXT_CATEGORICAL_COLUMNS, "VARCHAR")}
        USING (column_name, value)
    WHERE value IS NOT NULL GROUP BY column_name, value
"""


def regressor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the regressors and logerror in the 2016 sales."""
    return correlations(load_sales(spark, data_dir, 2016), [*REGRESSORS, LOGERROR])


_CORRELATION_COLUMNS = [*REGRESSORS, LOGERROR]

REGRESSOR_CORRELATIONS_SQL = f"""
    SELECT column_a, column_b, count(a + b) AS pair_rows,
        CASE WHEN count(DISTINCT a) FILTER (b IS NOT NULL) > 1
            AND count(DISTINCT b) FILTER (a IS NOT NULL) > 1 THEN corr(a, b) END AS correlation
    FROM (
        SELECT column_a, a, unnest({_CORRELATION_COLUMNS}) AS column_b, unnest(numbers) AS b
        FROM (
            SELECT numbers, unnest({_CORRELATION_COLUMNS}) AS column_a, unnest(numbers) AS a
            FROM (
                SELECT [{", ".join(map(known_sql, _CORRELATION_COLUMNS))}] AS numbers FROM {sales_sql(2016)}
            )
        )
    )
    WHERE column_a < column_b GROUP BY column_a, column_b
"""
