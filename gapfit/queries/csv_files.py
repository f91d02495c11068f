"""Inspect, validate and export CSV data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gapfit.operators.profiling import null_counts
from gapfit.plans.ingestion import load_transactions
from gapfit.presets import SALE_OUTCOME_COLUMNS, PARCEL_ID
from gapfit.queries.inputs import PROPERTY_TYPES
from gapfit.sources.csv import write_csv
from gapfit.sources.lines import LINE_KEY, infer_schema, parse_lines
from gapfit.sources.tables import load
from gapfit.sources.workspace import work_path

LINE_TABLES = ("property_lines", "transaction_lines", "restaurant_lines")

FIELDS_SQL = """list_transform(
    regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
)"""


def parsed_lines_sql(table: str) -> str:
    """Build DuckDB SQL that deduplicates CSV data lines and parses each into a ``fields`` list."""
    return f"""(
        SELECT DISTINCT file_name, line_no, {FIELDS_SQL} AS fields
        FROM {table} WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
    )"""


def try_cast_sql(expr: str, sql_type: str) -> str:
    """Build DuckDB SQL that casts a string to a number or date, returning null if malformed."""
    pattern = {
        "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN",
        "date": r"\d{4}-\d\d-\d\d",
    }.get(sql_type, r"[+-]?\d+")
    return f"try_cast(if(regexp_full_match({expr}, '{pattern}'), {expr}, NULL) AS {sql_type})"


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each CSV source from its header and all of its values."""
    schemas = (
        infer_schema(load(spark, data_dir, name)).selectExpr(
            f"'{name}' AS source_table", "*"
        )
        for name in LINE_TABLES
    )
    return reduce(DataFrame.union, schemas)


CSV_INFER_SCHEMA_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS source_table, column_no::INT AS column_no, column_name,
        coalesce(inferred_type, 'string') AS inferred_type
    FROM (
        SELECT unnest(fields) AS column_name, generate_subscripts(fields, 1) AS column_no
        FROM (
            SELECT {FIELDS_SQL} AS fields FROM {table} WHERE line_no = 1 ORDER BY file_name LIMIT 1
        )
    ) LEFT JOIN (
        SELECT column_no, CASE count(*)
            WHEN count({try_cast_sql("value", "int")}) THEN 'int'
            WHEN count({try_cast_sql("value", "bigint")}) THEN 'bigint'
            WHEN count({try_cast_sql("value", "double")}) THEN 'double'
            WHEN count({try_cast_sql("value", "date")}) THEN 'date'
            WHEN count_if(lower(value) IN ('true', 'false')) THEN 'boolean'
        END AS inferred_type
        FROM (
            SELECT unnest(fields) AS value, generate_subscripts(fields, 1) AS column_no
            FROM {parsed_lines_sql(table)}
        )
        WHERE value IS NOT NULL GROUP BY column_no
    ) USING (column_no)
    """ for table in LINE_TABLES)


def csv_non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null values per column in the raw parcel files, before type casting."""
    raw_df = parse_lines(load(spark, data_dir, "property_lines"), list(PROPERTY_TYPES))
    return null_counts(raw_df).select("column_name", "row_count", "non_null_count")


CSV_NON_NULL_COUNTS_SQL = f"""
    SELECT unnest({list(PROPERTY_TYPES)}) AS column_name, row_count,
        unnest(counts) AS non_null_count
    FROM (
        SELECT count(*) AS row_count,
            [{", ".join(f"count(fields[{i + 1}])" for i in range(len(PROPERTY_TYPES)))}] AS counts
        FROM {parsed_lines_sql("property_lines")}
    )
"""


def csv_load_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each transaction line and return its typed values or its rejection reason."""
    lines = load(spark, data_dir, "transaction_lines")
    load_result = load_transactions(lines, work_path(spark, "transactions"))
    return load_result.lines.select(
        *LINE_KEY, "status", PARCEL_ID, *SALE_OUTCOME_COLUMNS
    )


CSV_LOAD_VALIDATED_SQL = f"""
    WITH trimmed AS (
        SELECT *, list_transform(fields, lambda f: nullif(trim(f, ' '), '')) AS f
        FROM {parsed_lines_sql("transaction_lines")}
    ), checked AS (
        SELECT file_name, line_no,
            {try_cast_sql("f[1]", "bigint")} AS parcel,
            {try_cast_sql("f[2]", "double")} AS error,
            {try_cast_sql("f[3]", "date")} AS day,
            CASE
                WHEN len(f) <> 3 THEN 'field_count'
                WHEN parcel IS NULL AND f[1] IS NOT NULL THEN 'bad_parcelid'
                WHEN error IS NULL AND f[2] IS NOT NULL THEN 'bad_logerror'
                WHEN day IS NULL AND f[3] IS NOT NULL THEN 'bad_date'
                ELSE 'ok'
            END AS status
        FROM trimmed
    )
    SELECT file_name, line_no, status,
        CASE WHEN status = 'ok' THEN parcel END AS parcelid,
        CASE WHEN status = 'ok' THEN error END AS logerror,
        CASE WHEN status = 'ok' THEN day END AS transactiondate
    FROM checked
"""


def csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 2016 parcels as CSV and return the written data."""
    return write_csv(
        load(spark, data_dir, "properties_2016"), work_path(spark, "properties.csv")
    )


CSV_WRITE_SQL = "SELECT * FROM properties_2016"
