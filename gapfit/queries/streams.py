"""Run each streaming job on all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from gapfit.operators.frequencies import with_shares
from gapfit.plans.housing import fit_logerror
from gapfit.plans.ingestion import LoadedLines
from gapfit.presets import LOGERROR, PARCEL_ID, REGRESSORS, SALE_DATE
from gapfit.queries.csv_files import CSV_LOAD_VALIDATED_SQL
from gapfit.queries.inputs import unpivot_sql, load_sales, sales_sql
from gapfit.queries.profiles import STATISTICS_SQL, code_frequencies_sql
from gapfit.sources.tables import load, load_stream
from gapfit.sources.workspace import work_path
from gapfit.streaming import jobs


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest transaction lines, deduplicating retried uploads, and return the valid typed rows."""
    lines = load_stream(spark, data_dir, "transaction_lines")
    job = jobs.ingest_transactions(lines, work_path(spark, "transactions"))
    return LoadedLines(job.catch_up()).accepted()


STREAM_CSV_INGEST_SQL = f"""
    SELECT * EXCLUDE (status) FROM ({CSV_LOAD_VALIDATED_SQL}) WHERE status = 'ok'
"""


def stream_score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the 2017 sales stream with the 2016 model."""
    model = fit_logerror(load_sales(spark, data_dir, 2016))
    path = work_path(spark, "scored")
    job = jobs.score_transactions(*_load_streaming_inputs(spark, data_dir), model, path)
    return job.catch_up().select(
        PARCEL_ID, SALE_DATE, LOGERROR, "prediction", "residual"
    )


def stream_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 2016 model's monthly error, counting late-arriving sales in their month of sale."""
    model = fit_logerror(load_sales(spark, data_dir, 2016))
    path = work_path(spark, "monthly-error")
    return jobs.monitor_monthly_error(
        *_load_streaming_inputs(spark, data_dir), model, path
    ).catch_up()


def stream_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each regressor's null ratio and summary statistics over the 2017 parcel stream."""
    parcels = load_stream(spark, data_dir, "properties_2017")
    return jobs.profile_parcels(parcels, work_path(spark, "profile")).catch_up()


STREAM_COLUMN_PROFILE_SQL = f"""
    SELECT column_name, count_if(value IS NULL) / count(*) AS null_ratio, {STATISTICS_SQL}
    FROM (
        SELECT *, if(isnan(value), NULL, value) AS known
        FROM {unpivot_sql("properties_2017", REGRESSORS, "DOUBLE")}
    )
    GROUP BY column_name
"""


def stream_code_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each category code in the 2017 sales stream."""
    job = jobs.count_sold_codes(
        *_load_streaming_inputs(spark, data_dir), work_path(spark, "code-counts")
    )
    return with_shares(job.catch_up()).withColumnRenamed("value", "code")


STREAM_CODE_FREQUENCIES_SQL = code_frequencies_sql(sales_sql(2017))


def stream_refit_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refit the logerror model on the 2017 sales stream and return its weights."""
    job = jobs.refit_logerror(
        *_load_streaming_inputs(spark, data_dir), work_path(spark, "model")
    )
    return job.catch_up().select("term", "weight", "train_rows")


def _load_streaming_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the 2017 transaction stream and the static 2017 parcel table."""
    transactions = load_stream(spark, data_dir, "transactions_2017")
    return transactions, load(spark, data_dir, "properties_2017")
