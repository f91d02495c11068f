"""Streaming jobs that incrementally update tables, profiles and the logerror model.

No job uses a watermark, so late data is never dropped and each output table matches the result
of the equivalent batch job on the full input.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfit.functions.moments import Moments
from gapfit.operators.fills import learn_means
from gapfit.operators.frequencies import value_counts
from gapfit.operators.profiling import summarize_numbers
from gapfit.operators.regression import LinearModel, summarize_regression
from gapfit.operators.rows import drop_incomplete_rows
from gapfit.plans.housing import code_columns, join_sales, score_parcels, score_sales
from gapfit.plans.ingestion import OUTCOME_COLUMN, validate_transaction_lines
from gapfit.presets import LOGERROR, SALE_OUTCOME_COLUMNS, REGRESSORS, SALE_DATE
from gapfit.sources.workspace import store
from gapfit.streaming.sinks import (
    ROCKSDB_STATE_STORE_CONFIG,
    StreamJob,
    append_rows,
    fold_batches,
    publish_aggregate,
)


def ingest_transactions(lines: DataFrame, path: str) -> StreamJob:
    """Deduplicate incoming CSV lines and append them as accepted rows or quarantined text.

    An upload may be retried at any time, so the state store retains the key of every line seen.
    """
    job = append_rows(validate_transaction_lines(lines), path, [OUTCOME_COLUMN])
    return replace(job, settings=ROCKSDB_STATE_STORE_CONFIG)


def score_transactions(
    transactions: DataFrame, properties: DataFrame, model: LinearModel, path: str
) -> StreamJob:
    """Append each incoming sale of a known parcel with its prediction and residual."""
    return append_rows(
        score_sales(transactions, store(score_parcels(model, properties))), path
    )


def monitor_monthly_error(
    transactions: DataFrame, properties: DataFrame, model: LinearModel, path: str
) -> StreamJob:
    """Maintain running error metrics for each sale month."""
    parcel_scores = store(score_parcels(model, properties))

    def update_metrics(previous_df: DataFrame | None, batch_df: DataFrame) -> DataFrame:
        # Treat each sale as a single-row aggregate so it can be merged with the monthly metrics.
        batch_metrics = score_sales(
            drop_incomplete_rows(batch_df, SALE_OUTCOME_COLUMNS), parcel_scores
        ).selectExpr(
            f"trunc({SALE_DATE}, 'MM') AS sale_month",
            "1L AS test_rows",
            "residual AS mean_residual",
            "abs(residual) AS rmse",
            "abs(residual) AS mae",
        )
        return (
            _union_with_previous(batch_metrics, previous_df)
            .groupBy("sale_month")
            .agg(
                F.expr("sum(test_rows) AS test_rows"),
                F.expr(
                    "sum(test_rows * mean_residual) / sum(test_rows) AS mean_residual"
                ),
                F.expr("sqrt(sum(test_rows * rmse * rmse) / sum(test_rows)) AS rmse"),
                F.expr("sum(test_rows * mae) / sum(test_rows) AS mae"),
            )
        )

    return fold_batches(transactions, path, update_metrics)


def profile_parcels(properties: DataFrame, path: str) -> StreamJob:
    """Maintain the null ratio and summary statistics of each regressor."""
    profile = summarize_numbers(properties, REGRESSORS, report_empty=False).selectExpr(
        "column_name",
        "null_count / row_count AS null_ratio",
        "* EXCEPT (column_name, row_count, null_count)",
    )
    # Use few partitions: state is one row per column, and each partition writes a file per batch.
    return replace(
        publish_aggregate(profile, path), settings={"spark.sql.shuffle.partitions": "2"}
    )


def count_sold_codes(
    transactions: DataFrame, properties: DataFrame, path: str
) -> StreamJob:
    """Maintain category code counts for sold parcels, in the format `fill_weighted` samples from."""

    def update_counts(previous_df: DataFrame | None, batch_df: DataFrame) -> DataFrame:
        batch_counts = value_counts(
            join_sales(batch_df, properties), code_columns(properties)
        )
        total_count = F.expr("sum(row_count) AS row_count")
        return (
            _union_with_previous(batch_counts, previous_df)
            .groupBy("column_name", "value")
            .agg(total_count)
        )

    return fold_batches(transactions, path, update_counts)


def refit_logerror(
    transactions: DataFrame, properties: DataFrame, path: str
) -> StreamJob:
    """Incrementally refit the logerror model on all sales seen so far and publish its terms.

    Missing values are imputed with the column mean over all parcels. The accumulated ``moments``
    are stored in the intercept row, so each micro-batch is merged without rereading earlier sales.
    """
    fill_values = learn_means(properties, REGRESSORS)

    def update_model(previous_df: DataFrame | None, batch_df: DataFrame) -> DataFrame:
        summary = summarize_regression(
            join_sales(batch_df, properties), LOGERROR, REGRESSORS
        )
        if previous_df is not None:
            serialized_moments = previous_df.where("term = 'intercept'").first().moments
            previous_moments = Moments.from_bytes(
                serialized_moments, len(REGRESSORS) + 1
            )
            summary = replace(summary, labelled=previous_moments + summary.labelled)
        moments_column = F.when(
            F.col("term") == "intercept", F.lit(summary.labelled.to_bytes())
        )
        return (
            summary.fit(fill_values)
            .terms(batch_df.sparkSession)
            .withColumn("moments", moments_column)
        )

    return fold_batches(transactions, path, update_model)


def _union_with_previous(df: DataFrame, previous_df: DataFrame | None) -> DataFrame:
    return df if previous_df is None else df.unionByName(previous_df)
