"""Score parcels with a saved logerror model and refresh the predictions table."""

from pyspark.sql import DataFrame, SparkSession

from gapfit.operators.joins import upsert
from gapfit.operators.regression import LinearModel
from gapfit.plans.housing import fit_logerror, read_sales, score_parcels
from gapfit.presets import PARCEL_ID
from gapfit.sources.tables import read_table
from gapfit.sources.versioned import VersionedTable


def train_model(
    spark: SparkSession, properties: str, transactions: str, model: str
) -> DataFrame:
    """Fit logerror on a period's sales, save the model and return its terms."""
    fitted_model = fit_logerror(read_sales(spark, properties, transactions))
    fitted_model.save(spark, model)
    return fitted_model.terms(spark)


def refresh_scores(
    spark: SparkSession, model: str, properties: str, file_year: int, scores: str
) -> DataFrame:
    """Score a year's parcel file with a saved model and upsert the results into `scores`.

    The first call creates the table. The latest year's prediction is kept for each parcel, so
    refreshes are idempotent, safe to retry after an interruption and can run in any order.
    """
    predictions = score_parcels(
        LinearModel.load(spark, model), read_table(spark, properties)
    )
    updates_df = predictions.selectExpr(
        PARCEL_ID, f"{int(file_year)} AS file_year", "prediction"
    )
    table = VersionedTable(spark, scores)
    table.publish(
        upsert(table.read(), updates_df, PARCEL_ID, "file_year")
        if table.version() >= 0
        else updates_df
    )
    return table.read()
