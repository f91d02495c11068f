"""Evaluate the 2016 logerror model on the 2017 sales: residuals and error metrics."""

from pyspark.sql import DataFrame, SparkSession

from gapfit.operators import metrics
from gapfit.plans.housing import fit_logerror, score_parcels, score_sales
from gapfit.presets import CITY, LOGERROR, PARCEL_ID, SALE_DATE
from gapfit.queries.inputs import load_sales, sales_sql
from gapfit.sources.tables import load


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction and residual for each 2017 sale with a matching parcel."""
    model = fit_logerror(load_sales(spark, data_dir, 2016))
    parcel_scores = score_parcels(model, load(spark, data_dir, "properties_2017"))
    scored_sales = score_sales(
        load(spark, data_dir, "transactions_2017"), parcel_scores
    )
    return scored_sales.select(PARCEL_ID, SALE_DATE, LOGERROR, "prediction", "residual")


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the 2017 logerror and residuals."""
    return metrics.residual_summary(residuals(spark, data_dir), LOGERROR)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias and the five regression metrics over all labelled 2017 sales."""
    return metrics.regression_metrics(residuals(spark, data_dir), LOGERROR)


def metrics_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias and the five regression metrics per city."""
    model = fit_logerror(load_sales(spark, data_dir, 2016))
    parcels = load(spark, data_dir, "properties_2017").where(f"{CITY} IS NOT NULL")
    parcel_scores = model.transform(parcels).select(PARCEL_ID, CITY, "prediction")
    scored_sales = score_sales(
        load(spark, data_dir, "transactions_2017"), parcel_scores
    )
    return metrics.regression_metrics(scored_sales, LOGERROR, by=[CITY])


def largest_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 sales with the largest absolute residuals."""
    return metrics.largest_residuals(
        residuals(spark, data_dir), 100, [PARCEL_ID, SALE_DATE, LOGERROR]
    )


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a baseline that predicts the city's 2016 mean logerror for each 2017 sale."""
    train_df = load_sales(spark, data_dir, 2016)
    test_df = load_sales(spark, data_dir, 2017)
    predictions = metrics.predict_group_means(train_df, test_df, LOGERROR, CITY)
    return metrics.regression_metrics(predictions, LOGERROR).drop("mean_residual")


BASELINE_METRICS_SQL = f"""
    WITH train AS (
        SELECT regionidcity, logerror FROM {sales_sql(2016)} WHERE NOT isnan(logerror)
    ), scored AS (
        SELECT logerror AS y, avg(logerror) OVER () AS mean_y,
            coalesce(city_mean, (SELECT avg(logerror) FROM train)) AS p
        FROM {sales_sql(2017)}
        LEFT JOIN (SELECT regionidcity, avg(logerror) AS city_mean FROM train GROUP BY regionidcity)
            USING (regionidcity)
        WHERE NOT isnan(logerror)
    )
    SELECT count(*) AS test_rows, sqrt(avg((y - p) ** 2)) AS rmse, avg(abs(y - p)) AS mae,
        avg((y - p) ** 2) AS mse, avg((p - mean_y) ** 2) AS explained_variance,
        1 - sum((y - p) ** 2) / nullif(sum((y - mean_y) ** 2), 0) AS r2
    FROM scored
"""
