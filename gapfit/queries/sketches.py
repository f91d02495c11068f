"""Approximate profiles for tables where exact profiling is too expensive."""

from pyspark.sql import DataFrame, SparkSession

from gapfit.functions.sql import array_literal
from gapfit.operators import sketches
from gapfit.presets import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    TEXT_CATEGORICAL_COLUMNS,
)
from gapfit.queries.errors import residuals
from gapfit.sources.tables import load

NUM_BINS = 32
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each 2017 parcel column, to size encoders and distributions."""
    return sketches.approx_distinct_values(load(spark, data_dir, "properties_2017"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate equal-frequency bin edges for each numeric feature of the 2017 parcels."""
    probabilities = [i / NUM_BINS for i in range(1, NUM_BINS)]
    edges = sketches.approx_quantiles(
        load(spark, data_dir, "properties_2017"), NUMERIC_COLUMNS, probabilities
    )
    return edges.withColumnsRenamed({"quantile_no": "edge_no", "value": "edge_value"})


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate heavy hitters (at least 1% of a column) among the 2017 parcel categories."""
    parcels = load(spark, data_dir, "properties_2017")
    return sketches.approx_frequent_values(
        parcels, CATEGORICAL_COLUMNS + TEXT_CATEGORICAL_COLUMNS, share=0.01
    )


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 2017 residual percentiles, which are more robust to outliers than mean errors."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    return sketches.approx_quantiles(
        residuals(spark, data_dir), ["residual"], probabilities
    ).selectExpr(
        f"element_at({array_literal(PERCENTILES, 'int')}, quantile_no) AS percentile_no",
        "known_count AS test_rows",
        "value AS residual_value",
    )
