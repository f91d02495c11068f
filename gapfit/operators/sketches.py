"""Approximate column profiles from fixed-size sketches, in one scan without shuffling raw values.

Each input partition produces one sketch per column. The sketches are merged in two stages, since a
large table has too many partitions for a single task to read all of their sketches.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfit.functions.missing import as_double
from gapfit.functions.sql import array_of, literal, quote
from gapfit.operators.columns import (
    unpivot_expressions,
    name_at_position,
    fill_missing_positions,
)

MERGE_GROUPS = 256

# 2^14 HyperLogLog registers give a relative standard error of 0.8%.
DISTINCT_PRECISION = 14

# Keeps the KLL sketch's normalized rank error below 0.08% with 99% confidence.
QUANTILE_SKETCH_SIZE = 4096


def approx_distinct_values(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return each column's exact ``non_null_count`` and approximate ``distinct_estimate``.

    NaN counts as a single distinct value.
    """
    columns = df.columns if columns is None else columns
    hash_exprs = [
        f"IF({quote(name)} IS NULL, NULL, xxhash64({quote(name)}))" for name in columns
    ]
    build_expr = f"hll_sketch_agg(value, {DISTINCT_PRECISION})"
    sketches_df = _aggregate_sketches(
        df, hash_exprs, build_expr, "hll_union_agg(sketch)"
    )
    return fill_missing_positions(
        sketches_df, len(columns), ["known_count"]
    ).selectExpr(
        name_at_position(columns),
        "known_count AS non_null_count",
        "coalesce(hll_sketch_estimate(sketch), 0) AS distinct_estimate",
    )


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], ranks: Sequence[float]
) -> DataFrame:
    """Return each column's approximate quantiles at the given normalized `ranks` in [0, 1].

    Each quantile is an observed value, and ``quantile_no`` is the 1-based index into `ranks`.
    Columns with only missing values produce no rows.
    """
    sketches_df = _aggregate_sketches(
        df,
        [as_double(name) for name in columns],
        f"kll_sketch_agg_double(value, {QUANTILE_SKETCH_SIZE})",
        f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE})",
    )
    quantiles_expr = f"kll_sketch_get_quantile_double(sketch, {array_of(map(literal, map(float, ranks)))})"
    return sketches_df.selectExpr(
        name_at_position(columns),
        "known_count",
        f"posexplode({quantiles_expr}) AS (rank_no, value)",
    ).selectExpr("column_name", "rank_no + 1 AS quantile_no", "known_count", "value")


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Return each column's frequent values, cast to strings, as ``category``.

    Every value making up at least `share` of the column's non-null count is included, and none
    below half that threshold is. The error in ``count_estimate`` is less than a quarter of the
    threshold.
    """
    max_items_tracked = math.ceil(20 / share)
    top_k = math.ceil(2 / share)
    sketches_df = _aggregate_sketches(
        df,
        [f"STRING({quote(name)})" for name in columns],
        f"approx_top_k_accumulate(value, {max_items_tracked})",
        f"approx_top_k_combine(sketch, {max_items_tracked})",
    )
    top_k_expr = (
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (category, count_estimate)"
    )
    return (
        sketches_df.selectExpr(name_at_position(columns), "known_count", top_k_expr)
        .where(f"count_estimate >= {literal(0.75 * share)} * known_count")
        .drop("known_count")
    )


def _aggregate_sketches(
    df: DataFrame, expressions: Sequence[str], build_expr: str, merge_expr: str
) -> DataFrame:
    """Compute ``known_count`` and a merged ``sketch`` for each expression with non-null values."""
    return (
        unpivot_expressions(df, expressions)
        .where("value IS NOT NULL")
        .selectExpr("*", f"spark_partition_id() % {MERGE_GROUPS} AS merge_group")
        .groupBy("position", "merge_group")
        .agg(F.expr("count(1) AS known_count"), F.expr(f"{build_expr} AS sketch"))
        .groupBy("position")
        .agg(
            F.expr("sum(known_count) AS known_count"), F.expr(f"{merge_expr} AS sketch")
        )
    )
