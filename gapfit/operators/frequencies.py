"""Value frequencies for categorical columns.

Counts are DataFrames of ``column_name``, ``value`` and ``row_count``. They stay distributed
because a column's cardinality can be as high as the table's row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfit.functions.missing import is_integer, known, type_of
from gapfit.operators.columns import unpivot_expressions, name_at_position
from gapfit.operators.windows import running_total


def value_counts(
    df: DataFrame, columns: Sequence[str], as_text: bool = False
) -> DataFrame:
    """Count each non-missing value of all `columns` in one scan, with map-side aggregation.

    ``value`` has the columns' common type, or is a string if there is none or `as_text` is set.
    """
    value_type = "string" if as_text else _common_type(df, columns)
    value_exprs = [known(df, name) for name in columns] or ["NULL"]
    return (
        unpivot_expressions(
            df, [f"CAST({expr} AS {value_type})" for expr in value_exprs]
        )
        .where("value IS NOT NULL")
        .groupBy("position", "value")
        .agg(F.expr("count(1) AS row_count"))
        .selectExpr(name_at_position(columns), "value", "row_count")
    )


def with_shares(counts: DataFrame) -> DataFrame:
    """Append each value's ``share`` of its column's non-missing values."""
    column_totals = counts.groupBy("column_name").agg(F.expr("sum(row_count) AS total"))
    return counts.join(F.broadcast(column_totals), "column_name").selectExpr(
        "column_name", "value", "row_count", "row_count / total AS share"
    )


def cumulative_distribution(counts: DataFrame) -> DataFrame:
    """Compute per-column running totals of materialized counts, by ascending count, then value.

    Appends ``cumulative_count``, ``cumulative_share`` and ``preceding_share``. The two shares
    bound the subinterval of [0, 1] that maps to each value.
    """
    order = [F.col("row_count"), F.col("value")]
    return running_total(counts, "column_name", order, F.col("row_count")).selectExpr(
        "column_name",
        "value",
        "row_count",
        "running_total AS cumulative_count",
        "running_total / group_total AS cumulative_share",
        "(running_total - row_count) / group_total AS preceding_share",
    )


def unseen_values(
    train: DataFrame, test: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count the `test` values, cast to strings, that are absent from the same `train` column."""
    train_counts = value_counts(train, columns, as_text=True)
    return value_counts(test, columns, as_text=True).join(
        train_counts, ["column_name", "value"], "anti"
    )


def _common_type(df: DataFrame, columns: Sequence[str]) -> str:
    types = {type_of(df, name) for name in columns}
    if len(types) == 1:
        return types.pop()
    return "bigint" if all(is_integer(df, name) for name in columns) else "string"
