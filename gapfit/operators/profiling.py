"""Profile columns and missing values. The number of scans is independent of the column count."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfit.functions.missing import is_integer, is_missing
from gapfit.functions.sql import array_literal, array_of, literal, quote
from gapfit.operators.columns import (
    unpivot_expressions,
    name_at_position,
    fill_missing_positions,
)

# A column is sparse when its null ratio is strictly above this threshold.
SPARSE_THRESHOLD = 0.60


def summarize_numbers(
    df: DataFrame, columns: Sequence[str], report_empty: bool = True
) -> DataFrame:
    """Return one row of counts and summary statistics per numeric column.

    ``row_count`` and ``null_count`` are followed by ``known_count``, ``mean_value``,
    ``stddev_value``, ``min_value`` and ``max_value``, which exclude both null and NaN. If
    `report_empty` is false, empty input yields no rows and the result is a plain aggregation, as
    streaming queries require.
    """
    statistics = (
        unpivot_expressions(df, [f"DOUBLE({quote(name)})" for name in columns])
        .selectExpr("*", "nanvl(value, NULL) AS known")
        .groupBy("position")
        .agg(
            F.expr("count(1) AS row_count"),
            F.expr("count(1) - count(value) AS null_count"),
            F.expr("count(known) AS known_count"),
            F.expr("avg(known) AS mean"),
            F.expr("stddev_samp(known) AS stddev"),
            F.expr("min(known) AS min_value"),
            F.expr("max(known) AS max_value"),
        )
    )
    if report_empty:
        count_cols = ["row_count", "null_count", "known_count"]
        statistics = fill_missing_positions(statistics, len(columns), count_cols)
    # Avoid floating-point error for constant columns: report the exact mean and zero stddev.
    return statistics.selectExpr(
        name_at_position(columns),
        "row_count",
        "null_count",
        "known_count",
        "IF(min_value = max_value, min_value, mean) AS mean_value",
        "IF(min_value = max_value AND known_count > 1, 0D, stddev) AS stddev_value",
        "min_value",
        "max_value",
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of non-missing values."""
    return summarize_numbers(df, columns).drop("row_count", "null_count")


def mean_as_fill_value(df: DataFrame, columns: Sequence[str]) -> str:
    """Build SQL for the `summarize_numbers` mean, truncated toward zero for integer columns."""
    integer_cols = array_literal(
        [name for name in columns if is_integer(df, name)], "string"
    )
    return f"mean_value - IF(array_contains({integer_cols}, column_name), mean_value % 1, 0)"


def column_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``known_count``, ``mean_value`` and type-compatible ``fill_value``."""
    fill_value = f"{mean_as_fill_value(df, columns)} AS fill_value"
    summary = summarize_numbers(df, columns)
    return summary.selectExpr("column_name", "known_count", "mean_value", fill_value)


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return each column's ``row_count``, ``non_null_count``, ``null_count`` and ``null_ratio``.

    Supports any type. NaN and blank strings count as non-null; the ratio is null for empty input.
    """
    columns = df.columns if columns is None else columns
    non_null_counts = array_of(f"count({quote(name)})" for name in columns)
    counts = df.selectExpr(
        "count(1) AS row_count", f"{non_null_counts} AS counts"
    ).selectExpr("row_count", "posexplode(counts) AS (position, non_null_count)")
    return counts.selectExpr(
        name_at_position(columns),
        "row_count",
        "non_null_count",
        "row_count - non_null_count AS null_count",
        "try_divide(row_count - non_null_count, row_count) AS null_ratio",
    )


def missingness_report(df: DataFrame, threshold: float = SPARSE_THRESHOLD) -> DataFrame:
    """Rank columns by null count, marking them ``excluded`` above the null ratio `threshold`."""
    return null_counts(df).selectExpr(
        "column_name",
        "null_count",
        "null_ratio",
        f"{_is_sparse('null_ratio', threshold)} AS excluded",
        "row_number() OVER (ORDER BY null_count DESC, column_name) AS rank_no",
    )


def drop_sparse_columns(
    df: DataFrame, threshold: float = SPARSE_THRESHOLD
) -> DataFrame:
    """Drop the columns whose null ratio is strictly above the threshold."""
    sparse_columns = null_counts(df).where(_is_sparse("null_ratio", threshold))
    return df.drop(*(row.column_name for row in sparse_columns.collect()))


def missingness_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each combination of columns with missing values."""
    names = sorted(columns)
    patterns = _count_missing_patterns(df, names)
    missing_names = f"filter({array_literal(names, 'string')}, (name, at) -> gaps[at])"
    return patterns.select(
        F.expr(f"concat_ws(',', {missing_names}) AS missing_columns"),
        "missing_count",
        "row_count",
        (F.col("row_count") / patterns.selectExpr("sum(row_count)").scalar()).alias(
            "share"
        ),
    )


def complete_case_attrition(df: DataFrame) -> DataFrame:
    """Report the row loss attributable to each column when incomplete rows are dropped.

    ``missing_rows`` counts rows missing this column and ``sole_cause_rows`` those missing only
    this column. ``complete_rows_without`` counts the complete rows if it were dropped first.
    """
    conditions = {
        "missing_rows": "is_gap",
        "sole_cause_rows": "is_gap AND missing_count = 1",
        "complete_rows_without": "missing_count = INT(is_gap)",
    }
    # With a non-outer explode, Spark would infer a filter that repeats every check for every flag.
    counts = (
        _count_missing_patterns(df, df.columns)
        .selectExpr(
            "missing_count", "row_count", "posexplode_outer(gaps) AS (position, is_gap)"
        )
        .groupBy("position")
        .agg(
            *(
                F.expr(f"sum(INT({sql}) * row_count) AS {c}")
                for c, sql in conditions.items()
            )
        )
    )
    padded_counts = fill_missing_positions(counts, len(df.columns), list(conditions))
    return padded_counts.selectExpr(name_at_position(df.columns), *conditions)


def drift_report(
    before: DataFrame,
    after: DataFrame,
    numeric_cols: Sequence[str],
    threshold: float = SPARSE_THRESHOLD,
    suffixes: tuple[str, str] = ("before", "after"),
) -> DataFrame:
    """Compare null ratios, column drop decisions and `numeric_cols` means between two periods.

    Means use a separate scan because a single aggregation is too wide for efficient codegen.
    """

    def profile(df: DataFrame, suffix: str) -> DataFrame:
        means = summarize_numbers(df, numeric_cols, report_empty=False)
        return (
            null_counts(df)
            .join(means, "column_name", "left")
            .select("column_name", "null_ratio", "mean_value")
            .toDF("column_name", f"null_ratio_{suffix}", f"mean_{suffix}")
        )

    before_profile, after_profile = map(profile, (before, after), suffixes)
    ratio_cols = [f"null_ratio_{suffix}" for suffix in suffixes]
    decision_changed = " != ".join(
        _is_sparse(ratio_col, threshold) for ratio_col in ratio_cols
    )
    return before_profile.join(after_profile, "column_name").selectExpr(
        "column_name",
        *ratio_cols,
        f"{decision_changed} AS decision_changed",
        *(f"mean_{suffix}" for suffix in suffixes),
    )


def _is_sparse(ratio_col: str, threshold: float) -> str:
    return f"coalesce({ratio_col} > {literal(threshold)}, FALSE)"


def _count_missing_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each missingness pattern's ``gaps`` flags, ``missing_count`` and ``row_count``.

    Rows are grouped by integer bitmasks of their flags, which are unpacked once per pattern.
    """
    masks = {f"word_{i}": names for i, names in enumerate(batched(columns, 63))}
    mask_exprs = [
        " + ".join(
            f"IF({is_missing(df, name)}, {1 << bit}L, 0L)"
            for bit, name in enumerate(names)
        )
        for names in masks.values()
    ]
    flags = [
        f"getbit({mask}, {bit}) = 1"
        for mask in masks
        for bit in range(len(masks[mask]))
    ]
    pattern_counts = df.selectExpr(*mask_exprs).toDF(*masks).groupBy(*masks).count()
    return pattern_counts.selectExpr(
        f"{array_of(flags)} AS gaps",
        f"{' + '.join(f'bit_count({mask})' for mask in masks)} AS missing_count",
        "count AS row_count",
    )
