"""Impute missing values, preserving rows, column order, types and non-missing values."""

from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from gapfit.functions.missing import is_missing, known, type_of
from gapfit.functions.sql import (
    array_literal,
    literal,
    map_lookup,
    quote,
    with_expressions,
)
from gapfit.operators.columns import existing_columns
from gapfit.operators.joins import join_on_key
from gapfit.operators.profiling import mean_as_fill_value, summarize_numbers

# Sentinel used to encode missing values as a separate category.
MISSING_CODE = 404


def fill_constants(df: DataFrame, fill_values: Mapping[str, Any]) -> DataFrame:
    """Replace null and NaN with a per-column constant, skipping absent columns and None values."""
    return with_expressions(df, constant_fills(df, fill_values))


def constant_fills(df: DataFrame, fill_values: Mapping[str, Any]) -> dict[str, str]:
    """Build the per-column SQL expressions used by `fill_constants`."""
    return {
        name: f"IF({is_missing(df, name)}, "
        f"CAST({literal(fill_values[name])} AS {type_of(df, name)}), {quote(name)})"
        for name in existing_columns(df, fill_values)
        if fill_values[name] is not None
    }


def fill_flags(
    df: DataFrame, columns: Sequence[str], true_values: Collection[str] | None = None
) -> DataFrame:
    """Replace nulls in flag columns with false.

    String columns are skipped unless `true_values` is given. They are then converted to booleans
    that are true for those values and false otherwise.
    """
    flags = {}
    for name in existing_columns(df, columns):
        if type_of(df, name) == "boolean":
            flags[name] = quote(name)
        elif true_values is not None:
            true_values_sql = array_literal(list(true_values), "string")
            flags[name] = f"array_contains({true_values_sql}, STRING({quote(name)}))"
    return with_expressions(
        df, {name: f"coalesce({sql}, FALSE)" for name, sql in flags.items()}
    )


def fill_sentinel(
    df: DataFrame, columns: Sequence[str], sentinel: Any = MISSING_CODE
) -> DataFrame:
    """Encode missing values as a `sentinel` category. Real values equal to it collide with it."""
    return fill_constants(df, dict.fromkeys(columns, sentinel))


def learn_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute the mean fill value of each existing column, or None if all values are missing."""
    columns = existing_columns(df, columns)
    if not columns:
        return {}
    summary = summarize_numbers(df, columns, report_empty=False)
    means = summary.selectExpr("column_name", mean_as_fill_value(df, columns))
    return dict.fromkeys(columns) | dict(means.collect())


def fill_mean(df: DataFrame, columns: Sequence[str], widen: bool = False) -> DataFrame:
    """Impute each column with the mean of its non-missing values.

    For integer columns the mean is truncated toward zero, unless `widen` casts them to double.
    """
    if widen:
        df = with_expressions(
            df,
            {name: f"DOUBLE({quote(name)})" for name in existing_columns(df, columns)},
        )
    return fill_constants(df, learn_means(df, columns))


def fill_from_snapshot(
    df: DataFrame, snapshot: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Forward-fill missing values from an earlier `snapshot` with one row per `key`.

    Values the snapshot cannot fill are unchanged. Appends two per-row counts over `columns`:
    ``carried_count`` for filled values and ``missing_count`` for those still missing.
    """
    aliases = {name: f"_earlier_{i}" for i, name in enumerate(columns)}
    lookup = snapshot.selectExpr(
        quote(key), *(f"{known(snapshot, c)} AS {aliases[c]}" for c in aliases)
    )
    can_fill = {
        c: f"{is_missing(df, c)} AND {alias} IS NOT NULL"
        for c, alias in aliases.items()
    }
    still_missing = [
        f"{is_missing(df, c)} AND {alias} IS NULL" for c, alias in aliases.items()
    ]
    output_exprs = {
        c: f"IF({can_fill[c]}, CAST({alias} AS {type_of(df, c)}), {quote(c)})"
        for c, alias in aliases.items()
    }
    for name, conditions in (
        ("carried_count", can_fill.values()),
        ("missing_count", still_missing),
    ):
        output_exprs[name] = (
            " + ".join(f"INT({condition})" for condition in conditions) or "0"
        )
    filled = with_expressions(join_on_key(df, lookup, key, "left"), output_exprs)
    return filled.selectExpr(*map(quote, df.columns), "carried_count", "missing_count")


def imputation_audit(
    df: DataFrame, columns: Sequence[str], constants: Mapping[str, float]
) -> DataFrame:
    """Report how imputation changes each column's mean and standard deviation.

    Columns in `constants` are filled with that constant and the rest with their mean. The
    post-imputation statistics are derived from the original ones, so only one scan is needed.
    """
    constant_expr = map_lookup(constants, "column_name")
    fill_plan = summarize_numbers(df, columns).selectExpr(
        "*",
        f"IF({constant_expr} IS NULL, 'mean', 'constant') AS fill_method",
        f"coalesce({constant_expr}, {mean_as_fill_value(df, columns)}) AS fill_value",
    )
    fill_stats = fill_plan.selectExpr(
        "*",
        "IF(fill_value IS NULL, 0, row_count - known_count) AS filled_rows",
        "IF(fill_value IS NULL, known_count, row_count) AS rows_after",
        "coalesce(fill_value - mean_value, 0) AS step",
        "coalesce(pow(stddev_value, 2) * (known_count - 1), 0) AS squares",
    )
    mean_after = "coalesce(mean_value, fill_value) + step * filled_rows / rows_after"
    sum_squares_after = "squares + step * step * known_count * filled_rows / rows_after"
    return fill_stats.selectExpr(
        "column_name",
        "fill_method",
        "fill_value",
        "filled_rows",
        "mean_value AS mean_before",
        f"IF(rows_after > 0, {mean_after}, NULL) AS mean_after",
        "stddev_value AS stddev_before",
        f"IF(rows_after > 1, sqrt(({sum_squares_after}) / (rows_after - 1)), NULL) AS stddev_after",
    )
