"""Select, derive and reshape columns."""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from gapfit.functions.sql import array_literal, array_of, quote, with_expressions


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the requested columns that exist in `df`, deduplicated and in the requested order."""
    available = set(df.columns)
    return [name for name in dict.fromkeys(columns) if name in available]


def resolve_column_names(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Resolve names case-insensitively against `df`, leaving unmatched names unchanged."""
    by_lowercase = {name.lower(): name for name in df.columns}
    return [
        name if name in df.columns else by_lowercase.get(name.lower(), name)
        for name in names
    ]


def matching_columns(
    df: DataFrame,
    *,
    prefix: str = "",
    contains: str = "",
    exclude: Collection[str] = (),
) -> list[str]:
    """Return the column names that match both the prefix and the substring (case-sensitive)."""
    return [
        name
        for name in df.columns
        if name.startswith(prefix) and contains in name and name not in exclude
    ]


def select_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the requested columns, ignoring any that are missing from `df`."""
    return df.selectExpr(*map(quote, existing_columns(df, columns)))


def drop_columns(df: DataFrame, *column_lists: Iterable[str]) -> DataFrame:
    """Drop the columns in any of the lists, ignoring any that are missing from `df`."""
    return df.drop(*(name for names in column_lists for name in names))


def derive_columns(
    df: DataFrame,
    expressions: Mapping[str, str] | None = None,
    casts: Mapping[str, str] | None = None,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add columns from SQL expressions, then cast columns to SQL types, then rename columns."""
    derived_df = with_expressions(df, expressions or {})
    cast_exprs = {
        name: f"CAST({quote(name)} AS {dtype})" for name, dtype in (casts or {}).items()
    }
    return with_expressions(derived_df, cast_exprs).withColumnsRenamed(
        dict(renames or {})
    )


def unpivot_expressions(
    df: DataFrame, expressions: Iterable[str], *id_columns: str
) -> DataFrame:
    """Unpivot to one row per input row and expression, with its list ``position`` and ``value``.

    Grouping the result by position profiles any number of columns in one scan. The generated code
    stays small, whereas hundreds of separate aggregates exceed the JVM's compilation limits.
    """
    return df.selectExpr(
        *id_columns, f"posexplode({array_of(expressions)}) AS (position, value)"
    )


def name_at_position(columns: Sequence[str]) -> str:
    """Return SQL that maps the ``position`` from `unpivot_expressions` to a ``column_name``."""
    return f"{array_literal(columns, 'string')}[position] AS column_name"


def fill_missing_positions(
    agg_df: DataFrame, num_positions: int, count_columns: Sequence[str]
) -> DataFrame:
    """Add missing positions to an aggregate of `unpivot_expressions`, with 0 in `count_columns`."""
    positions_df = agg_df.sparkSession.range(num_positions, numPartitions=1).toDF(
        "position"
    )
    per_position_df = agg_df.hint("broadcast")
    return positions_df.join(per_position_df, "position", "left").fillna(
        0, list(count_columns)
    )
