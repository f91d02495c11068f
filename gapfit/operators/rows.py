"""Filter, identify and preview rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfit.functions.missing import is_missing
from gapfit.functions.sql import quote
from gapfit.session import shuffle_partitions
from gapfit.sources.workspace import store


def split_by_null(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows where `column` is non-null and rows where it is null."""
    return df.where(f"{quote(column)} IS NOT NULL"), df.where(
        f"{quote(column)} IS NULL"
    )


def drop_incomplete_rows(
    df: DataFrame, subset: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null or NaN in any `subset` column (default: all columns)."""
    columns = df.columns if subset is None else subset
    return df.where(
        " AND ".join(f"NOT {is_missing(df, name)}" for name in columns) or "TRUE"
    )


def with_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Prepend a unique 64-bit ID and materialize the result so IDs are stable across reads."""
    return store(df.select(F.monotonically_increasing_id().alias(name), "*"))


def number_duplicates(
    df: DataFrame, name: str = "copy_no", chunk_rows: int = 100_000
) -> DataFrame:
    """Number duplicate rows from 0, so that all columns together form a deterministic unique key.

    A window would send all duplicates of a row to one task. To avoid that skew, they are counted
    map-side and regenerated; heavily duplicated rows are first split into chunks and repartitioned.
    """
    columns = [quote(column) for column in df.columns]
    counts_df = df.groupBy(*columns).agg(F.expr("count(1) AS _copies"))
    small_groups_df = counts_df.where(f"_copies <= {chunk_rows}").selectExpr(
        "*", "0L AS _first"
    )
    chunked_df = (
        counts_df.where(f"_copies > {chunk_rows}")
        .selectExpr("*", f"explode(sequence(0L, _copies - 1, {chunk_rows}L)) AS _first")
        .repartition(shuffle_partitions(df.sparkSession))
    )
    sequence_expr = f"sequence(_first, least(_first + {chunk_rows}, _copies) - 1)"
    return small_groups_df.union(chunked_df).selectExpr(
        *columns, f"explode({sequence_expr}) AS {quote(name)}"
    )


def preview(df: DataFrame, order_by: Sequence[str] = (), rows: int = 20) -> DataFrame:
    """Return the first `rows` rows. Pass `order_by` for a deterministic result."""
    return (df.orderBy(*map(quote, order_by)) if order_by else df).limit(rows)
