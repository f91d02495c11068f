"""SQL helpers for missing values: null in any column, and NaN in floating-point columns."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from gapfit.functions.sql import quote


def type_of(df: DataFrame, name: str) -> str:
    """Return the SQL type name of a column."""
    return df.schema[name].dataType.simpleString()


def is_integer(df: DataFrame, name: str) -> bool:
    """Return whether a column has an integral type, in which case an imputed mean is truncated."""
    return isinstance(df.schema[name].dataType, IntegralType)


def is_missing(df: DataFrame, name: str) -> str:
    """Build a SQL predicate that is true where the column is null or NaN."""
    if _is_floating(df, name):
        return f"({quote(name)} IS NULL OR isnan({quote(name)}))"
    return f"({quote(name)} IS NULL)"


def known(df: DataFrame, name: str) -> str:
    """Build SQL that replaces NaN with null, preserving the column's type."""
    return f"nanvl({quote(name)}, NULL)" if _is_floating(df, name) else quote(name)


def as_double(name: str) -> str:
    """Build SQL that casts a column to double and replaces NaN with null."""
    return f"nanvl(DOUBLE({quote(name)}), NULL)"


def as_double_or_default(df: DataFrame, name: str, default_expr: str) -> str:
    """Build SQL that casts a column to double and replaces null and NaN with `default_expr`."""
    double_expr = f"DOUBLE({quote(name)})" if is_integer(df, name) else as_double(name)
    return f"coalesce({double_expr}, {default_expr})"


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (FloatType, DoubleType))
