"""Build Spark SQL expression strings.

Operators that transform every column of a wide table build their expressions as strings and apply
them in one ``selectExpr``. ``Column`` objects produce the same query plan, but each costs several
Py4J calls, which adds up to seconds for sixty columns.
"""

import json
import math
import re
import zlib
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame


def quote(name: str) -> str:
    """Quote a column name so that spaces, dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Any) -> str:
    """Render a value as a SQL literal. Floats keep full precision; unknown types become strings."""
    if value is None:
        return "NULL"
    if isinstance(value, (bool, int)):
        return str(value).upper()
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"DOUBLE('{value}')"
    # Also escape dollar signs, because Spark substitutes ${...} even inside string literals.
    escaped = re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", str(value))
    return f"'{escaped}'"


def array_of(expressions: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(expressions)})"


def array_literal(values: Iterable[Any], element_type: str) -> str:
    """Build a constant array that is a single query plan node regardless of its length."""
    values_json = json.dumps(list(values), ensure_ascii=False, default=str)
    return f"from_json({literal(values_json)}, {literal(f'array<{element_type}>')})"


def map_lookup(mapping: Mapping[str, float], key_expr: str) -> str:
    """Build SQL that looks up `key_expr` in `mapping`, returning null if it is absent.

    Spark map lookups are linear scans, so the entries are hashed into many small buckets.
    """
    buckets: list[dict[str, float]] = [{} for _ in range(len(mapping) // 16 + 1)]
    for key, value in mapping.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    bucket_expr = f"INT(crc32({key_expr}) % {len(buckets)})"
    return f"{array_literal(buckets, 'map<string, double>')}[{bucket_expr}][{key_expr}]"


def count_below(bounds: Sequence[float], value: str) -> str:
    """Build SQL that counts how many of the ascending `bounds` are less than the column `value`.

    Short lists use direct comparisons, which support codegen. Longer lists use binary search,
    which requires a lambda that Spark evaluates in interpreted mode.
    """
    if len(bounds) < 12:
        return " + ".join(f"INT({literal(bound)} < {value})" for bound in bounds) or "0"
    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    probe = f"get({array_literal(bounds, 'double')}, _below + _step - 1)"
    return (
        f"aggregate({array_of(map(str, steps))}, 0, "
        f"(_below, _step) -> IF({probe} < {value}, _below + _step, _below))"
    )


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace existing columns and append new ones in one projection, preserving column order."""
    if not expressions:
        return df
    projection = {name: quote(name) for name in df.columns}
    projection.update(
        {name: f"{sql} AS {quote(name)}" for name, sql in expressions.items()}
    )
    return df.selectExpr(*projection.values())
