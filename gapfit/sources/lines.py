"""Parse raw CSV data ingested as a table of ``file_name``, ``line_no`` and ``line_text``.

Line 1 of each file is its header, and there are no multiline records. Lines are never grouped by
file, so one large file does not cause task skew.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gapfit.functions.batches import coalesce_batches
from gapfit.functions.parsing import (
    TYPE_PATTERNS,
    csv_fields,
    matches_type_pattern,
    parse_as,
)
from gapfit.functions.sql import array_literal, literal, quote

LINE_KEY = ["file_name", "line_no"]

_TYPES = [*TYPE_PATTERNS, "string"]
_INT, _BIGINT, _DOUBLE, _DATE, _BOOLEAN, _STRING = range(len(_TYPES))


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Filter out headers and lines that are empty or contain only spaces."""
    return lines.where("line_no != 1 AND trim(line_text) != ''")


def parse_lines(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Split data lines into string columns by position; empty and missing fields become null."""
    fields_expr = (
        f"transform({csv_fields('line_text')}, field -> nullif(field, '')) AS fields"
    )
    column_exprs = [
        f"get(fields, {i}) AS {quote(name)}" for i, name in enumerate(column_names)
    ]
    return filter_data_lines(lines).selectExpr(fields_expr).selectExpr(*column_exprs)


def infer_schema(lines: DataFrame) -> DataFrame:
    """Return the ``column_no``, ``column_name`` and ``inferred_type`` of each field.

    Names come from the first file that has a header. The type is the narrowest that fits every
    value at that position across all files; a column without values defaults to string.
    """
    fields_expr = csv_fields("line_text")
    header_df = (
        lines.where("line_no = 1 AND trim(line_text) != ''")
        .selectExpr("min_by(line_text, file_name) AS line_text")
        .selectExpr(f"posexplode({fields_expr}) AS (position, name)")
    )
    type_bounds_df = (
        filter_data_lines(lines)
        .selectExpr(f"posexplode({fields_expr}) AS (position, value)")
        .where("value != ''")
        .selectExpr("position", "value", f"{parse_as('value', 'bigint')} AS whole")
        .selectExpr(
            "position",
            f"""CASE
                WHEN whole BETWEEN {-(2**31)} AND {2**31 - 1} THEN {_INT}
                WHEN whole IS NOT NULL THEN {_BIGINT}
                WHEN {matches_type_pattern("value", "double")} THEN {_DOUBLE}
                WHEN {parse_as("value", "date")} IS NOT NULL THEN {_DATE}
                WHEN {matches_type_pattern("value", "boolean")} THEN {_BOOLEAN}
                ELSE {_STRING}
            END AS kind""",
        )
        .groupBy("position")
        .agg(F.expr("min(kind) AS narrowest"), F.expr("max(kind) AS widest"))
    )
    # Mixed numeric types are promoted to the widest; any other mix falls back to string.
    common_type_expr = (
        f"IF(widest <= {_DOUBLE} OR narrowest = widest, widest, {_STRING})"
    )
    return header_df.join(type_bounds_df, "position", "left").selectExpr(
        "position + 1 AS column_no",
        "nullif(name, '') AS column_name",
        f"{array_literal(_TYPES, 'string')}[{common_type_expr}] AS inferred_type",
    )


def validate_lines(
    lines: DataFrame, schema: str, error_codes: Mapping[str, str] | None = None
) -> DataFrame:
    """Deduplicate a table or stream of lines and validate them against a declared schema.

    Appends a ``status`` and the typed fields, which are null unless the status is ``ok``. Any
    other status is ``field_count`` or identifies the first malformed field, as ``bad_<column>`` or
    its entry in `error_codes`. Surrounding spaces are trimmed, and an empty value is a valid null.
    """
    fields = StructType.fromDDL(schema).fields
    line_columns = [*LINE_KEY, "line_text"]
    raw_exprs = [f"nullif(trim(get(_fields, {i})), '')" for i in range(len(fields))]
    parse_exprs, checks, output_exprs = [], [], []
    for i, (field, raw_expr) in enumerate(zip(fields, raw_exprs)):
        error_code = (error_codes or {}).get(field.name, f"bad_{field.name}")
        parse_exprs.append(
            f"{parse_as(raw_expr, field.dataType.simpleString())} AS _value_{i}"
        )
        checks.append(
            f"WHEN _value_{i} IS NULL AND {raw_expr} IS NOT NULL THEN {literal(error_code)}"
        )
        output_exprs.append(
            f"IF(status = 'ok', _value_{i}, NULL) AS {quote(field.name)}"
        )
    count_check = f"WHEN size(_fields) != {len(fields)} THEN 'field_count'"
    return (
        _deduplicate_lines(filter_data_lines(lines).select(*line_columns))
        .selectExpr(*line_columns, f"{csv_fields('line_text')} AS _fields")
        .selectExpr("*", *parse_exprs)
        .selectExpr(
            "*", f"CASE {count_check} {' '.join(checks)} ELSE 'ok' END AS status"
        )
        .selectExpr(*line_columns, "status", *output_exprs)
    )


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches):
            grouped = table.group_by(table.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    if lines.isStreaming:
        # Streaming deduplication has no map-side combine, so a hot key would overload one task.
        lines = lines.mapInArrow(deduplicate_within_batches, lines.schema)
    return lines.dropDuplicates(LINE_KEY)
