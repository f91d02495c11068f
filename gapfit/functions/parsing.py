"""Strict parsing of strings into typed values.

Spark's casts are lenient: they accept ``1.5d``, ``2018-3`` and ``yes``. These expressions accept
one standard format per type and return null for anything else.
"""

from gapfit.functions.sql import literal

# Accepted format for each type, ordered from the narrowest type to the widest.
TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]++",
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": r"(?i:true|false)",
}

_QUOTED_FIELD_PATTERN = r' *+"(?:[^"]++|"")*+" *+'


def parse_as(expr: str, sql_type: str) -> str:
    """Build SQL that parses `expr` as `sql_type`, returning null for invalid values."""
    if sql_type == "string":
        return expr
    if sql_type not in TYPE_PATTERNS:
        raise ValueError(
            f"cannot parse text as {sql_type}; use one of {[*TYPE_PATTERNS, 'string']}"
        )
    return f"IF({matches_type_pattern(expr, sql_type)}, TRY_CAST({expr} AS {sql_type}), NULL)"


def matches_type_pattern(expr: str, sql_type: str) -> str:
    """Build SQL that checks whether `expr` fully matches the `sql_type` format, ignoring range."""
    pattern = rf"\A(?:{TYPE_PATTERNS[sql_type]})\z"
    return f"{expr} RLIKE {literal(pattern)}"


def csv_fields(line: str) -> str:
    """Build SQL that splits a CSV line into an array of unquoted fields.

    ``from_csv`` needs the field count up front and fails the job on a line with too many fields.
    """
    field_re = literal(rf"\G({_QUOTED_FIELD_PATTERN}|[^,]*+),")
    quoted_re = literal(rf"\A{_QUOTED_FIELD_PATTERN}\z")
    inner = "substr(trim(_field), 2, length(trim(_field)) - 2)"
    unquoted = f"""IF(_field RLIKE {quoted_re}, replace({inner}, '""', '"'), _field)"""
    quoted_split = f"transform(regexp_extract_all({line} || ',', {field_re}), _field -> {unquoted})"
    return f"""IF(contains({line}, '"'), {quoted_split}, split({line}, ','))"""


def ends_inside_quotes(line: str) -> str:
    """Build SQL that checks whether a CSV line ends with an unterminated quoted field."""
    open_field = r'"(?:[^"]++|"")*+'
    pattern = rf'\A(?:(?:{open_field}"|(?!"))[^,]*+,)*+{open_field}\z'
    return f"""contains({line}, '"') AND {line} RLIKE {literal(pattern)}"""


def closes_quotes(line: str) -> str:
    """Build SQL that checks whether a CSV line could close a multiline quoted field."""
    field_body = r'(?:[^"]++|"")*+'
    pattern = rf'\A{field_body}"(?:,(?:"{field_body}"?|[^,"]*+))*+\r?\z'
    return f"""contains({line}, '"') AND {line} RLIKE {literal(pattern)}"""
