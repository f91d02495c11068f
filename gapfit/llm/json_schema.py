"""Validate JSON values against JSON Schemas using SQL expressions over variants."""

MAX_DEPTH = 3


def schema_violations(
    value: str, schema: str, path: str, depth: int = MAX_DEPTH
) -> str:
    """Build SQL that validates `value` against `schema` and returns an array of violations.

    Both are variant expressions. Supported keywords are ``type`` (single or list), ``enum``,
    ``minimum``, ``maximum``, ``required``, ``properties``, ``additionalProperties: false`` and
    ``items``; others are ignored. A value whose schema is nested more than `depth` levels is
    reported as too deep rather than accepted without validation.
    """

    def get_keyword(name: str, sql_type: str) -> str:
        return f"try_variant_get({schema}, '$.{name}', '{sql_type}')"

    def build_check(condition: str, error_code: str) -> str:
        return f"if({condition}, array('{error_code}:' || {path}), array())"

    number = f"try_cast(to_json({value}) AS double)"
    json_type = f"""CASE left(to_json({value}), 1)
        WHEN '{{' THEN 'object' WHEN '[' THEN 'array' WHEN '"' THEN 'string' WHEN 'n' THEN 'null'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""
    actual_types = f"array({json_type}, if({number} % 1 = 0, 'integer', ''))"
    allowed_types = f"coalesce({get_keyword('type', 'array<string>')}, array({get_keyword('type', 'string')}))"
    enum_values = (
        f"transform({get_keyword('enum', 'array<variant>')}, choice -> to_json(choice))"
    )
    is_out_of_range = f"{number} < {get_keyword('minimum', 'double')} OR {number} > {get_keyword('maximum', 'double')}"

    fields = f"try_cast({value} AS map<string, variant>)"
    properties = get_keyword("properties", "map<string, variant>")
    items = get_keyword("items", "variant")
    declared_keys = f"coalesce(map_keys({properties}), array())"
    missing_keys = (
        f"array_except({get_keyword('required', 'array<string>')}, map_keys({fields}))"
    )
    forbids_extra_keys = f"NOT {get_keyword('additionalProperties', 'boolean')}"
    extra_keys = f"if({forbids_extra_keys}, array_except(map_keys({fields}), {declared_keys}), NULL)"
    violations = [
        build_check(
            f"NOT arrays_overlap({allowed_types}, {actual_types})", "wrong_type"
        ),
        build_check(
            f"NOT array_contains({enum_values}, to_json({value}))", "not_in_enum"
        ),
        build_check(is_out_of_range, "out_of_range"),
        f"transform({missing_keys}, key -> 'missing:' || {path} || '.' || key)",
        f"transform({extra_keys}, key -> 'unexpected:' || {path} || '.' || key)",
    ]
    if depth:
        key, item = f"key{depth}", f"item{depth}"
        field_violations = schema_violations(
            f"{fields}[{key}]",
            f"{properties}[{key}]",
            f"{path} || '.' || {key}",
            depth - 1,
        )
        item_violations = schema_violations(item, items, f"{path} || '[]'", depth - 1)
        keys_to_validate = (
            f"array_intersect(map_keys({properties}), map_keys({fields}))"
        )
        elements = f"if({items} IS NULL, NULL, try_cast({value} AS array<variant>))"
        violations.append(
            f"flatten(transform({keys_to_validate}, {key} -> {field_violations}))"
        )
        violations.append(
            f"flatten(transform({elements}, {item} -> {item_violations}))"
        )
    else:
        violations.append(
            build_check(f"{properties} IS NOT NULL OR {items} IS NOT NULL", "too_deep")
        )
    return f"flatten(array_compact(array({', '.join(violations)})))"
