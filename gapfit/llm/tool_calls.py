"""Format tool-calling chats as canonical JSON, using only DataFrame functions.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may have ``tool_calls``, a JSON array
of objects with an ``id``, a ``name``, ``arguments`` (an object or its JSON-encoded string) and
``after``, the ids of the calls it depends on. A result references its call by ``tool_call_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfit.llm.json_schema import schema_violations
from gapfit.sources.workspace import store

_CALLS_SCHEMA = (
    "array<struct<id: string, name: string, arguments: string, after: array<string>>>"
)

# Kahn's algorithm on one message's calls: each step emits the calls with no pending dependencies.
_IS_BLOCKED = "arrays_overlap(call.after, state.waiting.id) IS TRUE"
_SORTED_CALLS = f"""aggregate(
    listed,
    named_struct('ready', slice(listed, 1, 0), 'waiting', listed),
    (state, _) -> named_struct(
        'ready', concat(state.ready, filter(state.waiting, call -> NOT ({_IS_BLOCKED}))),
        'waiting', filter(state.waiting, call -> {_IS_BLOCKED})))"""

# Struct fields are listed in alphabetical order; variants sort their own keys.
_CANONICAL_JSON = """to_json(
    named_struct(
        'content', text,
        'role', role,
        'tool_call_id', tool_call_id,
        'tool_calls', transform(calls, call -> named_struct(
            'after', if(size(call.after) > 0, array_sort(array_distinct(call.after)), NULL),
            'arguments', coalesce(try_parse_json(call.arguments), call.arguments::variant),
            'id', call.id,
            'name', call.name)),
        'unparsed_calls', if(calls IS NULL, tool_calls, NULL)),
    map('ignoreNullFields', 'true'))"""


def format_chats(
    messages: DataFrame,
    tools: DataFrame,
    part_turns: int = 1024,
    max_messages: int = 8192,
) -> DataFrame:
    """Match calls to results, order and validate them, and serialise each conversation.

    `tools` has each tool's ``name`` and its JSON Schema as ``parameters``. A message's calls are
    topologically sorted by dependency, with ties kept in input order. Their results follow the
    message in that same order, regardless of when they arrived.

    Returns ``conv_id``, ``part``, ``chat`` (compact JSON with sorted keys and no null fields),
    ``n_messages``, ``n_calls``, ``problems`` (sorted validation errors) and ``valid`` (true if
    there are none). A part spans `part_turns` turns, which bounds the number of messages per row.

    Only duplicate rows are dropped. Invalid calls and results are kept and reported in
    ``problems``. Messages in the same turn are ordered by their JSON, and those with a null id or
    turn are grouped under a null id or part. If tied turns push a part over `max_messages`, it is
    split by hash into several rows flagged as ``crowded``. Text is preserved in full, even when
    empty. Other columns are ignored, and empty input returns no rows.
    """
    messages = _with_sorted_calls(messages)
    calls = messages.selectExpr("conv_id", "turn", "posexplode(calls) AS (step, call)")
    calls = store(calls.select("conv_id", "turn", "step", "call.*"))
    results = messages.where("tool_call_id IS NOT NULL").withColumn(
        "id", F.col("tool_call_id")
    )
    links = store(_match_calls_to_results(calls, results))

    entry_exprs = (
        f"{_CANONICAL_JSON} AS json",
        "coalesce(array_size(calls), 0) AS n_calls",
        "problems",
    )
    non_results = messages.where("tool_call_id IS NULL")
    result_entries = results.join(
        links.hint("shuffle_hash"), ["conv_id", "id"], "left"
    ).selectExpr(
        "conv_id",
        "coalesce(call.turn, turn) AS turn",
        "coalesce(call.step, -1) AS step",
        *entry_exprs,
    )
    entries = non_results.selectExpr(
        "conv_id", "turn", "-1 AS step", *entry_exprs
    ).union(result_entries)
    errors = _validate_call_links(calls, links).union(_validate_arguments(calls, tools))
    entries = entries.unionByName(
        errors.where("size(problems) > 0"), allowMissingColumns=True
    )
    return _assemble_conversation_parts(
        entries.withColumn("part", F.expr(f"turn div {part_turns}")), max_messages
    )


def _validation_errors_sql(**conditions: str) -> str:
    checks_sql = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"array_compact(array({checks_sql}))"


def _with_sorted_calls(messages: DataFrame) -> DataFrame:
    """Add each message's ``calls`` in topological order, with calls blocked by a cycle last."""
    optional_columns = [
        f"string({name if name in messages.columns else 'NULL'}) AS {name}"
        for name in ("tool_calls", "tool_call_id")
    ]
    errors_sql = _validation_errors_sql(
        unplaced_message="conv_id IS NULL OR turn IS NULL",
        missing_role="role IS NULL",
        malformed_calls="tool_calls IS NOT NULL AND listed IS NULL",
        dependency_cycle="size(sorted.waiting) > 0",
        missing_call_id="exists(listed, call -> call.id IS NULL)"
        " OR role = 'tool' AND tool_call_id IS NULL",
    )
    return (
        messages.selectExpr(
            "conv_id", "bigint(turn) AS turn", "role", "text", *optional_columns
        )
        .withColumn("listed", F.from_json("tool_calls", _CALLS_SCHEMA))
        .withColumn("sorted", F.expr(_SORTED_CALLS))
        .selectExpr(
            "*",
            "concat(sorted.ready, sorted.waiting) AS calls",
            f"{errors_sql} AS problems",
        )
    )


def _match_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per conversation and call id, with its earliest ``call`` and result."""
    join_keys = ["conv_id", "id"]
    call_hash = F.xxhash64("turn", "step", "name", "arguments")
    result_hash = F.xxhash64("turn", "text")
    call_summary = calls.groupBy(join_keys).agg(
        F.min(F.struct("turn", "step")).alias("call"),
        (F.min(call_hash) != F.max(call_hash)).alias("asked_again"),
    )
    result_summary = results.groupBy(join_keys).agg(
        F.min("turn").alias("result_turn"),
        (F.min(result_hash) != F.max(result_hash)).alias("answered_again"),
    )
    return call_summary.where("id IS NOT NULL").join(
        result_summary.hint("shuffle_hash"), join_keys, "full"
    )


def _validate_call_links(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Report unmet dependencies and call ids without exactly one call and one subsequent result."""
    errors_sql = _validation_errors_sql(
        missing_result="answered_again IS NULL",
        orphan_result="call IS NULL",
        repeated_call_id="asked_again",
        repeated_result="answered_again",
        early_result="result_turn < call.turn",
    )
    link_errors = links.selectExpr(
        "conv_id",
        "coalesce(call.turn, result_turn) AS turn",
        f"transform({errors_sql}, problem -> problem || ':' || id) AS problems",
    )
    dependencies = calls.selectExpr(
        "conv_id", "turn", "explode(array_compact(after)) AS id"
    )
    unmet_dependencies = dependencies.join(links, ["conv_id", "id"], "left").where(
        "call IS NULL OR call.turn > turn"
    )
    return link_errors.union(
        unmet_dependencies.selectExpr(
            "conv_id", "turn", "array('unmet_dependency:' || id)"
        )
    )


def _validate_arguments(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Validate call arguments against the tool's schema (the first in sort order, if several)."""
    schemas = tools.groupBy("name").agg(F.min("parameters").alias("parameters"))
    errors_sql = f"""CASE
        WHEN schema IS NULL THEN array(concat_ws(':', 'unknown_tool', name))
        WHEN value IS NULL THEN array('malformed_arguments:' || name)
        ELSE {schema_violations("value", "schema", "name")} END"""
    return (
        calls.join(store(schemas), "name", "left")
        .selectExpr(
            "*",
            "try_parse_json(coalesce(arguments, '{}')) AS value",
            "try_parse_json(parameters) AS schema",
        )
        .selectExpr("conv_id", "turn", f"explode({errors_sql}) AS problem")
        .selectExpr("conv_id", "turn", "array(problem) AS problems")
    )


def _assemble_conversation_parts(entries: DataFrame, max_messages: int) -> DataFrame:
    """Aggregate messages and errors into a row per conversation part, splitting oversized parts."""
    entries = entries.withColumn(
        "part_key", F.xxhash64("conv_id", F.isnull("conv_id"), "part")
    )
    message_counts = entries.where("step IS NOT NULL").groupBy("part_key").count()
    split_counts = message_counts.selectExpr(
        "part_key", f"ceil(count / {max_messages}) AS pieces"
    )
    message = F.when(F.isnotnull("step"), F.struct("turn", "step", "json", "n_calls"))
    return (
        entries.join(store(split_counts.where("pieces > 1")), "part_key", "left")
        .withColumn("piece", F.pmod(F.xxhash64("turn", "json", "problems"), "pieces"))
        .groupBy("conv_id", "part", "piece")
        .agg(
            F.sort_array(F.collect_set(message)).alias("messages"),
            F.flatten(F.collect_set("problems")).alias("found"),
        )
        .selectExpr(
            "conv_id",
            "part",
            """'{"messages":[' || array_join(messages.json, ',') || ']}' AS chat""",
            "size(messages) AS n_messages",
            "aggregate(messages.n_calls, 0, (total, n) -> total + n) AS n_calls",
            f"array_sort(array_union(found, {_validation_errors_sql(crowded='piece >= 0')})) AS problems",
            "size(problems) = 0 AS valid",
        )
    )
