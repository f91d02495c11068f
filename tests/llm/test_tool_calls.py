"""Tests for linking, ordering, validating and serializing tool calls. All chats are synthetic."""

import json
import random
import re

import pytest

from gapfit.llm.tool_calls import format_chats
from tests.helpers import get_executed_plan, rows, table

MESSAGES_SCHEMA = "conv_id int, turn int, role string, text string, tool_calls string, tool_call_id string"
PLACE_SCHEMA = {
    "type": "object",
    "properties": {"zip": {"type": ["string", "null"]}},
    "required": ["zip"],
}
TOOLS = {
    "noop": {},
    "find": {
        "type": "object",
        "properties": {
            "n": {"type": "integer", "minimum": 1, "maximum": 9},
            "unit": {"enum": ["km", 5]},
            "places": {"type": "array", "items": PLACE_SCHEMA},
            "deep": {"items": {"items": {"items": {}}}},
        },
        "required": ["n"],
        "additionalProperties": False,
    },
}


@pytest.fixture(scope="module")
def tools(spark):
    records = [(name, json.dumps(schema)) for name, schema in TOOLS.items()]
    return table(spark, "name string, parameters string", records * 2)


def make_tool_call(call_id, *dependencies, name="noop", **fields):
    return {"id": call_id, "name": name, "after": list(dependencies), **fields}


def make_tool_call_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, json.dumps(calls), None


def make_tool_result_message(conv_id, turn, call_id):
    return conv_id, turn, "tool", f"turn {turn}", None, call_id


def make_text_message(conv_id, turn, text, role="user"):
    return conv_id, turn, role, text, None, None


def to_canonical_json(*messages):
    json_options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    return json.dumps({"messages": messages}, **json_options)


def test_chat_json_is_canonical_regardless_of_input_formatting(spark, tools):
    text = 'Say "é"\n\\ 🙂' + "x" * 200_000
    arguments = {"z": {"b": [1, None], "a": 1.5}, "a": True}
    noncanonical_json = ' { "a":true, "z": {"a": 1.50, "b": [1,null]} }'
    records = []
    for conv_id, raw_arguments in enumerate([arguments, noncanonical_json]):
        records += [
            make_tool_result_message(conv_id, 3, "b"),
            make_text_message(conv_id, 0, text),
            make_tool_result_message(conv_id, 4, "a"),
        ]
        records += [
            make_tool_call_message(
                conv_id,
                1,
                make_tool_call("b", "a", "a"),
                make_tool_call("a", arguments=raw_arguments),
            )
        ] * 2
        records += [make_text_message(conv_id, 2, "")]
    expected_calls = [
        {"id": "a", "name": "noop", "arguments": arguments},
        {"id": "b", "name": "noop", "after": ["a"]},
    ]
    expected_chat = to_canonical_json(
        {"role": "user", "content": text},
        {"role": "assistant", "tool_calls": expected_calls},
        {"role": "tool", "content": "turn 4", "tool_call_id": "a"},
        {"role": "tool", "content": "turn 3", "tool_call_id": "b"},
        {"role": "user", "content": ""},
    )
    messages_df = table(spark, MESSAGES_SCHEMA, records).selectExpr(
        "*", "1 AS id", "2 AS calls", "3 AS part"
    )
    formatted_df = format_chats(messages_df, tools)
    assert sorted(rows(formatted_df)) == [
        (conv_id, 0, expected_chat, 5, 2, [], True) for conv_id in (0, 1)
    ]
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop", get_executed_plan(formatted_df)
    )


def test_calls_and_results_are_topologically_sorted(spark, tools):
    rng, records = random.Random(0), []
    for conv_id in range(20):
        ids = [f"call {i}" for i in range(12)]
        calls = [
            make_tool_call(call_id, *rng.sample(ids[:i], min(i, 2)))
            for i, call_id in enumerate(ids)
        ]
        records.append(make_tool_call_message(conv_id, 0, *rng.sample(calls, 12)))
        records += [
            make_tool_result_message(conv_id, turn, call_id)
            for turn, call_id in enumerate(rng.sample(ids, 12), 1)
        ]
    for row in format_chats(table(spark, MESSAGES_SCHEMA, records), tools).collect():
        request, *results = json.loads(row.chat)["messages"]
        call_order = [call["id"] for call in request["tool_calls"]]
        assert (
            row.valid and [result["tool_call_id"] for result in results] == call_order
        )
        for i, call in enumerate(request["tool_calls"]):
            assert set(call.get("after", [])) <= set(call_order[:i])


def test_arguments_are_validated_against_tool_schema(spark, tools):
    cases = [
        ({"n": 9.0, "unit": 5, "places": [{"zip": None}, {"zip": "1", "more": 2}]}, []),
        (None, ["missing:find.n"]),
        ({"n": "1", "unit": "5"}, ["not_in_enum:find.unit", "wrong_type:find.n"]),
        ({"n": 0.5}, ["out_of_range:find.n", "wrong_type:find.n"]),
        ({"n": None, "m": 1}, ["unexpected:find.m", "wrong_type:find.n"]),
        ({"n": 1, "places": [{"zip": "1"}, {}]}, ["missing:find.places[].zip"]),
        ({"n": 1, "places": [{"zip": 1}]}, ["wrong_type:find.places[].zip"]),
        ({"n": 1, "deep": [[[1]]]}, ["too_deep:find.deep[][]"]),
        ([1], ["wrong_type:find"]),
        ('{"n": ', ["malformed_arguments:find"]),
    ]
    records = [
        make_tool_result_message(conv_id, 1, "a") for conv_id in range(len(cases))
    ]
    for conv_id, (arguments, _) in enumerate(cases):
        records.append(
            make_tool_call_message(
                conv_id, 0, make_tool_call("a", name="find", arguments=arguments)
            )
        )
    chat_rows = (
        format_chats(table(spark, MESSAGES_SCHEMA, records), tools)
        .orderBy("conv_id")
        .collect()
    )
    assert [row.problems for row in chat_rows] == [problems for _, problems in cases]


def test_reports_linking_errors_without_dropping_messages(spark, tools):
    cases = {
        "missing_result:a": [make_tool_call_message(0, 0, make_tool_call("a"))],
        "orphan_result:a": [make_tool_result_message(1, 0, "a")],
        "repeated_result:a": [
            make_tool_call_message(2, 0, make_tool_call("a")),
            make_tool_result_message(2, 1, "a"),
            make_tool_result_message(2, 2, "a"),
        ],
        "repeated_call_id:a": [
            make_tool_call_message(3, 0, make_tool_call("a"), make_tool_call("a")),
            make_tool_result_message(3, 1, "a"),
        ],
        "early_result:a": [
            make_tool_result_message(4, 0, "a"),
            make_tool_call_message(4, 1, make_tool_call("a")),
        ],
        "dependency_cycle": [
            make_tool_call_message(5, 0, make_tool_call("a", "a")),
            make_tool_result_message(5, 1, "a"),
        ],
        "unmet_dependency:b": [
            make_tool_call_message(6, 0, make_tool_call("a", "b")),
            make_tool_result_message(6, 1, "a"),
        ],
        "unknown_tool:other": [
            make_tool_call_message(7, 0, make_tool_call("a", name="other")),
            make_tool_result_message(7, 1, "a"),
        ],
        "missing_call_id": [
            make_tool_call_message(8, 0, make_tool_call(None)),
            make_tool_result_message(8, 1, None),
        ],
        "malformed_calls": [(9, 0, "assistant", None, "[{broken", None)],
        "missing_role": [
            make_text_message(10, 0, None, None),
            make_text_message(10, 0, "same turn"),
        ],
        "unplaced_message": [
            make_text_message(None, None, "a"),
            make_text_message(None, None, "b"),
        ],
    }
    messages_df = table(
        spark, MESSAGES_SCHEMA, [record for case in cases.values() for record in case]
    )
    actual = rows(
        format_chats(messages_df, tools).select("problems", "n_messages", "valid")
    )
    assert sorted(actual) == sorted(
        ([name], len(case), False) for name, case in cases.items()
    )


def test_large_conversation_is_split_into_bounded_parts(spark, tools):
    turns_df = spark.range(600).selectExpr(
        "id % 2 AS conv_id", "'user' AS role", "string(id) AS text"
    )
    messages_df = turns_df.selectExpr("*", "if(conv_id = 0, int(text), 0) AS turn")
    chat_rows = format_chats(
        messages_df, tools, part_turns=100, max_messages=60
    ).collect()
    ordered_parts = sorted(
        (row.part, row.chat) for row in chat_rows if row.conv_id == 0
    )
    texts = [
        message["content"]
        for _, chat in ordered_parts
        for message in json.loads(chat)["messages"]
    ]
    assert len(ordered_parts) == 6 and texts == [str(turn) for turn in range(0, 600, 2)]
    same_turn_parts = [row for row in chat_rows if row.conv_id == 1]
    assert sum(row.n_messages for row in same_turn_parts) == 300
    assert all(
        row.n_messages < 100 and row.problems == ["crowded"] for row in same_turn_parts
    )


def test_empty_input_returns_no_chats(spark, tools):
    assert format_chats(table(spark, MESSAGES_SCHEMA, []), tools.limit(0)).isEmpty()
