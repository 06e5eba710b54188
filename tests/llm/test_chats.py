"""Test tool-call linking against hand-computed results. All chat turns are synthetic."""

import json
from itertools import permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from postpulse.llm import json_schema
from postpulse.llm.chats import format_conversations
from postpulse.llm.tool_markup import ToolCall, topological_sort
from tests.llm import corpus

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
WEATHER_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 1, "pattern": "^[A-Z]"},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "units": {"type": "array", "items": {"enum": ["C", "F", 1]}, "maxItems": 2},
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"weather": WEATHER_TOOL_SCHEMA, "any": {}}


def make_tool_call(call_id, name="any", **fields):
    return (
        f"<tool_call>{json.dumps({'name': name, 'id': call_id, **fields})}</tool_call>"
    )


def result(call_id, content="ok"):
    return (
        f"<tool_result>{json.dumps({'id': call_id, 'content': content})}</tool_result>"
    )


INVALID_CONVERSATIONS = {
    "missing_result a": [("assistant", make_tool_call("a"))],
    "orphan_result a": [("tool", result("a"))],
    "repeated_result a": [
        ("assistant", make_tool_call("a")),
        ("tool", result("a") + result("a")),
    ],
    "repeated_call_id a": [
        ("assistant", make_tool_call("a")),
        ("tool", result("a")),
        ("assistant", make_tool_call("a")),
    ],
    "unknown_tool a": [
        ("assistant", make_tool_call("a", "other")),
        ("tool", result("a")),
    ],
    "invalid_arguments a $.city: required": [
        ("assistant", make_tool_call("a", "weather")),
        ("tool", result("a")),
    ],
    "dependency_cycle a": [
        ("assistant", make_tool_call("a", depends_on=["a"])),
        ("tool", result("a")),
    ],
    "unknown_dependency z": [
        ("assistant", make_tool_call("a", depends_on=["z"])),
        ("tool", result("a")),
    ],
    "unknown_dependency b": [
        ("assistant", make_tool_call("a", depends_on=["b"])),
        ("assistant", make_tool_call("b")),
        ("tool", result("a") + result("b")),
    ],
    "malformed_call": [
        (
            "assistant",
            '<tool_call>{"id": "a", '
            + make_tool_call(3)
            + make_tool_call("b", arguments=[1]),
        ),
    ],
    "malformed_result": [("tool", None), ("tool", "plain words")],
    "unknown_role": [(None, None), ("narrator", make_tool_call("a"))],
}


def test_results_follow_their_calls_in_dependency_order(spark):
    arguments = '{"days": 2.0, "city": "Z\\u00fcrich"}'
    calls = make_tool_call("b", depends_on=["a"]) + make_tool_call(
        "a", "weather", arguments=arguments
    )
    turns = [
        (1, 0, "user", 'Rain "today"?\x1f'),
        (1, 1, "tool", result("b", {"z": 1.0, "y": None})),
        (1, 2, "assistant", "One moment. " + calls),
        (1, 3, "assistant", "No."),
        (1, 900, "tool", result("a", "dry")),
    ]
    conflicting_columns = dict.fromkeys(("origin", "part"), lit(0))
    turns_df = spark.createDataFrame(turns * 2, TURNS_SCHEMA).withColumns(
        conflicting_columns
    )
    expected_messages = (
        r'[{"content":"Rain \"today\"?\u001f","role":"user"},'
        '{"content":"One moment.","role":"assistant","tool_calls":['
        '{"arguments":{"city":"Zürich","days":2},"depends_on":[],"id":"a","name":"weather"},'
        '{"arguments":{},"depends_on":["a"],"id":"b","name":"any"}]},'
        '{"content":"dry","name":"weather","role":"tool","tool_call_id":"a"},'
        r'{"content":"{\"y\":null,\"z\":1}","name":"any","role":"tool","tool_call_id":"b"},'
        '{"content":"No.","role":"assistant"}]'
    )
    assert format_conversations(turns_df, TOOLS).collect() == [
        (1, 0, expected_messages, 5, 2, 2, [], True)
    ]


def test_reports_validation_errors_per_conversation(spark):
    conversations = enumerate(INVALID_CONVERSATIONS.values())
    turns = [
        (n, turn, *message)
        for n, messages in conversations
        for turn, message in enumerate(messages)
    ]
    rows = sorted(
        format_conversations(
            spark.createDataFrame(turns, TURNS_SCHEMA), TOOLS
        ).collect()
    )
    assert [(row.errors, row.valid) for row in rows] == [
        ([error], False) for error in INVALID_CONVERSATIONS
    ]


def test_reports_duplicate_turn_numbers_and_null_keys(spark):
    keys = [(1, 0), (1, 0), (1, 1), (2, None), (None, 0), (None, 1)]
    turns = [(*key, "user", text) for key, text in zip(keys, "abcdef")]
    result_df = format_conversations(spark.createDataFrame(turns, TURNS_SCHEMA), TOOLS)
    rows = result_df.orderBy("part", "conv_id").collect()
    assert [(row.conv_id, row.part, row.n_messages, row.errors) for row in rows] == [
        (None, None, 1, ["missing_position"]),
        (None, None, 1, ["missing_position"]),
        (1, None, 1, ["repeated_turn 0"]),
        (2, None, 1, ["missing_position"]),
        (1, 0, 2, ["repeated_turn 0"]),
    ]


def test_skewed_turn_number_or_call_id_respects_max_turns_without_data_loss(spark):
    turns = [(1, n % 3, "user", f"text {n}") for n in range(300)]
    turns += [
        (2, 0, "assistant", make_tool_call("a")),
        *((2, n, "tool", result("a")) for n in range(1, 300)),
    ]
    rows = format_conversations(
        spark.createDataFrame(turns, TURNS_SCHEMA), TOOLS, max_turns=10
    ).collect()
    assert max(row.n_messages for row in rows) == 10
    assert (
        sum(row.n_messages for row in rows) == 600
        and sum(row.n_linked for row in rows) == 1
    )


def test_splitting_long_conversation_preserves_all_messages(spark):
    texts = [*corpus.EDGE_CASE_TEXTS, corpus.LONG_TEXT, *corpus.words(0, 1000)]
    turns_df = spark.createDataFrame(
        [(1, n, "user", text) for n, text in enumerate(texts)], TURNS_SCHEMA
    )
    rows = (
        format_conversations(turns_df, TOOLS, max_turns=100).orderBy("part").collect()
    )
    assert max(row.n_messages for row in rows) == 100
    contents = [
        message["content"] for row in rows for message in json.loads(row.messages)
    ]
    assert contents == [text or "" for text in texts]
    assert format_conversations(turns_df.limit(0), TOOLS).collect() == []


@given(st.permutations("abcde"), st.sets(st.tuples(*[st.sampled_from("abcde")] * 2)))
def test_topological_sort_returns_first_valid_permutation(call_ids, edges):
    calls = [
        ToolCall(call_id, "any", "{}", [a for a, b in edges if a < b == call_id])
        for call_id in call_ids
    ]
    expected = next(
        order
        for order in permutations(calls)
        if all(
            {c.id for c in order[:i]} >= {*call.depends_on}
            for i, call in enumerate(order)
        )
    )
    assert topological_sort(calls) == (list(expected), [])


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ({"city": "Oslo", "days": 7, "units": ["C", 1]}, []),
        (
            {"city": "", "days": True},
            ["$.city: minLength", "$.city: pattern", "$.days: type"],
        ),
        (
            {"days": 8, "wind": 1},
            ["$.city: required", "$.days: maximum", "$.wind: not allowed"],
        ),
        (
            {"city": "Oslo", "units": ["C", True, "F"]},
            ["$.units: maxItems", "$.units[1]: enum"],
        ),
    ],
)
def test_schema_violations(arguments, expected):
    assert list(json_schema.find_violations(arguments, WEATHER_TOOL_SCHEMA)) == expected


def test_rejects_unsupported_schema_keywords():
    with pytest.raises(ValueError, match="oneOf"):
        json_schema.validate_schema({"properties": {"a": {"oneOf": []}}})


def test_ambiguous_json_is_not_parsed():
    texts = ['{"a": 1, "a": 2}', '{"a": NaN}', '{"a": 1e999}', r'{"a": "\ud800"}']
    texts += ["[]", "[" * 100_000]
    assert [json_schema.parse_object(text) for text in texts] == [None] * len(texts)
