"""Tests for tool-call linking and JSON Schema validation. All chats and tools are synthetic."""

import json
from graphlib import TopologicalSorter
from random import Random

import pytest
from pyspark.sql import functions as F

from foliograph.llm.chat import (
    TOOL_CALLS_SCHEMA,
    format_chats,
    link_tool_calls,
    with_empty_tool_columns,
)
from foliograph.llm.json_schema import strict_variant, violations
from foliograph.llm.tables import read_corpus_table
from foliograph.operators import ranking
from tests.llm.support import assert_jvm_only, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, stored

MESSAGES_SCHEMA = f"conv_id bigint, turn bigint, role string, text string, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"a": {"type": "number"}},
        "required": ["a"],
    },
    "now": {},
}


def call(
    call_id: str, *depends_on: str, name: str = "now", arguments: str | None = "{}"
) -> dict:
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_tool_call_message(conv_id: int, turn: int, *calls: dict) -> tuple:
    return conv_id, turn, "assistant", "", list(calls)


def result(conv_id: int, turn: int | None, call_id: str, text: str = "") -> tuple:
    return conv_id, turn, "tool", text, None, call_id


def test_chat_is_ordered_linked_and_serialized_as_canonical_json(spark):
    raw_arguments = '{ "z": [1.50, {"y":1, "x":null}], "a": 1 }'
    rows = [
        (1, 9, "assistant", 'It is "3".\n'),
        result(1, 2, "sum", "3"),
        make_tool_call_message(
            1, 1, call("sum", "time", name="add", arguments=raw_arguments), call("time")
        ),
        result(1, 20, "time", "noon"),
        (1, 0, "user", "Héllo"),
    ]
    chats = format_chats(
        with_conflicting_columns(make_df(spark, MESSAGES_SCHEMA, rows)), TOOLS
    )
    expected = (
        '{"messages":[{"content":"Héllo","role":"user"},{"content":"","role":"assistant","tool_calls":['
        '{"arguments":{},"id":"time","name":"now"},'
        '{"arguments":{"a":1,"z":[1.5,{"x":null,"y":1}]},"depends_on":["time"],"id":"sum","name":"add"}]},'
        '{"content":"noon","name":"now","role":"tool","tool_call_id":"time"},'
        '{"content":"3","name":"add","role":"tool","tool_call_id":"sum"},'
        r'{"content":"It is \"3\".\n","role":"assistant"}]}'
    )
    assert_jvm_only(chats)
    assert_rows_equal(chats, [(1, 0, 1, 5, 2, True, [], expected)])


def test_reports_each_validation_error_without_dropping_messages(spark):
    chats = {
        "circular_dependency": [
            make_tool_call_message(0, 0, call("a", "b"), call("b", "a")),
            result(0, 1, "a"),
            result(0, 1, "b"),
        ],
        "invalid_arguments": [
            make_tool_call_message(1, 0, call("a", name="add", arguments='{"a":"1"}')),
            result(1, 1, "a"),
        ],
        "malformed_arguments": [
            make_tool_call_message(2, 0, call("a", arguments="{} x")),
            result(2, 1, "a"),
        ],
        "orphan_result": [result(3, 0, "a")],
        "repeated_call": [
            make_tool_call_message(4, 0, call("a")),
            make_tool_call_message(4, 0, call("a")),
            result(4, 1, "a"),
        ],
        "repeated_result": [
            make_tool_call_message(5, 0, call("a")),
            result(5, 1, "a"),
            result(5, 1, "a"),
        ],
        "unanswered_call": [make_tool_call_message(6, 0, call("a"))],
        "unknown_tool": [
            make_tool_call_message(7, 0, call("a", name=None)),
            result(7, 1, "a"),
        ],
        "unmet_dependency": [
            make_tool_call_message(8, 0, call("a", "b")),
            make_tool_call_message(8, 1, call("b")),
            *[result(8, 2, i) for i in "ab"],
        ],
    }
    messages = make_df(
        spark, MESSAGES_SCHEMA, [row for rows in chats.values() for row in rows]
    )
    expected = [
        (conv_id, len(rows), False, [problem])
        for conv_id, (problem, rows) in enumerate(chats.items())
    ]
    assert_rows_equal(
        format_chats(messages, TOOLS).select(
            "conv_id", "n_messages", "valid", "problems"
        ),
        expected,
    )
    linked = link_tool_calls(messages, TOOLS).filter("conv_id = 1")
    assert_rows_equal(
        linked, [(1, "a", 0, "add", 1, 1, ["$.a: type"], ["invalid_arguments"])]
    )


def test_calls_are_ordered_by_topological_level(spark):
    rng, rows, expected = Random(1), [], {}
    for conv_id in range(30):
        graph = {
            f"c{i}": [f"c{j}" for j in range(i) if rng.random() < 0.25]
            for i in rng.sample(range(12), 12)
        }
        rows += [
            make_tool_call_message(
                conv_id, 0, *[call(call_id, *deps) for call_id, deps in graph.items()]
            )
        ]
        rows += [result(conv_id, None, call_id) for call_id in graph]
        sorter, expected[conv_id] = TopologicalSorter(graph), []
        sorter.prepare()
        while level := sorter.get_ready():
            expected[conv_id] += [call_id for call_id in graph if call_id in level]
            sorter.done(*level)
    for chat in format_chats(make_df(spark, MESSAGES_SCHEMA, rows), TOOLS).collect():
        call_message, *results = json.loads(chat.json)["messages"]
        assert [
            tool_call["id"] for tool_call in call_message["tool_calls"]
        ] == expected[chat.conv_id]
        assert [tool_result["tool_call_id"] for tool_result in results] == expected.pop(
            chat.conv_id
        )
    assert not expected


def test_handles_nulls_ties_and_long_texts(spark):
    long_text = "word " * 300_000
    rows = [
        (None, 0, "user", "lost"),
        (1, None, "user", long_text),
        (1, 0, None, None),
        (1, 0, None, None),
    ]
    rows += [
        make_tool_call_message(
            1,
            1,
            None,
            {"id": None, "name": "now"},
            call("b", None, "", arguments="[1,"),
        )
    ]
    [chat] = format_chats(make_df(spark, MESSAGES_SCHEMA, rows), TOOLS).collect()
    calls = [{"arguments": {}, "id": "", "name": "now"}]
    calls += [{"arguments": "[1,", "depends_on": [""], "id": "b", "name": "now"}]
    assert json.loads(chat.json)["messages"] == [
        *[{"content": "", "role": ""}] * 2,
        {"content": "", "role": "assistant", "tool_calls": calls},
        {"content": long_text, "role": "user"},
    ]
    assert format_chats(make_df(spark, MESSAGES_SCHEMA, []), {}).collect() == []


def test_large_conversation_is_ranked_across_tasks_and_split_into_parts(
    spark, monkeypatch
):
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", 20)
    rows = [(1, turn, "user", str(turn)) for turn in range(250)] + [(2, 0, "user", "0")]
    parts = sorted(
        format_chats(
            make_df(spark, MESSAGES_SCHEMA, rows), TOOLS, messages_per_part=100
        ).collect()
    )
    assert [part[:4] for part in parts] == [
        (1, 0, 3, 100),
        (1, 1, 3, 100),
        (1, 2, 3, 50),
        (2, 0, 1, 1),
    ]
    texts = [
        message["content"]
        for part in parts
        for message in json.loads(part.json)["messages"]
    ]
    assert texts == [row[3] for row in rows]


def test_conversations_without_tool_calls_round_trip(spark, small_dir):
    chats = format_chats(
        with_empty_tool_columns(read_corpus_table(spark, small_dir, "conversations")),
        {},
    )
    actual = []
    for chat in chats.orderBy("conv_id").collect():
        parsed = json.loads(chat.json)
        assert chat.valid and chat.json == json.dumps(
            parsed, sort_keys=True, separators=",:", ensure_ascii=False
        )
        actual += [
            (chat.conv_id, message["role"], message["content"])
            for message in parsed["messages"]
        ]
    turns = sorted(
        stored(small_dir, "conversations"),
        key=lambda turn: (turn["conv_id"], turn["turn"]),
    )
    assert actual == [(turn["conv_id"], turn["role"], turn["text"]) for turn in turns]


def test_strict_variant_requires_a_single_complete_json_value(spark):
    cases = dict.fromkeys(
        [None, "", "{} {}", "1, 2", '1,"x"] x', '{"a":1,"a":2}', "{'a':1}", "NaN"]
    )
    cases |= {
        ' {"b":1e0, "a":"\\u00e9"} ': '{"a":"é","b":1.0}',
        "null": "null",
        "[]": "[]",
    }
    texts = make_df(spark, "text string", [(text,) for text in cases])
    assert (
        dict(texts.select("text", F.to_json(strict_variant(F.col("text")))).collect())
        == cases
    )


def test_schema_violations_include_json_path(spark):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": "integer", "minimum": 1, "exclusiveMaximum": 10},
            "unit": {"enum": ["m", 1, None]},
            "note": {"type": ["string", "null"], "maxLength": 3, "pattern": "^a"},
            "stops": {
                "type": "array",
                "minItems": 1,
                "items": {"type": "object", "required": ["x.y"]},
            },
        },
    }
    cases = {
        '{"n": 2.0, "unit": null, "note": null, "stops": [{"x.y": 1}]}': [],
        "{}": ["$.n: required"],
        "[]": ["$: type"],
        '{"n": null}': ["$.n: type"],
        '{"n": "5", "unit": "1"}': ["$.n: type", "$.unit: enum"],
        '{"n": 0.5, "other": null}': ["$.n: minimum", "$.n: type", "$.*: not allowed"],
        '{"n": 10, "note": "béta"}': [
            "$.n: exclusiveMaximum",
            "$.note: maxLength",
            "$.note: pattern",
        ],
        '{"n": true, "stops": []}': ["$.n: type", "$.stops: minItems"],
        '{"n": 1, "stops": [{}, null, {}]}': [
            "$.stops[].x.y: required",
            "$.stops[]: type",
        ],
    }
    texts = make_df(spark, "text string", [(text,) for text in cases])
    assert (
        dict(texts.select("text", violations(F.parse_json("text"), schema)).collect())
        == cases
    )


def test_validates_schema_composition_references_and_tuples(spark):
    schema = {
        "$defs": {
            "a/point": {
                "prefixItems": [{"type": "number"}, {"$ref": "#/$defs/step"}],
                "items": False,
            },
            "step": {"multipleOf": 0.1},
        },
        "maxProperties": 3,
        "properties": {
            "at": {"$ref": "#/$defs/a~1point", "minItems": 1},
            "limit": {
                "anyOf": [{"type": "integer", "minimum": 1}, {"type": "null"}],
                "default": None,
            },
            "size": {"oneOf": [{"multipleOf": 2}, {"multipleOf": 3}]},
            "tags": {"uniqueItems": True, "items": {"not": {"const": "none"}}},
            "$ref": {"allOf": [{"const": 1}, {"type": "number"}]},
        },
    }
    cases = {
        '{"at": [1, 0.3], "limit": null, "size": 9}': [],
        '{"at": "no array", "tags": [1, "1", null, {"a": 1}], "$ref": 1e0}': [],
        '{"at": []}': ["$.at: minItems"],
        '{"at": [null, 0.35, 1]}': [
            "$.at[0]: type",
            "$.at[1]: multipleOf",
            "$.at[]: not allowed",
        ],
        '{"limit": 0, "size": 6}': ["$.limit: anyOf", "$.size: oneOf"],
        '{"limit": "1", "size": 5}': ["$.limit: anyOf", "$.size: oneOf"],
        '{"tags": [{"a": 1, "b": 2}, {"b": 2.0, "a": 1}, "none"]}': [
            "$.tags: uniqueItems",
            "$.tags[]: not",
        ],
        '{"$ref": true, "a": 1, "b": 1, "c": 1}': [
            "$: maxProperties",
            "$.$ref: const",
            "$.$ref: type",
        ],
        None: [],
    }
    texts = make_df(spark, "text string", [(text,) for text in cases])
    validated = texts.select("text", violations(F.parse_json("text"), schema))
    assert_jvm_only(validated)
    assert dict(validated.collect()) == cases


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        ({"items": {"anyOf": [{"contains": {}}]}}, "contains"),
        ({"items": {"$ref": "#"}}, "recursive"),
        ({"$ref": "#/$defs/missing"}, "no definition"),
        ({"$ref": "other.json#/$defs/a", "$defs": {"a": {}}}, "no definition"),
    ],
)
def test_unsupported_schema_raises_value_error(spark, schema, complaint):
    with pytest.raises(ValueError, match=complaint):
        violations(F.parse_json("text"), schema)
