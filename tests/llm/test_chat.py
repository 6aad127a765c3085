"""Tests for chat formatting. All chat turns and tool calls are synthetic."""

import json
import random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.llm.support import MULTI_PARTITION_SETTINGS, add_conflicting_columns
from tests.support import create_df, get_physical_plan, collect_rows, settings
from tillhouse.llm import tool_calls
from tillhouse.llm.chat import format_conversations, format_messages
from tillhouse.llm.json_values import parse_json, find_schema_violations

CHAT_LOG_SCHEMA = "conv_id long, turn long, role string, text string, call_id string, tool string, depends_on array<string>"
SEARCH_TOOL_SCHEMA = {
    "type": "object",
    "required": ["query"],
    "additionalProperties": False,
    "properties": {
        "query": {"type": "string"},
        "limit": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
        "sort": {"enum": ["new", 1]},
        "sites": {
            "type": "array",
            "items": {"required": ["host"], "additionalProperties": {"type": "string"}},
        },
    },
}
TOOL_SCHEMAS = {"search": SEARCH_TOOL_SCHEMA, "any": {}}


def make_tool_call(
    conv_id, turn, call_id, depends_on=None, arguments="{}", tool="any"
) -> tuple:
    return conv_id, turn, "tool_call", arguments, call_id, tool, depends_on


def result(conv_id, turn, call_id, text="ok") -> tuple:
    return conv_id, turn, "tool_result", text, call_id


def test_formats_conversation_as_canonical_json(spark):
    log_rows = [
        (1, 9, "assistant", "Done."),
        result(1, 4, "b", "page"),
        result(1, 5, "a", "hits"),
        make_tool_call(
            1,
            2,
            "b",
            ["a", None, "a"],
            '{ "z": [1.50, {"b": null, "a": "\\u00e9"}], "a": true }',
        ),
        make_tool_call(1, 3, "a", None, '{"query": "x"}', "search"),
        (1, 1, "user", 'Say "hi"\n'),
    ]
    formatted_df = format_conversations(
        create_df(spark, CHAT_LOG_SCHEMA, log_rows), TOOL_SCHEMAS
    )
    expected = (
        '{"conv_id":1,"messages":[{"content":"Say \\"hi\\"\\n","role":"user"},'
        '{"arguments":{"query":"x"},"call_id":"a","role":"tool_call","tool":"search"},'
        '{"call_id":"a","content":"hits","role":"tool_result","tool":"search"},'
        '{"arguments":{"a":true,"z":[1.5,{"a":"é","b":null}]},"call_id":"b","depends_on":["a"],'
        '"role":"tool_call","tool":"any"},'
        '{"call_id":"b","content":"page","role":"tool_result","tool":"any"},'
        '{"content":"Done.","role":"assistant"}],"part":0}'
    )
    assert collect_rows(formatted_df) == [(1, 0, 6, [], expected)]
    assert expected == json.dumps(
        json.loads(expected), sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert "Python" not in get_physical_plan(formatted_df)


def test_orders_calls_after_dependencies_and_results_after_calls(spark):
    rng, log_rows = random.Random(0), []
    for conv_id in range(40):
        turns = rng.choices(range(10), k=12)
        for i in range(6):
            depends_on = [f"c{j}" for j in range(i) if rng.random() < 0.35]
            log_rows += [
                make_tool_call(conv_id, turns.pop(), f"c{i}", depends_on),
                result(conv_id, turns.pop(), f"c{i}"),
            ]
    for row in format_conversations(
        create_df(spark, CHAT_LOG_SCHEMA, log_rows), TOOL_SCHEMAS
    ).collect():
        messages = json.loads(row.record)["messages"]
        completed_ids = []
        for tool_call, tool_result in zip(messages[::2], messages[1::2]):
            assert set(tool_call["depends_on"]) <= set(completed_ids)
            assert (tool_result["role"], tool_result["call_id"]) == (
                "tool_result",
                tool_call["call_id"],
            )
            completed_ids.append(tool_call["call_id"])
        assert (len(completed_ids), row.problems) == (6, [])


def test_orders_long_dependency_chains_in_few_iterations(spark):
    chain_length, log_rows = 500, []
    for i in range(chain_length):
        depends_on = [f"c{j}" for j in (i - 1, i - 2, 0) if 0 <= j < i]
        log_rows += [
            make_tool_call(1, -i, f"c{i}", depends_on[:1]),
            make_tool_call(2, i or chain_length, f"c{i}", depends_on[:1]),
            make_tool_call(3, -i, f"c{i}", depends_on),
        ]
    with patch.object(
        tool_calls, "materialize_measured", wraps=tool_calls.materialize_measured
    ) as materialize_spy:
        messages = collect_rows(
            format_messages(create_df(spark, CHAT_LOG_SCHEMA, log_rows), TOOL_SCHEMAS),
            "conv_id",
            "position",
            "message",
        )
    assert [json.loads(message)["call_id"] for *_, message in messages] == [
        f"c{n}" for n in range(chain_length)
    ] * 3
    assert materialize_spy.call_count < 40


def test_only_calls_in_a_cycle_precede_their_dependencies(spark):
    rng, call_ids = random.Random(1), "abcdef"
    dependencies = {
        (conv_id, call_id): [dep for dep in call_ids if rng.random() < 0.22]
        for conv_id in range(60)
        for call_id in call_ids
    }
    log_rows = [
        make_tool_call(conv_id, rng.randrange(4), call_id, deps)
        for (conv_id, call_id), deps in dependencies.items()
    ]
    messages = format_messages(
        create_df(spark, CHAT_LOG_SCHEMA, log_rows), TOOL_SCHEMAS
    ).collect()
    rows_by_call = {
        (row.conv_id, json.loads(row.message)["call_id"]): row for row in messages
    }
    assert len(messages) == len(rows_by_call) == len(dependencies)
    for (conv_id, call_id), row in rows_by_call.items():
        unmet_deps = [
            dep
            for dep in dependencies[conv_id, call_id]
            if rows_by_call[conv_id, dep].position >= row.position
        ]
        assert bool(unmet_deps) == ("circular dependency" in row.problems)
        for dep in unmet_deps:
            reachable = {dep}
            for _ in call_ids:
                reachable |= {
                    neighbor
                    for node in reachable
                    for neighbor in dependencies[conv_id, node]
                }
            assert call_id in reachable


def test_reports_problems_without_dropping_messages(spark):
    cases = [
        (make_tool_call(None, 1, "a"), []),
        (result(None, 2, "a"), []),
        (make_tool_call(1, 1, "a"), []),
        (result(1, 2, "a"), []),
        (make_tool_call(1, 3, "a"), ["repeated call id"]),
        (result(1, 4, "a"), ["repeated result"]),
        (result(1, 5, "b"), ["result without call"]),
        (make_tool_call(1, 6, None), ["call without id"]),
        (result(1, 7, None), ["result without call"]),
        ((1, 8, None, None), []),
        ((1, None, "user", ""), []),
        (
            make_tool_call(2, 1, "b", ["gone"], tool=None),
            ["call without result", "unknown dependency", "unknown tool"],
        ),
        (
            make_tool_call(2, 2, "c", ["c"], None),
            ["call without result", "circular dependency", "arguments are not JSON"],
        ),
        (
            make_tool_call(3, 2, "y", ["x"]),
            ["call without result", "circular dependency"],
        ),
        (
            make_tool_call(3, 1, "x", ["y"], "{}", "search"),
            ["call without result", "$.query: missing"],
        ),
    ]
    log_df = add_conflicting_columns(
        create_df(spark, CHAT_LOG_SCHEMA, [row for row, _ in cases] * 2),
        "problems",
        "position",
        "call",
    )
    actual = collect_rows(
        format_messages(log_df, TOOL_SCHEMAS), "conv_id", "position", "problems"
    )
    assert [(conv_id, problems) for conv_id, _, problems in actual] == [
        (row[0], problems) for row, problems in cases
    ]


def test_splits_large_conversation_with_tied_turns(spark):
    texts = [f"{i:068d}" for i in range(3000)]
    log_rows = [("long", i // 2000, "user", text) for i, text in enumerate(texts)]
    log_df = create_df(
        spark,
        "conv_id string, turn int, role string, text string",
        [*log_rows, ("wide", 0, "user", "x" * 10**6)],
    )
    with settings(spark, MULTI_PARTITION_SETTINGS):
        parts_df = format_conversations(log_df, {}, 10_000)
        records = [json.loads(record) for *_, record in collect_rows(parts_df)]
    assert [(record["conv_id"], len(record["messages"])) for record in records] == [
        ("long", 100)
    ] * 30 + [("wide", 1)]
    contents = [
        message["content"] for record in records for message in record["messages"]
    ]
    assert sorted(contents[:2000]) + sorted(contents[2000:]) == [*texts, "x" * 10**6]


def test_validates_arguments_against_schema(spark):
    cases = {
        '{"query": "", "limit": null, "sort": 1, "sites": []}': [],
        '{"query": "q", "limit": 2.0, "sort": "new"}': [],
        '{"query": null, "limit": 0}': [
            "$.query: not of type string",
            "$.limit: below 1",
        ],
        '{"query": "q", "limit": 9.5}': [
            "$.limit: not of type integer or null",
            "$.limit: above 9",
        ],
        '{"query": "q", "limit": "50"}': ["$.limit: not of type integer or null"],
        '{"Query": "q", "sort": "1"}': [
            "$.query: missing",
            "$.sort: not an allowed value",
            "$.Query: unknown",
        ],
        '{"query": "q", "sites": [{"host": 1}, {}, {}]}': [
            "$.sites[].*: not of type string",
            "$.sites[].host: missing",
        ],
        "[1]": ["$: not of type object"],
        "null": ["$: not of type object"],
    }
    json_df = create_df(spark, "text string", [(text,) for text in cases]).withColumn(
        "value", parse_json(F.col("text"))
    )
    assert (
        dict(
            collect_rows(
                json_df.select(
                    "text",
                    find_schema_violations(F.col("value"), SEARCH_TOOL_SCHEMA).alias(
                        "found"
                    ),
                )
            )
        )
        == cases
    )
    with pytest.raises(ValueError, match="cannot check pattern"):
        find_schema_violations(F.col("value"), {"items": {"pattern": "a"}})


def test_parse_json_returns_null_for_invalid_input(spark):
    invalid_texts = [
        None,
        "",
        "{",
        "{} x",
        "{},0",
        "{}]",
        "{},1]",
        "{'a': 1}",
        '{"a": 1, "a": 2}',
        "NaN",
        "[" * 5000,
    ]
    json_df = create_df(spark, "text string", [(text,) for text in invalid_texts])
    assert json_df.filter(parse_json(F.col("text")).isNotNull()).isEmpty()


def test_handles_empty_input(spark):
    assert format_conversations(
        create_df(spark, CHAT_LOG_SCHEMA, []), TOOL_SCHEMAS
    ).isEmpty()
