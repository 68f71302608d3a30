"""Tests for tool call linking and validation. All conversations and tools are synthetic."""

from __future__ import annotations

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starwake.llm.json_values import canonical, parse, compile_schema, iter_violations
from starwake.llm.tool_calls import link_tool_calls, build_transcripts
from tests.llm.corpus import table, with_extra_columns
from tests.support.frames import assert_same_rows

MESSAGES_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string,"
    "tool_calls array<struct<id string, name string, arguments string, depends_on array<string>>>, tool_call_id string"
)
TOOL_SCHEMAS = {
    "add": {
        "type": "object",
        "properties": {"n": {"type": "integer"}},
        "additionalProperties": False,
    }
}


def make_tool_call(
    call_id: str | None,
    *depends_on: str | None,
    name: str | None = "add",
    arguments: str | None = "{}",
) -> dict:
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on) or None,
    }


def make_assistant_message(
    conv_id: int | None, turn: int | None, *calls: dict | None
) -> tuple:
    return conv_id, turn, "assistant", None, list(calls), None


def make_tool_response(
    conv_id: int | None, turn: int, call_id: str | None, text: str | None = "ok"
) -> tuple:
    return conv_id, turn, "tool", text, None, call_id


def test_conversation_is_serialized_as_canonical_json(spark):
    rows = [
        (1, 0, "user", 'Sum "é"', None, None),
        make_assistant_message(
            1,
            1,
            make_tool_call("b", "a", arguments='{ "n" : 2.0e0 }'),
            make_tool_call("a", arguments=None),
        ),
        make_tool_response(1, 2, "b", "3"),
        make_tool_response(1, 3, "a", None),
    ]
    messages = with_extra_columns(
        table(spark, MESSAGES_SCHEMA, rows * 2),
        "json",
        "facts",
        "content",
        "message_key",
    )
    expected = (
        '{"messages":[{"content":"Sum \\"é\\"","role":"user"},{"content":null,"role":"assistant","tool_calls":['
        '{"arguments":{},"id":"a","name":"add","result":null},'
        '{"arguments":{"n":2},"depends_on":["a"],"id":"b","name":"add","result":"3"}]}]}'
    )
    assert_same_rows(
        build_transcripts(link_tool_calls(messages, TOOL_SCHEMAS)),
        [(1, 0, expected, True)],
    )


def test_reports_all_validation_errors_without_dropping_messages(spark):
    cases = [
        (make_assistant_message(1, 0, make_tool_call(None), None), ["missing_id"]),
        (make_assistant_message(2, 0, make_tool_call("a")), ["missing_result"]),
        (make_assistant_message(2, 1, make_tool_call("a")), ["duplicate_id"]),
        (make_tool_response(2, 0, "a"), ["orphan_result"]),
        (make_tool_response(2, 5, None), ["orphan_result"]),
        (
            make_assistant_message(3, 0, make_tool_call("a", "b", None)),
            ["unresolved_dependency"],
        ),
        (make_tool_response(3, 1, "a"), None),
        (make_tool_response(3, 2, "a", "again"), ["orphan_result"]),
        (
            make_assistant_message(
                3, 3, make_tool_call("b", "a", "c"), make_tool_call("c", "b")
            ),
            ["dependency_cycle", "missing_result"],
        ),
        (
            make_assistant_message(4, 0, make_tool_call("a", name=None, arguments="{")),
            ["bad_json", "missing_result", "unknown_tool"],
        ),
        (
            make_assistant_message(5, 0, make_tool_call("a", arguments='{"n": true}')),
            ["invalid_arguments $.n: type"],
        ),
        (make_tool_response(5, 1, "a", "long " * 100_000), None),
        (make_assistant_message(None, 0, make_tool_call("a")), ["unplaced"]),
        (make_tool_response(None, 1, "a"), ["orphan_result", "unplaced"]),
        ((6, None, None, None, None, None), ["unplaced"]),
        ((7, 0, "user", "", [], None), []),
        ((7, 0, "user", "same turn", None, None), []),
    ]
    linked_df = link_tool_calls(
        table(spark, MESSAGES_SCHEMA, [row for row, _ in cases]), TOOL_SCHEMAS
    )
    expected = [
        (*row[:3], *problems) for row, problems in cases if problems is not None
    ]
    assert_same_rows(
        [(*row[:3], *row.problems) for row in linked_df.collect()], expected
    )
    assert build_transcripts(linked_df).where("is_sound").isEmpty()


def test_long_conversation_is_linked_in_dependency_order(spark, any_scale):
    rng, rows, call_ids = random.Random(2), [], []
    for turn in range(0, 3_000, 10):
        calls = []
        for step in range(1, rng.randint(2, 9)):
            calls.append(
                make_tool_call(
                    f"{turn}.{step}",
                    *rng.sample(call_ids[-12:], min(len(call_ids), rng.randint(0, 3))),
                )
            )
            call_ids.append(calls[-1]["id"])
            rows.append(
                make_tool_response(
                    1, turn + step, call_ids[-1], f"result {call_ids[-1]}"
                )
            )
        rows.append(make_assistant_message(1, turn, *rng.sample(calls, len(calls))))
    rng.shuffle(rows)
    parts = (
        build_transcripts(
            link_tool_calls(table(spark, MESSAGES_SCHEMA, rows), TOOL_SCHEMAS), 500
        )
        .orderBy("part")
        .collect()
    )
    assert [part.is_sound for part in parts] == [True] * 6

    seen_ids = set()
    for message in (
        message for part in parts for message in json.loads(part.json)["messages"]
    ):
        for step in message["tool_calls"]:
            assert (
                set(step.get("depends_on", ())) <= seen_ids
                and step["result"] == f"result {step['id']}"
            )
            seen_ids.add(step["id"])
    assert seen_ids == set(call_ids)


def test_empty_input(spark):
    assert build_transcripts(
        link_tool_calls(table(spark, MESSAGES_SCHEMA, []), TOOL_SCHEMAS)
    ).isEmpty()


_JSON_SCALARS = (
    st.none() | st.booleans() | st.integers() | st.floats(-1e15, 1e15) | st.text()
)


@settings(deadline=None, database=None)
@given(
    st.recursive(
        _JSON_SCALARS,
        lambda children: st.lists(children) | st.dictionaries(st.text(), children),
        max_leaves=20,
    )
)
def test_canonical_json_round_trips_regardless_of_formatting(value):
    text = canonical(value)
    assert json.loads(text) == value
    assert canonical(parse(json.dumps(value, indent=2, sort_keys=True))) == text


def test_canonical_json_normalizes_numbers():
    serialized = canonical(
        parse("[-0.0, 1.50, 1E2, 1e21, 1e-6, 1.5e-7, 12345678901234567890]")
    )
    assert serialized == "[0,1.5,100,1e+21,0.000001,1.5e-7,12345678901234567890]"


@pytest.mark.parametrize(
    "text",
    [
        "",
        "NaN",
        "1e999",
        '{"a":1,"a":2}',
        '"\\ud800"',
        "[" * 150 + "]" * 150,
        "[" * 200_000,
    ],
    ids=lambda text: text[:15],
)
def test_rejects_invalid_or_unsafe_json(text):
    with pytest.raises(ValueError):
        parse(text)


@pytest.mark.parametrize(
    ("schema", "good", "bad", "complaint"),
    [
        ({"type": ["integer", "null"]}, 2.0, 2.5, "$: type"),
        ({"enum": [1, "a"]}, 1.0, True, "$: enum"),
        ({"const": {"a": 1}}, {"a": 1}, {}, "$: const"),
        ({"exclusiveMinimum": 0}, "text", 0, "$: exclusiveMinimum"),
        ({"maxLength": 2, "pattern": "^a"}, "ab", "ba", "$: pattern"),
        ({"minItems": 1, "items": {"maximum": 3}}, [3], [1, 4], "$[1]: maximum"),
        ({"required": ["a"]}, {"a": None}, {"b": 1}, "$.a: required"),
        (
            {"properties": {"a": {"additionalProperties": False}}},
            {"a": {}},
            {"a": {"b": 1}},
            "$.a.b: unexpected",
        ),
        ({"anyOf": [{"type": "string"}, {"minimum": 5}]}, 6, 4, "$: anyOf"),
        ({"oneOf": [{"type": "integer"}, {"minimum": 5}]}, 4, 6, "$: oneOf"),
        ({"allOf": [{"type": "integer"}, {"minimum": 5}]}, 6, 4, "$: minimum"),
        ({"not": {"type": "null"}}, 0, None, "$: not"),
        ({"multipleOf": 0.1}, 0.3, 0.35, "$: multipleOf"),
        ({"uniqueItems": True}, [1, True], [1, 1.0], "$: uniqueItems"),
        (
            {"prefixItems": [{"type": "string"}], "items": False},
            ["a"],
            ["a", "b"],
            "$[1]: unexpected",
        ),
        ({"minProperties": 1}, {"a": 1}, {}, "$: minProperties"),
        (
            {"$defs": {"a/b": {"maximum": 3}}, "items": {"$ref": "#/$defs/a~1b"}},
            [3],
            [4],
            "$[0]: maximum",
        ),
        (
            {"anyOf": [{"maximum": 3}], "items": {"$ref": "#/anyOf/0", "minimum": 2}},
            [2],
            [1],
            "$[0]: minimum",
        ),
    ],
)
def test_schema_keywords(schema, good, bad, complaint):
    schema = compile_schema(schema)
    assert (
        list(iter_violations(good, schema)),
        list(iter_violations(bad, schema)),
    ) == ([], [complaint])


@pytest.mark.parametrize(
    ("inner", "complaint"),
    [
        ({"patternProperties": {}}, "patternProperties"),
        ({"$ref": "#/$defs/vague"}, "contains"),
        ({"$ref": "#/$defs/absent"}, "nothing at"),
        ({"$ref": "other.json#/$defs/vague"}, "nothing at"),
        ({"$ref": "#"}, "refers to itself"),
        ({"items": [True]}, "not a schema"),
        ({"multipleOf": 0}, "above 0"),
    ],
)
def test_rejects_unsupported_or_invalid_schema(inner, complaint):
    with pytest.raises(ValueError, match=complaint):
        compile_schema(
            {"properties": {"a": inner}, "$defs": {"vague": {"contains": True}}}
        )


def test_arguments_are_validated_against_shared_definitions(spark):
    schema = {
        "$defs": {"count": {"type": "integer"}},
        "additionalProperties": {"$ref": "#/$defs/count"},
    }
    rows = [
        make_assistant_message(
            1, 0, make_tool_call("a", arguments='{"n": 1, "m": "2"}')
        ),
        make_tool_response(1, 1, "a"),
    ]
    linked_df = link_tool_calls(table(spark, MESSAGES_SCHEMA, rows), {"add": schema})
    assert linked_df.first().problems == ["invalid_arguments $.m: type"]
