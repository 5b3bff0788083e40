"""Tests for tool call linking, ordering, validation and serialisation, on synthetic chats."""

import json
import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import collect_by_key, create_df
from tests.compare import assert_same_rows
from tests.llm.corpora import with_conflicting_columns
from turnout.llm.tool_arguments import (
    canonical_json,
    check_schema,
    parse_arguments,
    iter_violations,
)
from turnout.llm.tool_calls import (
    TOOL_CALLS_TYPE,
    format_conversations,
    topological_sort,
)

WEATHER_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {"type": "integer", "minimum": 1, "exclusiveMaximum": 8},
        "units": {"enum": ["metric", 1]},
        "hours": {
            "type": "array",
            "maxItems": 2,
            "items": {"anyOf": [{"type": "number"}, False]},
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOL_SCHEMAS = {"weather": WEATHER_SCHEMA, "clock": True}


def create_messages_df(spark, rows):
    columns = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_TYPE}"
    return with_conflicting_columns(
        create_df(spark, f"{columns}, tool_call_id string", rows)
    )


def text_message(conv_id, turn, role, text):
    return conv_id, turn, role, text, None, None


def tool_call_message(conv_id, turn, *tool_calls):
    return conv_id, turn, "assistant", None, list(tool_calls), None


def tool_result_message(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def clock_call(call_id, *dependencies):
    return call_id, "clock", None, list(dependencies)


def reassemble_conversations(records_df):
    """Return each conversation's messages and problems, concatenated across its records."""
    conversations = defaultdict(lambda: ([], []))
    for record in sorted(records_df.collect(), key=lambda record: record.part):
        messages, problems = conversations[record.conv_id]
        messages += json.loads(record.json)["messages"]
        problems += record.problems
    return conversations


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ('{"city": "Oslo", "days": 7.0, "units": 1, "hours": [1, 2.5]}', []),
        ("[]", ["$ breaks type"]),
        ('{"town": 1}', ["$.city is missing", "$.town is not allowed"]),
        ('{"city": "o"}', ["$.city breaks minLength", "$.city breaks pattern"]),
        ('{"city": "Oslo", "days": true}', ["$.days breaks type"]),
        ('{"city": "Oslo", "units": true}', ["$.units breaks enum"]),
        ('{"city": "Oslo", "days": 8}', ["$.days breaks exclusiveMaximum"]),
        ('{"city": "Oslo", "hours": [1, 2, 3]}', ["$.hours breaks maxItems"]),
        ('{"city": "Oslo", "hours": [1, "x"]}', ["$.hours[1] breaks anyOf"]),
    ],
)
def test_reports_schema_violations(arguments, expected):
    assert list(iter_violations(parse_arguments(arguments), WEATHER_SCHEMA)) == expected


@pytest.mark.parametrize(
    "text",
    ["", "{", '{"a": 1, "a": 2}', "NaN", "1e999", '"\\ud800"', "[" * 200 + "]" * 200],
)
def test_rejects_malformed_arguments(text):
    with pytest.raises(ValueError):
        parse_arguments(text)


def test_canonical_json_normalises_values():
    value = parse_arguments('{ "b": 1e2, "a": ["\\u00e9"] }')
    assert canonical_json(value) == '{"a":["é"],"b":100}'


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"a": {"items": {"oneOf": []}}}})


@given(st.lists(st.sets(st.integers(0, 5), max_size=2), min_size=6, max_size=6))
def test_topological_sort_picks_first_ready_call(dependencies):
    expected = []
    while ready := [
        n
        for n, deps in enumerate(dependencies)
        if n not in expected and deps <= set(expected)
    ]:
        expected.append(ready[0])
    assert topological_sort(dependencies) == expected


def test_serialises_conversation_in_canonical_form(spark):
    rows = [
        tool_result_message(1, 2, "w", "rain"),
        text_message(1, 4, "assistant", "Take a coat."),
        tool_call_message(
            1,
            1,
            ("w", "weather", '{"days": 1.0, "city": "Tromsø"}', ["c"]),
            clock_call("c"),
        ),
        *[text_message(1, 0, "user", 'Will it "rain"?\n')] * 2,
        tool_result_message(1, 3, "c", "noon"),
    ]
    expected = (
        '{"messages":[{"content":"Will it \\"rain\\"?\\n","role":"user"},'
        '{"content":null,"role":"assistant","tool_calls":[{"arguments":{},"id":"c","name":"clock"},'
        '{"arguments":{"city":"Tromsø","days":1},"id":"w","name":"weather"}]},'
        '{"content":"noon","role":"tool","tool_call_id":"c"},'
        '{"content":"rain","role":"tool","tool_call_id":"w"},'
        '{"content":"Take a coat.","role":"assistant"}]}'
    )
    records = format_conversations(
        create_messages_df(spark, rows), TOOL_SCHEMAS
    ).collect()
    assert records == [(1, 0, expected, 5, 2, [], True)]


@pytest.mark.usefixtures("cluster_plans")
def test_reports_all_validation_errors_without_dropping_messages(spark):
    rows = [
        tool_call_message(1, 0, clock_call("a")),
        tool_result_message(2, 1, "a"),
        tool_result_message(3, 0, "a"),
        tool_call_message(3, 1, clock_call("a")),
        tool_call_message(4, 0, clock_call("a"), clock_call("a"), None),
        tool_result_message(4, 1, "a"),
        tool_result_message(4, 2, "a"),
        tool_call_message(5, 0, clock_call("a", "a"), clock_call("b", "x")),
        tool_result_message(5, 1, "a"),
        tool_result_message(5, 1, "b", None),
        tool_call_message(
            6, 0, ("a", "weather", "{", None), ("b", "weather", "{}", None)
        ),
        tool_result_message(6, 1, "a"),
        tool_result_message(6, 2, "b"),
        text_message(None, None, None, "long " * 400_000),
        text_message(None, None, "user", ""),
    ]
    records = collect_by_key(
        format_conversations(create_messages_df(spark, rows), TOOL_SCHEMAS), "conv_id"
    )
    assert sum(record.n_messages for record in records.values()) == len(rows)
    assert {conv_id: record.problems for conv_id, record in records.items()} == {
        1: ['turn 0: call "a" has no result'],
        2: ['turn 1: result "a" answers no open call'],
        3: [
            'turn 0: result "a" answers no open call',
            'turn 1: call "a" has no result',
        ],
        4: [
            'turn 0: call "a" has no id of its own',
            "turn 0: call null names an unknown tool",
            "turn 0: call null has no id of its own",
            'turn 2: result "a" answers no open call',
        ],
        5: [
            'turn 0: call "b" depends on an unknown or later call',
            'turn 0: call "a" depends on a cycle',
        ],
        6: [
            'turn 0: call "a" has malformed arguments',
            'turn 0: call "b" has an invalid argument: $.city is missing',
        ],
        None: ["turn null: no role"],
    }


def test_splits_long_conversations_and_links_calls_across_records(spark):
    rows = [
        tool_call_message(1, turn, clock_call(f"c{turn}", *[f"c{turn - 1}"][:turn]))
        for turn in range(50)
    ]
    rows += [
        tool_result_message(1, 99 - turn, f"c{turn}", str(turn)) for turn in range(50)
    ]
    rows += [text_message(2, 0, "user", f"variant {n}") for n in range(200)]
    records = format_conversations(
        create_messages_df(spark, rows), TOOL_SCHEMAS, record_rows=20
    )
    records = records.orderBy("conv_id", "part").collect()
    assert all(record.valid and 0 < record.n_messages <= 40 for record in records)
    messages = [
        message for record in records for message in json.loads(record.json)["messages"]
    ]
    assert [message["content"] for message in messages[1:100:2]] == list(
        map(str, range(50))
    )
    assert len(messages) == len(rows)


@pytest.mark.usefixtures("cluster_plans")
def test_reassembled_records_match_unsplit_conversation(spark):
    rng = random.Random(3)
    call_ids = ["a", "b", "c", "d", None]

    def random_message(conv_id):
        turn = rng.choice([None, -1, 0, 1, 4_096, 10**15])
        if rng.random() < 0.5:
            return tool_result_message(
                conv_id, turn, rng.choice(call_ids), rng.choice(["x", "y", None])
            )
        tool_calls = [
            clock_call(*rng.choices(call_ids, k=rng.randint(1, 3))) for _ in range(3)
        ]
        return tool_call_message(
            conv_id, turn, *rng.sample([*tool_calls, None], rng.randrange(4))
        )

    rows = [
        random_message(conv_id)
        for conv_id in range(300)
        for _ in range(rng.randint(1, 9))
    ]
    rows += [random_message(None) for _ in range(700)]
    unsplit_df = format_conversations(create_messages_df(spark, rows), TOOL_SCHEMAS)
    split_df = format_conversations(
        create_messages_df(spark, rows), TOOL_SCHEMAS, record_rows=2
    )
    assert unsplit_df.count() == 301
    assert reassemble_conversations(split_df) == reassemble_conversations(unsplit_df)


def plain_messages(rows):
    """Return one conversation's expected messages, linking calls to results by linear search.

    Assumes that turn numbers and call IDs are unique.
    """
    remaining = sorted(rows, key=lambda row: row[1])
    messages = []
    while remaining:
        _, _, role, text, tool_calls, tool_call_id = remaining.pop(0)
        messages.append({"role": role, "content": text})
        if role == "tool":
            messages[-1]["tool_call_id"] = tool_call_id
        message, pending = messages[-1], {
            call[0]: set(call[3]) for call in tool_calls or ()
        }
        while pending:
            ready_id = next(
                call_id for call_id, deps in pending.items() if deps.isdisjoint(pending)
            )
            del pending[ready_id]
            call = {"id": ready_id, "name": "clock", "arguments": {}}
            message.setdefault("tool_calls", []).append(call)
            result = min((row for row in rows if row[5] == ready_id), default=None)
            if result in remaining:
                remaining.remove(result)
                messages.append(
                    {"role": "tool", "tool_call_id": ready_id, "content": result[3]}
                )
    return messages


def test_conversations_match_reference_implementation(spark):
    rng = random.Random(4)

    def random_conversation(conv_id):
        turns = rng.sample(range(10**6), 12)
        call_ids = [f"c{n}" for n in range(9)]
        tool_calls = [
            clock_call(call_id, *rng.sample(call_ids[:n], min(n, 2)))
            for n, call_id in enumerate(call_ids)
        ]
        rng.shuffle(tool_calls)
        rows = [
            tool_call_message(conv_id, turns[n], *tool_calls[n::3]) for n in range(3)
        ]
        rows += [
            tool_result_message(conv_id, turn, rng.choice(call_ids), str(turn))
            for turn in turns[3:11]
        ]
        return [*rows, text_message(conv_id, turns[11], "user", "Well?")]

    conversations = [random_conversation(conv_id) for conv_id in range(100)]
    actual = reassemble_conversations(
        format_conversations(
            create_messages_df(spark, sum(conversations, [])), TOOL_SCHEMAS
        )
    )
    assert [actual[conv_id][0] for conv_id in range(100)] == list(
        map(plain_messages, conversations)
    )


def test_depth_limit_has_distinct_error_and_is_configurable(spark):
    nested_call = ("a", "clock", "[" * 200 + "]" * 200, None)
    messages_df = create_messages_df(
        spark, [tool_call_message(1, 0, nested_call), tool_result_message(1, 1, "a")]
    )
    invalid_record = format_conversations(messages_df, TOOL_SCHEMAS).first()
    assert invalid_record.problems == [
        'turn 0: call "a" has arguments that nest too deeply'
    ]
    assert format_conversations(messages_df, TOOL_SCHEMAS, max_depth=200).first().valid


def test_short_conversations_are_shuffled_once(spark, capsys):
    rows = [tool_call_message(1, 0, clock_call("a")), tool_result_message(1, 1, "a")]
    format_conversations(create_messages_df(spark, rows), TOOL_SCHEMAS).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_deduplicates_rows_when_duplicates_exceed_record_size(spark):
    rows = [
        tool_call_message(1, 0, clock_call("a")),
        *[tool_result_message(1, 1, "a")] * 500,
        text_message(2, 0, "user", "Hi"),
    ]
    records_df = format_conversations(
        create_messages_df(spark, rows), TOOL_SCHEMAS, record_rows=20
    )
    actual = records_df.select("conv_id", "part", "n_messages", "valid").collect()
    assert_same_rows(actual, [(1, 0, 2, True), (2, 0, 1, True)])


def test_tool_columns_are_optional(spark):
    messages_df = create_messages_df(spark, [text_message(1, 0, "user", "Hi")]).drop(
        "tool_calls", "tool_call_id"
    )
    (record,) = format_conversations(messages_df, {}).collect()
    assert record.json == '{"messages":[{"content":"Hi","role":"user"}]}'
    assert format_conversations(messages_df.limit(0), {}).isEmpty()
