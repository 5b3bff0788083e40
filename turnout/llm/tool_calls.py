"""Chat formatting: link tool calls to their results and serialize to canonical JSON.

Conversations are written as records with a bounded number of rows, so no task has to hold a long
conversation in memory. Most fit in one record: their messages are shuffled once, and calls are
hash-joined to results within the task that writes the record. Longer conversations use a
distributed hash join, with each side deduplicated to the first row per call ID to prevent skew.
Both joins produce the same links.
"""

import base64
import heapq
import json
import math
from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.numbers import zero_if_null
from turnout.llm.texts import map_texts
from turnout.llm.tool_arguments import (
    MAX_DEPTH,
    NestingTooDeepError,
    Schema,
    canonical_json,
    check_schema,
    parse_arguments,
    iter_violations,
)
from turnout.operators.sequences import with_preceding_aggregate
from turnout.operators.skew import SkewedKey
from turnout.sources.scratch import materialize, materialize_with_cleanup, release

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"

_RECORDS_TYPE = "array<struct<json: string, n_messages: long, n_calls: long, problems: array<string>>>"

_CONTENT_COLUMNS = ("role", "text", "tool_calls", "tool_call_id")

# The entries for one message, grouped by kind.
EntriesByKind = defaultdict[str, list[dict]]

# Takes a tool name and raw arguments; returns the parsed arguments and any validation errors.
ArgumentValidator = Callable[[str | None, str], tuple[object, list[str]]]


def format_conversations(
    messages: DataFrame,
    schemas: Mapping[str, Schema],
    record_rows: int = 4_096,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Serialize conversations with every tool call validated and followed by its result.

    Messages are ordered by turn. A message's calls are sorted topologically, with ties in their
    original order, and their results follow in the same order. Nothing is dropped: invalid calls
    and orphaned results stay in place and are reported in ``problems``.

    Duplicate rows are removed, and distinct rows with the same turn are ordered by hash. A null
    ``conv_id`` is treated as a regular key, null turns sort first, null arguments become ``{}``,
    and other nulls are preserved. Texts are written in full, whether empty or very long. Other
    columns are ignored, and empty input yields empty output.

    Args:
        messages: Rows with ``conv_id``, a numeric ``turn``, ``role`` and ``text``. May also have
            ``tool_calls`` (``TOOL_CALLS_TYPE``) and, for results (role ``tool``), ``tool_call_id``.
        schemas: The JSON Schema of each tool's arguments.
        record_rows: Number of distinct rows after which a conversation is split. Read in order,
            its records contain the same messages and problems regardless of this value.
        max_depth: Arguments nested deeper than this are left as text and reported in ``problems``.

    Returns:
        One row per record, with ``conv_id``, ``part`` (0 unless the conversation is split),
        ``json``, ``n_messages``, ``n_calls``, ``problems`` and ``valid``.
    """
    for schema in schemas.values():
        check_schema(schema)
    validate = partial(_validate_arguments, schemas=schemas, max_depth=max_depth)
    rows = _normalize_messages(messages)
    chat_sizes = rows.groupBy("chat").count()
    long_chats = materialize(
        chat_sizes.filter(F.col("count") > record_rows), "long-chats"
    )
    if long_chats.isEmpty():
        release(long_chats)
        return _build_single_records(rows, validate)
    short_chat_rows, long_chat_rows = (
        rows.join(long_chats, "chat", how) for how in ("anti", "semi")
    )
    return _build_single_records(short_chat_rows, validate).union(
        _build_split_records(long_chat_rows, validate, record_rows)
    )


def topological_sort(dependencies: list[set[int]]) -> list[int]:
    """Sort indices topologically, lowest first on ties, omitting any blocked by a cycle."""
    dependents = defaultdict(list)
    for node, deps in enumerate(dependencies):
        for dep in deps:
            dependents[dep].append(node)
    in_degree = [len(deps) for deps in dependencies]
    ready = [node for node, deps in enumerate(dependencies) if not deps]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for node in dependents[order[-1]]:
            in_degree[node] -= 1
            if not in_degree[node]:
                heapq.heappush(ready, node)
    return order


def _normalize_messages(messages: DataFrame) -> DataFrame:
    """Add missing optional columns and wrap ``conv_id`` in a non-null ``chat`` struct."""
    existing_cols = {name.lower() for name in messages.columns}
    optional_types = {"tool_calls": TOOL_CALLS_TYPE, "tool_call_id": "string"}
    missing_cols = {
        name: F.lit(None).cast(optional_types[name])
        for name in optional_types.keys() - existing_cols
    }
    chat = F.struct("conv_id").alias("chat")
    return messages.withColumns(missing_cols).select(chat, "turn", *_CONTENT_COLUMNS)


def _message_sort_key() -> Column:
    """Build the key that orders a message in its conversation. Only exact duplicates share one."""
    digest = F.unhex(F.md5(F.to_json(F.struct("turn", *_CONTENT_COLUMNS)))).alias(
        "digest"
    )
    return F.struct("chat.conv_id", "turn", digest).alias("place")


def _entry_json(kind: str, *fields: str) -> Column:
    """Serialize an entry for the message identified by ``place`` as one line of JSON."""
    return F.to_json(
        F.struct(F.lit(kind).alias("kind"), "place.turn", "place.digest", *fields)
    )


def _select_entries(rows: DataFrame, kind: str, *fields: str) -> DataFrame:
    return rows.select("place", _entry_json(kind, *fields).alias("entry"))


def _build_single_records(rows: DataFrame, validate: ArgumentValidator) -> DataFrame:
    """Build the output for conversations that fit in a single record."""
    # Add digests and JSON after repartitioning to keep the shuffle small.
    partitioned = rows.repartition("chat").withColumn("place", _message_sort_key())
    lines = F.array_join(
        F.collect_set(_entry_json("message", *_CONTENT_COLUMNS)), "\n"
    ).alias("text")
    chats = partitioned.groupBy("chat").agg(lines)
    grouped_entries = chats.select(
        "chat.conv_id", F.lit(0).cast("long").alias("part"), "text"
    )
    return _written(grouped_entries, validate, linked=False)


def _build_split_records(
    rows: DataFrame, validate: ArgumentValidator, record_rows: int
) -> DataFrame:
    """Build records for conversations of any size, resolving links across record boundaries."""
    rows = materialize_with_cleanup(
        partial(_assign_parts, rows, record_rows), "messages"
    )
    entries = _select_entries(rows, "message", *_CONTENT_COLUMNS)
    for link_entries in _build_link_entries(rows):
        entries = entries.union(link_entries)
    lines = F.array_join(F.collect_set("entry"), "\n").alias("text")
    return _written(
        entries.groupBy("place.conv_id", "place.part").agg(lines), validate, linked=True
    )


def _assign_parts(rows: DataFrame, record_rows: int) -> DataFrame:
    """Deduplicate messages and add each one's ``part`` number to its ``place`` struct."""
    keyed = rows.select(_message_sort_key(), *_CONTENT_COLUMNS).select(
        "place.*", *_CONTENT_COLUMNS
    )
    deduped = materialize(keyed.distinct(), "messages")
    chat_key = SkewedKey(deduped, "conv_id")
    numbered = with_preceding_aggregate(
        deduped, chat_key, ["turn", "digest"], "n_before", F.sum, F.lit(1)
    )
    part = F.floor(zero_if_null("n_before") / record_rows).alias("part")
    return numbered.select(
        F.struct("conv_id", "turn", "digest", part).alias("place"), *_CONTENT_COLUMNS
    )


def _written(
    grouped_entries: DataFrame, validate: ArgumentValidator, linked: bool
) -> DataFrame:
    """Build a record from the entries in ``text``. Set ``linked`` if they already include links."""
    records_col = map_texts(
        lambda texts: [_build_record(text, validate, linked) for text in texts],
        _RECORDS_TYPE,
    )
    records = grouped_entries.select("conv_id", "part", F.inline(records_col))
    return records.withColumn("valid", F.size("problems") == 0)


def _build_link_entries(rows: DataFrame) -> list[DataFrame]:
    """Build entries for each ID's first call, its result, and dependencies met by earlier turns."""

    def join_key(id_col: str) -> Column:
        return F.struct("place.conv_id", F.col(id_col).alias("id")).alias("key")

    def is_earlier(left: str, right: str) -> Column:
        """Test if ``left`` has a lower turn than ``right``. Array comparison sorts nulls first."""
        return F.array(f"{left}.turn") < F.array(f"{right}.turn")

    exploded_calls = rows.select(
        "place", F.posexplode("tool_calls").alias("index", "call")
    )
    first_call = F.min(F.struct("place", "index")).alias("call")
    calls = (
        exploded_calls.filter(F.isnotnull("call.id"))
        .groupBy(join_key("call.id"))
        .agg(first_call)
    )
    calls = materialize(calls, "calls")
    first_result = F.min(F.struct("place", "text")).alias("result")
    results = (
        rows.filter(F.col("role") == "tool")
        .groupBy(join_key("tool_call_id"))
        .agg(first_result)
    )

    result_before_call = is_earlier("result.place", "call.place")
    linked = calls.hint("shuffle_hash").join(results, "key").filter(~result_before_call)
    dependencies = exploded_calls.select(
        "place", F.explode("call.depends_on").alias("need")
    )
    resolved_deps = dependencies.select("place", "need", join_key("need")).join(
        calls, "key"
    )
    return [
        _select_entries(calls.select("call.*"), "owner", "index"),
        _select_entries(
            linked.select("call.*", "result.text"), "result", "index", "text"
        ),
        _select_entries(linked.select("result.place"), "moved"),
        _select_entries(
            resolved_deps.filter(is_earlier("call.place", "place")), "met", "need"
        ),
    ]


def _link_in_memory(conversation: list[tuple[float, EntriesByKind]]) -> None:
    """Add the same entries as ``_build_link_entries`` to a whole sorted conversation, in place."""

    def get_calls(entries: EntriesByKind) -> list[dict]:
        return [call or {} for call in entries["message"][0].get("tool_calls", ())]

    first_calls = {}
    for turn, entries in conversation:
        for index, call in enumerate(get_calls(entries)):
            if "id" in call and call["id"] not in first_calls:
                first_calls[call["id"]] = turn, entries, index
                entries["owner"].append({"index": index})

    pending_calls = dict(first_calls)
    for turn, entries in conversation:
        (row,) = entries["message"]
        deps = first_calls.keys() & {
            dep for call in get_calls(entries) for dep in call.get("depends_on", ())
        }
        entries["met"] = [{"need": dep} for dep in deps if first_calls[dep][0] < turn]
        if row.get("role") == "tool" and row.get("tool_call_id") in pending_calls:
            call_turn, caller_entries, index = pending_calls.pop(row["tool_call_id"])
            if call_turn <= turn:
                caller_entries["result"].append(
                    {"index": index, "text": row.get("text")}
                )
                entries["moved"].append({})


def _build_record(
    lines: bytes, validate: ArgumentValidator, linked: bool
) -> list[tuple]:
    """Build one record from JSON entries, or none if every message was moved to follow its call."""
    entries_by_message = defaultdict(lambda: defaultdict(list))
    for entry in map(json.loads, lines.splitlines()):
        sort_key = entry.get("turn", -math.inf), base64.b64decode(entry["digest"])
        entries_by_message[sort_key][entry["kind"]].append(entry)
    ordered = [
        (turn, entries) for (turn, _), entries in sorted(entries_by_message.items())
    ]
    if not linked:
        _link_in_memory(ordered)

    formatted, problems = [], []
    for _, entries in ordered:
        if not entries["moved"]:
            messages, errors = _format_message_with_results(entries, validate)
            formatted += messages
            turn = canonical_json(entries["message"][0].get("turn"))
            problems += [f"turn {turn}: {error}" for error in errors]
    n_calls = sum(len(message.get("tool_calls", ())) for message in formatted)
    record = canonical_json({"messages": formatted}), len(formatted), n_calls, problems
    return [record] if formatted else []


def _format_message_with_results(
    entries: EntriesByKind, validate: ArgumentValidator
) -> tuple[list, list[str]]:
    """Return a message followed by the results of its calls, along with any validation errors."""
    (row,) = entries["message"]
    message = {"role": row.get("role"), "content": row.get("text")}
    errors = []
    if message["role"] is None:
        errors.append("no role")
    if message["role"] == "tool":
        message["tool_call_id"] = row.get("tool_call_id")
        errors.append(
            f"result {canonical_json(row.get('tool_call_id'))} answers no open call"
        )
    if not row.get("tool_calls"):
        return [message], errors

    calls = [call or {} for call in row["tool_calls"]]
    index_by_id = {
        calls[entry["index"]]["id"]: entry["index"] for entry in entries["owner"]
    }
    results = {entry["index"]: entry.get("text") for entry in entries["result"]}
    known_ids = index_by_id.keys() | {entry["need"] for entry in entries["met"]}
    dependencies = [call.get("depends_on", ()) for call in calls]
    order = topological_sort(
        [
            {index_by_id[dep] for dep in deps if dep in index_by_id}
            for deps in dependencies
        ]
    )
    blocked = set(range(len(calls))) - set(order)

    message["tool_calls"], result_messages = [], []
    for index in (*order, *sorted(blocked)):
        call_id, name = calls[index].get("id"), calls[index].get("name")
        arguments, call_errors = validate(name, calls[index].get("arguments", "{}"))
        message["tool_calls"].append(
            {"id": call_id, "name": name, "arguments": arguments}
        )
        if index in results:
            result_messages.append(
                {"role": "tool", "tool_call_id": call_id, "content": results[index]}
            )
        else:
            call_errors.append(
                "has no result"
                if index_by_id.get(call_id) == index
                else "has no id of its own"
            )
        if not known_ids.issuperset(dependencies[index]):
            call_errors.append("depends on an unknown or later call")
        if index in blocked:
            call_errors.append("depends on a cycle")
        errors += [f"call {canonical_json(call_id)} {error}" for error in call_errors]
    return [message, *result_messages], errors


def _validate_arguments(
    name: str | None, text: str, schemas: Mapping[str, Schema], max_depth: int
) -> tuple[object, list[str]]:
    """Return a call's parsed arguments (the raw text if unparseable) and any validation errors."""
    try:
        arguments = parse_arguments(text, max_depth)
    except NestingTooDeepError:
        return text, ["has arguments that nest too deeply"]
    except ValueError:
        return text, ["has malformed arguments"]
    if name not in schemas:
        return arguments, ["names an unknown tool"]
    violations = iter_violations(arguments, schemas[name])
    return arguments, [
        f"has an invalid argument: {violation}" for violation in violations
    ]
