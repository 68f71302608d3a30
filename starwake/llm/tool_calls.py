"""Link tool calls to their results, put them in dependency order, check their arguments and write canonical JSON.

A message is (conv_id, turn, role, text, tool_calls, tool_call_id). `tool_calls` is a list of (id, name, arguments,
depends_on), where `arguments` is JSON text and `depends_on` lists the ids of calls whose results it needs. A
message with the role `tool` is the result of the call that its `tool_call_id` names.

Calls, results and dependencies meet in hash joins on conversation and call id, which carry no text. A call can
only depend on calls of earlier turns or of its own message, so turn order followed by a topological sort within
each message orders a whole conversation, and no task ever holds one.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwake.llm.json_values import canonical, parse, compile_schema, iter_violations
from starwake.operators.joins import union_by_name
from starwake.runtime.scratch import stage

_CALL_KEY = ["conv_id", "call_id"]
_MESSAGE_KEY = ["conv_id", "turn", "message_key"]
_IS_RESULT = "content.role <=> 'tool' and coalesce(size(content.tool_calls), 0) <= 0"
_RECORD_SCHEMA = "n_calls int, n_linked int, problems array<string>, json string"
_ROWS_PER_BATCH = 512


def link_tool_calls(messages: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row per message that is not a linked result: conv_id, turn, role, n_calls, n_linked, problems, json.

    `json` has the role, the content and the calls in dependency order, each with its parsed arguments and its
    `result`. `schemas` gives each tool's JSON Schema. Nothing is dropped for being faulty; `problems` names
    the faults:

    - `missing_id`, `duplicate_id`: an id belongs to the first call of a conversation that has it.
    - `missing_result`, `orphan_result`: a call takes the first result with its id in a later turn, and every other
      result stays a row of its own.
    - `unresolved_dependency`: it needs a call that is unknown or comes in another message that is not earlier.
    - `dependency_cycle`: it is in a cycle or behind one. Such calls go last, in their given order.
    - `unknown_tool`, `bad_json`, `invalid_arguments <path>: <keyword>`. Null arguments are an empty object.
    - `unplaced`: the message has no conv_id or no turn, and so links with nothing.

    Repeated rows count once, null entries in lists are skipped, and a hash of the content settles ties in `turn`.
    """
    schemas = {name: compile_schema(schema) for name, schema in schemas.items()}
    content = F.struct(
        "role",
        "text",
        F.array_compact("tool_calls").alias("tool_calls"),
        "tool_call_id",
    )
    messages = messages.select(
        "conv_id", "turn", F.xxhash64(F.to_json(content)), content
    ).toDF(*_MESSAGE_KEY, "content")
    results = messages.where(_IS_RESULT)
    others = messages.where(f"not ({_IS_RESULT})")
    links = stage(
        messages.dropna(subset=_MESSAGE_KEY).selectExpr(
            *_MESSAGE_KEY,
            "content.tool_calls.id as ids",
            "flatten(array_compact(content.tool_calls.depends_on)) as needs",
            f"if({_IS_RESULT}, content.tool_call_id, null) as call_id",
        )
    )
    owners = stage(
        links.select(*_MESSAGE_KEY, F.posexplode("ids").alias("position", "call_id"))
        .where("call_id is not null")
        .groupBy(*_CALL_KEY)
        .agg(F.min(F.struct("turn", "message_key", "position")).alias("owner"))
    ).hint("shuffle_hash")
    answers = stage(
        links.join(owners, _CALL_KEY)
        .where("turn > owner.turn")
        .groupBy("conv_id", "owner")
        .agg(F.min(F.struct("turn", "message_key")).alias("result"))
        .select("conv_id", "result.*", "owner")
    ).hint("shuffle_hash")
    gathered = (
        union_by_name(
            [
                others,
                _route_tool_results(results.join(answers, _MESSAGE_KEY, "left")),
                _build_annotations(links, owners),
            ]
        )
        .groupBy(*_MESSAGE_KEY)
        .agg(
            F.first("content", ignorenulls=True).alias("content"),
            F.collect_set("fact").alias("facts"),
        )
    )
    return _serialise_messages(
        gathered.select("conv_id", "turn", "content.*", "facts"), schemas
    )


def build_transcripts(linked: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """(conv_id, part, json, is_sound): the placed messages in order, as `{"messages": [...]}`.

    A conversation with more than `turns_per_part` turns comes in several parts. Of messages that claim the same
    turn the first by its JSON is shown, and the part is then not sound, nor is it if a message has problems.
    """
    turns = (
        linked.dropna(subset=["conv_id", "turn"])
        .groupBy("conv_id", "turn")
        .agg(
            F.min("json").alias("json"),
            F.expr("count(*) = 1 and every(size(problems) = 0) as is_sound"),
        )
    )
    in_order = F.sort_array(F.collect_list(F.struct("turn", "json")))["json"]
    return turns.groupBy("conv_id", F.expr(f"turn div {turns_per_part:d} as part")).agg(
        F.concat(
            F.lit('{"messages":['), F.array_join(in_order, ","), F.lit("]}")
        ).alias("json"),
        F.every("is_sound").alias("is_sound"),
    )


def _annotation_expr(kind: str, position: str, value: str) -> str:
    return f"named_struct('kind', '{kind}', 'position', {position}, 'value', {value})"


def _build_annotations(links: DataFrame, owners: DataFrame) -> DataFrame:
    """What each message learns from the rest of its conversation: the ids that it owns, and its needs that are met."""
    owned = owners.select(*_CALL_KEY, "owner.*").selectExpr(
        *_MESSAGE_KEY, _annotation_expr("own_id", "position", "call_id")
    )
    met = (
        links.select(*_MESSAGE_KEY, F.explode("needs").alias("call_id"))
        .join(owners, _CALL_KEY)
        .where("owner.turn < turn")
    )
    return owned.union(
        met.selectExpr(*_MESSAGE_KEY, _annotation_expr("earlier_call", "0", "call_id"))
    ).toDF(*_MESSAGE_KEY, "fact")


def _route_tool_results(results: DataFrame) -> DataFrame:
    """Each result as a fact for the message that owns its call, or else as a message of its own."""
    return results.selectExpr(
        "conv_id",
        "coalesce(owner.turn, turn) as turn",
        "coalesce(owner.message_key, message_key) as message_key",
        "if(owner is null, content, null) as content",
        f"if(owner is null, null, {_annotation_expr('result', 'owner.position', 'content.text')}) as fact",
    )


def _serialise_messages(
    messages: DataFrame, schemas: Mapping[str, Mapping]
) -> DataFrame:
    fields = StructType(
        [
            *messages.select("conv_id", "turn", "role").schema,
            *StructType.fromDDL(_RECORD_SCHEMA),
        ]
    )
    layout = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                rows = batch.slice(start, _ROWS_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [row | _build_record(row, schemas) for row in rows], layout
                )

    return messages.mapInArrow(run, fields)


def _build_record(
    message: Mapping[str, Any], schemas: Mapping[str, Mapping]
) -> dict[str, Any]:
    facts = defaultdict(list)
    for fact in message["facts"] or ():
        facts[fact["kind"]].append((fact["position"], fact["value"]))
    calls = message["tool_calls"] or []
    results = dict(facts["result"])
    own = {call_id: position for position, call_id in facts["own_id"]}
    known = {None, *own, *(call_id for _, call_id in facts["earlier_call"])}
    needs = [set(call["depends_on"] or ()) for call in calls]
    ready, stuck = _topological_order(
        [{own[call_id] for call_id in ids & own.keys()} for ids in needs]
    )

    faults = {
        "unplaced": message["conv_id"] is None or message["turn"] is None,
        "orphan_result": message["role"] == "tool",
        "missing_id": any(call["id"] is None for call in calls),
        "missing_result": len(results) < len(own),
        "unresolved_dependency": not all(ids <= known for ids in needs),
        "dependency_cycle": bool(stuck),
    }
    faults["duplicate_id"] = not faults["unplaced"] and len(own) < sum(
        call["id"] is not None for call in calls
    )
    problems = {name for name, is_found in faults.items() if is_found}
    steps = []
    for position in (*ready, *stuck):
        call = calls[position]
        arguments, complaints = _validate_arguments(call, schemas)
        problems.update(complaints)
        step = {"id": call["id"], "name": call["name"], "arguments": arguments}
        step |= (
            {"depends_on": sorted(needs[position] - {None})}
            if needs[position] - {None}
            else {}
        )
        steps.append(
            step | ({"result": results[position]} if position in results else {})
        )

    extras = {"tool_calls": steps, "tool_call_id": message["tool_call_id"]}
    document = {"role": message["role"], "content": message["text"]}
    document |= {key: value for key, value in extras.items() if value}
    return {
        "n_calls": len(calls),
        "n_linked": len(results),
        "problems": sorted(problems),
        "json": canonical(document),
    }


def _validate_arguments(
    call: Mapping[str, Any], schemas: Mapping[str, Mapping]
) -> tuple[Any, list[str]]:
    """The parsed arguments, or their text if that is no JSON, and what is wrong with the call."""
    problems = [] if call["name"] in schemas else ["unknown_tool"]
    try:
        arguments = {} if call["arguments"] is None else parse(call["arguments"])
    except ValueError:
        return call["arguments"], [*problems, "bad_json"]
    broken = iter_violations(arguments, schemas.get(call["name"], True))
    return arguments, [*problems, *(f"invalid_arguments {rule}" for rule in broken)]


def _topological_order(needs: Sequence[set[int]]) -> tuple[list[int], list[int]]:
    """Positions such that each follows all that it needs, the earliest first, and the positions that never can."""
    waiting = [len(needed) for needed in needs]
    needed_by = defaultdict(list)
    for position, needed in enumerate(needs):
        for other in needed:
            needed_by[other].append(position)
    free = [position for position, count in enumerate(waiting) if not count]
    order = []
    while free:
        order.append(heapq.heappop(free))
        for position in needed_by[order[-1]]:
            waiting[position] -= 1
            if not waiting[position]:
                heapq.heappush(free, position)
    return order, [position for position, count in enumerate(waiting) if count]
