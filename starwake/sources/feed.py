"""Decode the change feed's JSON envelopes into typed change events and classify every message.

A feed row is (seq, topic, msg_key, msg_value, ingest_ts), and rows with the same seq are duplicates. The
envelope is {"op", "before", "after", "source"}. Its row image is `after` if that is a non-empty object,
otherwise `before`. A message is a change if its op is known and its image matches the source table's schema.

A valid message is parsed once, against an explicit schema. Further parses are conditional and only
run for deletes and for the few messages in which a column decodes to null.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from starwake.functions import wire
from starwake.runtime.sizing import repartition_if_small
from starwake.schemas import (
    ENTITIES,
    MONEY,
    PRODUCTS,
    UPDATED_AT,
    Field,
    Table,
    business_fields,
    topic_of,
)

# Create, update, delete and snapshot read.
OPERATIONS = ("c", "u", "d", "r")

IS_CHANGE = "outcome = 'change'"
IS_REJECTED = "outcome in ('bad_json', 'missing_field', 'bad_value')"
IS_TOMBSTONE = "coalesce(msg_value, '') = ''"

# A field name generated randomly for each run, so that it cannot collide with message content.
_SENTINEL = f"seal_{secrets.token_hex(8)}"
_STRICT_JSON = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'trouble')"""


def topic_filter_expr(entities: Sequence[Table] = ENTITIES) -> str:
    return f"topic in ({', '.join(repr(topic_of(entity)) for entity in entities)})"


def filter_by_topics(
    feed: DataFrame, entities: Sequence[Table] = ENTITIES
) -> DataFrame:
    return feed.where(topic_filter_expr(entities))


def with_entity(feed: DataFrame, entities: Sequence[Table] = ENTITIES) -> DataFrame:
    """Add `entity`, the source table name for each row's topic, or null for any other topic."""
    cases = " ".join(
        f"when '{topic_of(entity)}' then '{entity.name}'" for entity in entities
    )
    return feed.selectExpr("*", f"case topic {cases} end as entity")


def value_columns(entities: Sequence[Table] = ENTITIES) -> list[str]:
    """Return the column names of the entities' row images, excluding audit columns."""
    return [field.name for field in _image_fields(entities) if field != UPDATED_AT]


def classify(
    feed: DataFrame, columns: Sequence[str], entities: Sequence[Table] = ENTITIES
) -> DataFrame:
    """Return the requested `columns` and an `outcome` for every feed row. Supports batch and streaming input.

    The outcome is the first match among other_topic, tombstone, bad_json, other_op, no_image,
    missing_field, bad_value and change. Available columns are the feed columns, `entity` and, meaningful
    for changes only: op, from_after, entity_id, the image's typed columns, change_time, commit_time and
    lsn. For updates and deletes with a valid before image, `before` holds that image's typed columns.
    """
    image_type = f"struct<{', '.join(f'{field.name}: {wire.parsed_type(field)}' for field in _image_fields(entities))}>"
    source_ddl = (
        ", source: struct<ts_ms: bigint, lsn: bigint>"
        if {"commit_time", "lsn"} & set(columns)
        else ""
    )
    before = _envelope_field_expr("before", image_type)
    # If `after` has no primary key, either it is empty and `before` is the image, or the message is malformed.
    from_after = f"{_entity_case_expr(entities, lambda entity: f'envelope.after.{entity.key}')} is not null"
    decoded = (
        with_envelope(
            with_entity(repartition_if_small(feed, "seq"), entities),
            f"op: string, after: {image_type}{source_ddl}",
        )
        .selectExpr(
            "*",
            "envelope.*",
            "envelope.after is not null as has_after",
            f"{from_after} as from_after",
            f"case when {from_after} then envelope.after when envelope is not null then {before} end as raw",
        )
        .selectExpr("*", *_typed_value_exprs(entities, "raw", "from_after"))
    )
    derived = {
        "outcome": _outcome_expr(entities),
        "entity_id": _entity_case_expr(entities, lambda entity: entity.key),
        "change_time": "coalesce(updated_at, ingest_ts)",
        "commit_time": f"coalesce({wire.timestamp_from_millis('source.ts_ms')}, ingest_ts)",
        "lsn": "source.lsn",
    }
    if "before" in columns:
        decoded = decoded.selectExpr(
            "*", f"if(op in ('u', 'd'), {before}, null) as old"
        )
        decoded = decoded.selectExpr(
            "*", *_typed_value_exprs(entities, "old", "false", prefix="old_")
        )
        before_columns = ", ".join(
            f"old_{name} as {name}" for name in value_columns(entities)
        )
        is_valid = f"old is not null and {_image_outcome_expr(entities, _raw_image_expr('before'), prefix='old_')} = 'change'"
        derived["before"] = f"if({is_valid}, struct({before_columns}), null)"
    # Don't alias pass-through columns: each alias would double the constraints that the optimizer infers.
    select_exprs = (
        f"{derived[name]} as {name}" if name in derived else name
        for name in (*columns, "outcome")
    )
    return with_pushdown_barrier(decoded.selectExpr(*select_exprs))


def changes(
    feed: DataFrame, columns: Sequence[str], entities: Sequence[Table] = ENTITIES
) -> DataFrame:
    """Return one row per change to `entities`, with its seq and the requested `columns` from `classify`.

    Deduplication runs after decoding, so only the narrow typed columns are shuffled.
    """
    return changes_with_duplicates(feed, columns, entities).distinct()


def changes_with_duplicates(
    feed: DataFrame, columns: Sequence[str], entities: Sequence[Table] = ENTITIES
) -> DataFrame:
    """Like `changes`, but skip the deduplication shuffle, for callers that tolerate duplicates."""
    return (
        classify(filter_by_topics(feed, entities), ["seq", *columns], entities)
        .where(IS_CHANGE)
        .drop("outcome")
    )


def with_envelope(feed: DataFrame, fields: str) -> DataFrame:
    """Parse `fields` from `msg_value` into `envelope`, and add `is_object`: whether it is exactly one JSON object.

    A field of the wrong type becomes null. The parser flags both type mismatches and syntax errors as corrupt
    records, so a second parse that accepts any type distinguishes them.
    """
    is_valid_json = (
        f"parsed.trouble is null or {_parse_json_expr('op: string')}.trouble is null"
    )
    envelope = f"get(parsed.{_SENTINEL}, 0)"
    is_single_value = (
        f"get(parsed.{_SENTINEL}, 1).{_SENTINEL} and {envelope} is not null"
    )
    return feed.selectExpr("*", f"{_parse_json_expr(fields)} as parsed").selectExpr(
        "* except (parsed)",
        f"{envelope} as envelope",
        f"if({is_single_value}, {is_valid_json}, false) as is_object",
    )


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Wrap `df` in a single-row generator to block predicate pushdown, which would re-parse the JSON."""
    return df.selectExpr("inline(array(struct(*)))")


def _parse_json_expr(fields: str) -> str:
    """Build SQL that parses `msg_value` as the first element of an array, followed by a sentinel.

    Spark ignores anything after the first JSON value. The sentinel detects such trailing content: it is
    parsed as the second element only if the message is exactly one value.
    """
    wrapped = (
        f"""concat('{{"{_SENTINEL}":[', msg_value, ',{{"{_SENTINEL}":true}}]}}')"""
    )
    return f"from_json({wrapped}, '{_SENTINEL} array<struct<{fields}, {_SENTINEL}: boolean>>, trouble string', {_STRICT_JSON})"


def _envelope_field_expr(name: str, data_type: str) -> str:
    return f"get({_parse_json_expr(f'{name}: {data_type}')}.{_SENTINEL}, 0).{name}"


def _raw_image_expr(side: str) -> str:
    """Build SQL that parses a row image as a map of strings, regardless of its field types."""
    return _envelope_field_expr(side, "map<string, string>")


def _image_fields(entities: Sequence[Table]) -> list[Field]:
    return [
        *{
            field.name: field
            for entity in entities
            for field in business_fields(entity)
        }.values(),
        UPDATED_AT,
    ]


def _entity_case_expr(
    entities: Sequence[Table], build_expr: Callable[[Table], str]
) -> str:
    cases = " ".join(
        f"when '{entity.name}' then {build_expr(entity)}" for entity in entities
    )
    return f"case entity {cases} end"


def _typed_value_exprs(
    entities: Sequence[Table], image: str, is_after: str, prefix: str = ""
) -> list[str]:
    """Build SQL that decodes a parsed row image into typed columns. Fields exclusive to other entities are ignored."""

    def decode_expr(field: Field) -> str:
        raw = f"{image}.{field.name}"
        if field.type == MONEY:
            after, before = (
                _envelope_field_expr(side, f"struct<{field.name}: {MONEY}>")
                for side in ("after", "before")
            )
            return f"if({raw} is null, null, {wire.decode_price(raw, f'if({is_after}, {after}, {before}).{field.name}')})"
        if field.name == "is_active" and PRODUCTS in entities:
            # For products, a missing is_active defaults to true, while an explicit null stays null.
            is_absent = f"not map_contains_key(if({is_after}, {_raw_image_expr('after')}, {_raw_image_expr('before')}), '{field.name}')"
            return f"coalesce({raw}, if(entity = '{PRODUCTS.name}' and {is_absent}, true, null))"
        return wire.decode_value(field, raw)

    def entity_value_expr(field: Field) -> str:
        entity_names = [
            repr(entity.name) for entity in entities if field.name in entity.columns
        ]
        has_field = (
            "true"
            if len(entity_names) == len(entities)
            else f"entity in ({', '.join(entity_names)})"
        )
        return f"if({has_field}, {decode_expr(field)}, null)"

    return [
        f"{entity_value_expr(field)} as {prefix}{field.name}"
        for field in _image_fields(entities)
    ]


def _outcome_expr(entities: Sequence[Table]) -> str:
    after = _raw_image_expr("after")
    before = _raw_image_expr("before")
    return f"""case
        when entity is null then 'other_topic'
        when {IS_TOMBSTONE} then 'tombstone'
        when not is_object then 'bad_json'
        when coalesce(op, '') not in {OPERATIONS} then 'other_op'
        when has_after and not from_after and size({after}) > 0
            then if({_missing_required_expr(entities, after)}, 'missing_field', 'bad_value')
        else {_image_outcome_expr(entities, f"if(from_after, {after}, {before})")} end"""


def _image_outcome_expr(
    entities: Sequence[Table], raw_image: str, prefix: str = ""
) -> str:
    """Build SQL that validates a row image, yielding 'change' or the reason it is invalid.

    If a decoded column is null or too long, the original values in `raw_image` determine the outcome.
    """

    def valid_expr(field: Field) -> str:
        column = prefix + field.name
        return (
            f"length({column}) <= {field.max_length}"
            if field.max_length
            else f"{column} is not null"
        )

    def all_valid_expr(entity: Table) -> str:
        return " and ".join(map(valid_expr, _image_fields([entity])))

    def all_valid_or_null_expr(entity: Table) -> str:
        return " and ".join(
            f"({valid_expr(field)} or sent['{field.name}'] is null)"
            for field in _image_fields([entity])
        )

    fallback_expr = f"""case
        when sent is null or size(sent) = 0 then 'no_image'
        when {_missing_required_expr(entities, "sent")} then 'missing_field'
        when {_entity_case_expr(entities, all_valid_or_null_expr)} then 'change'
        else 'bad_value' end"""
    return f"if({_entity_case_expr(entities, all_valid_expr)}, 'change', {wire.bind_variables(fallback_expr, sent=raw_image)})"


def _missing_required_expr(entities: Sequence[Table], raw_image: str) -> str:
    def required_fields_expr(entity: Table) -> str:
        return f"array({', '.join(repr(field.name) for field in entity.fields if field.required)})"

    return f"exists({_entity_case_expr(entities, required_fields_expr)}, name -> {raw_image}[name] is null)"
