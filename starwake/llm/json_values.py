"""Strict parsing, canonical serialization and schema validation for single JSON values."""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from decimal import Decimal
from fractions import Fraction
from typing import Any
from urllib.parse import unquote

MAX_DEPTH = 100

# Supported JSON Schema types and keywords. Each bound applies to one type and constrains its value or length.
_TYPES = {
    "null": type(None),
    "boolean": bool,
    "integer": int,
    "number": float,
    "string": str,
    "array": list,
    "object": dict,
}
_BOUND_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
    "minProperties": ("object", operator.ge),
    "maxProperties": ("object", operator.le),
}
_VALUE_KEYWORDS = (
    "type",
    "enum",
    "const",
    "pattern",
    "multipleOf",
    "uniqueItems",
    "required",
)
_SUBSCHEMA_KEYWORDS = ("items", "additionalProperties", "not")
_SUBSCHEMA_LIST_KEYWORDS = ("prefixItems", "allOf", "anyOf", "oneOf")
_DEFINITION_KEYWORDS = ("$defs", "definitions")
_ANNOTATION_KEYWORDS = (
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
    "deprecated",
)
_KEYWORDS = {
    *_BOUND_KEYWORDS,
    *_VALUE_KEYWORDS,
    *_SUBSCHEMA_KEYWORDS,
    *_SUBSCHEMA_LIST_KEYWORDS,
    *_DEFINITION_KEYWORDS,
    *_ANNOTATION_KEYWORDS,
    "properties",
    "$ref",
}


def parse(text: str) -> Any:
    """Parse `text` as strict JSON.

    Raises ValueError for malformed JSON, duplicate keys, non-finite numbers, lone surrogates or excessive nesting.
    """

    def reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
        if len(members := dict(pairs)) < len(pairs):
            raise ValueError("a key is repeated")
        return members

    try:
        value = json.loads(text, object_pairs_hook=reject_duplicate_keys)
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    canonical(value, MAX_DEPTH).encode()
    return value


def canonical(value: Any, depth_left: int = 2 * MAX_DEPTH) -> str:
    """Serialize a value as canonical JSON (RFC 8785), except that integers keep their full precision."""
    if depth_left < 0:
        raise ValueError("nested too deeply")
    if isinstance(value, dict):
        keys = sorted(value, key=lambda key: key.encode("utf-16-be"))
        return (
            "{"
            + ",".join(
                f"{canonical(key)}:{canonical(value[key], depth_left - 1)}"
                for key in keys
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(canonical(item, depth_left - 1) for item in value) + "]"
    return (
        _format_number(value)
        if isinstance(value, float)
        else json.dumps(value, ensure_ascii=False)
    )


def compile_schema(schema: Mapping | bool) -> Mapping | bool:
    """Compile a schema for `iter_violations`, inlining every `$ref`.

    Raises ValueError for unsupported keywords and for unresolvable, external or circular references, so that no
    rule is silently skipped.
    """

    def compile_subschema(
        subschema: Mapping | bool, ref_stack: tuple[str, ...]
    ) -> Mapping | bool:
        if isinstance(subschema, bool):
            return subschema
        if not isinstance(subschema, Mapping):
            raise ValueError(f"not a schema: {subschema!r}")
        if (
            unsupported := subschema.keys() - _KEYWORDS
            | set(_type_names(subschema)) - _TYPES.keys()
        ):
            raise ValueError(
                f"unsupported in a schema: {', '.join(sorted(unsupported))}"
            )
        if not subschema.get("multipleOf", 1) > 0:
            raise ValueError("multipleOf must be above 0")
        re.compile(subschema.get("pattern", ""))
        rules = {
            key: rule
            for key, rule in subschema.items()
            if key in _BOUND_KEYWORDS or key in _VALUE_KEYWORDS
        }
        rules |= {
            key: compile_subschema(subschema[key], ref_stack)
            for key in _SUBSCHEMA_KEYWORDS
            if key in subschema
        }
        rules |= {
            key: [compile_subschema(child, ref_stack) for child in subschema[key]]
            for key in _SUBSCHEMA_LIST_KEYWORDS
            if key in subschema
        }
        rules["properties"] = {
            name: compile_subschema(child, ref_stack)
            for name, child in subschema.get("properties", {}).items()
        }
        if (pointer := subschema.get("$ref")) in ref_stack:
            raise ValueError(f"a schema refers to itself through {pointer}")
        if pointer is not None:
            rules["allOf"] = [
                *rules.get("allOf", ()),
                compile_subschema(
                    _resolve_pointer(schema, pointer), (*ref_stack, pointer)
                ),
            ]
        return rules

    return compile_subschema(schema, ())


def iter_violations(
    value: Any, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield `path: keyword` for each rule that the value violates. `schema` must come from `compile_schema`."""
    if isinstance(schema, bool):
        yield from () if schema else [f"{path}: unexpected"]
        return
    yield from (
        f"{path}: {keyword}"
        for keyword in schema
        if not _satisfies_keyword(value, keyword, schema)
    )
    for subschema in schema.get("allOf", ()):
        yield from iter_violations(value, subschema, path)
    if isinstance(value, list):
        prefix_schemas = dict(enumerate(schema.get("prefixItems", ())))
        for index, item in enumerate(value):
            yield from iter_violations(
                item,
                prefix_schemas.get(index, schema.get("items", True)),
                f"{path}[{index}]",
            )
    if isinstance(value, dict):
        yield from (
            f"{path}.{key}: required"
            for key in schema.get("required", ())
            if key not in value
        )
        for key, member in sorted(value.items()):
            property_schema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from iter_violations(member, property_schema, f"{path}.{key}")


def _satisfies_keyword(value: Any, keyword: str, schema: Mapping) -> bool:
    rule = schema[keyword]
    if keyword in _BOUND_KEYWORDS:
        type_name, compare = _BOUND_KEYWORDS[keyword]
        return not _matches_type(value, type_name) or compare(
            value if type_name == "number" else len(value), rule
        )
    match keyword:
        case "type":
            return any(
                _matches_type(value, type_name) for type_name in _type_names(schema)
            )
        case "enum":
            return canonical(value) in map(canonical, rule)
        case "const":
            return canonical(value) == canonical(rule)
        case "pattern":
            return not isinstance(value, str) or re.search(rule, value) is not None
        case "multipleOf":
            return (
                not _matches_type(value, "number")
                or Fraction(repr(value)) % Fraction(repr(rule)) == 0
            )
        case "uniqueItems":
            return not (rule and isinstance(value, list)) or len(
                set(map(canonical, value))
            ) == len(value)
        case "anyOf":
            return not all(any(iter_violations(value, subschema)) for subschema in rule)
        case "oneOf":
            return (
                sum(not any(iter_violations(value, subschema)) for subschema in rule)
                == 1
            )
        case "not":
            return any(iter_violations(value, rule))
    return True


def _resolve_pointer(schema: Mapping, pointer: str) -> Any:
    """Resolve a `#`-prefixed JSON Pointer (RFC 6901) against the schema."""
    prefix, *tokens = unquote(pointer).split("/")
    node = schema if prefix == "#" else None
    for token in tokens:
        members = (
            {str(index): item for index, item in enumerate(node)}
            if isinstance(node, list)
            else node
        )
        node = (
            members.get(token.replace("~1", "/").replace("~0", "~"))
            if isinstance(members, Mapping)
            else None
        )
    if node is None:
        raise ValueError(f"the schema holds nothing at {pointer}")
    return node


def _type_names(schema: Mapping) -> list[str]:
    names = schema.get("type", [])
    return [names] if isinstance(names, str) else names


def _matches_type(value: Any, type_name: str) -> bool:
    if type(value) in (int, float):
        return type_name == "number" or type_name == "integer" and value == int(value)
    return type(value) is _TYPES[type_name]


def _format_number(value: float) -> str:
    if not math.isfinite(value):
        raise ValueError("a number is not finite")
    normalized = Decimal(repr(value + 0.0)).normalize()
    return (
        f"{normalized:f}"
        if value == 0 or 1e-6 <= abs(value) < 1e21
        else f"{normalized:e}"
    )
