"""Strict parsing, JSON Schema validation and canonical JSON for tool call arguments."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any

Schema = Mapping[str, Any] | bool

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# Keywords that bound a value or its length, mapped to (applicable JSON type, comparison operator).
_LIMITS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}
_KEYWORDS = {
    *_LIMITS,
    *_ANNOTATIONS,
    "type",
    "enum",
    "const",
    "pattern",
    "anyOf",
    "items",
    "properties",
    "required",
    "additionalProperties",
}

MAX_DEPTH = 100


class NestingTooDeepError(ValueError):
    """The JSON may be well-formed, but is deep enough to overflow the stack here or downstream."""


def canonical_json(value: Any) -> str:
    """Serialize to canonical JSON: sorted keys, no whitespace and no unnecessary escapes."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def parse_arguments(text: str, max_depth: int = MAX_DEPTH) -> Any:
    """Parse JSON, reading whole numbers such as 1.0 as integers.

    Raises:
        ValueError: For malformed JSON, duplicate keys, non-finite numbers or lone surrogates.
        NestingTooDeepError: If nesting exceeds ``max_depth`` levels or Python's recursion limit.
    """
    try:
        value = json.loads(
            text,
            object_pairs_hook=_build_json_object,
            parse_float=_parse_float,
            parse_constant=_parse_float,
        )
    except RecursionError as error:
        raise NestingTooDeepError from error
    level = [value]
    for _ in range(max_depth):
        if not (
            level := [child for parent in level for child in _child_values(parent)]
        ):
            canonical_json(value).encode()
            return value
    raise NestingTooDeepError


def check_schema(schema: Schema) -> None:
    """Raise ``ValueError`` if the schema uses a keyword ``iter_violations`` does not support."""
    if isinstance(schema, bool):
        return
    if unsupported := set(schema) - _KEYWORDS:
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    subschemas = [
        schema[name] for name in ("items", "additionalProperties") if name in schema
    ]
    for subschema in (
        *subschemas,
        *schema.get("anyOf", ()),
        *schema.get("properties", {}).values(),
    ):
        check_schema(subschema)


def iter_violations(value: Any, schema: Schema, path: str = "$") -> Iterator[str]:
    """Yield a message for each schema violation, giving its JSON path and the failed constraint."""
    if isinstance(schema, bool):
        if not schema:
            yield f"{path} is not allowed"
        return
    for keyword, constraint in schema.items():
        if not _satisfies_keyword(value, keyword, constraint):
            yield f"{path} breaks {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif isinstance(value, dict):
        properties = schema.get("properties", {})
        additional = schema.get("additionalProperties", True)
        for name in sorted(set(schema.get("required", ())) - set(value)):
            yield f"{path}.{name} is missing"
        for name in sorted(value):
            yield from iter_violations(
                value[name], properties.get(name, additional), f"{path}.{name}"
            )


def _satisfies_keyword(value: Any, keyword: str, constraint: Any) -> bool:
    if keyword in _LIMITS:
        json_type, compare = _LIMITS[keyword]
        applies = type(value) in _TYPES[json_type]
        return not applies or compare(
            value if json_type == "number" else len(value), constraint
        )
    match keyword:
        case "type":
            type_names = [constraint] if isinstance(constraint, str) else constraint
            return any(type(value) in _TYPES[name] for name in type_names)
        case "const":
            return value == constraint and isinstance(value, bool) == isinstance(
                constraint, bool
            )
        case "enum":
            return any(
                _satisfies_keyword(value, "const", option) for option in constraint
            )
        case "pattern":
            return not isinstance(value, str) or bool(re.search(constraint, value))
        case "anyOf":
            return any(not any(iter_violations(value, option)) for option in constraint)
    return True


def _child_values(value: Any) -> list:
    return (
        list(value.values())
        if isinstance(value, dict)
        else value if type(value) is list else []
    )


def _build_json_object(pairs: list[tuple[str, Any]]) -> dict:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("a key is repeated")
    return members


def _parse_float(digits: str) -> float | int:
    if not math.isfinite(number := float(digits)):
        raise ValueError(f"{digits} is not a finite number")
    return int(number) if number.is_integer() and abs(number) < 2**53 else number
