"""Strict parsing, canonical serialization and schema validation for tool call JSON."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any

Schema = Mapping[str, Any]

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each keyword to (applicable types, measure function, comparison operator).
_LIMITS = {
    "minimum": ((int, float), operator.pos, operator.ge),
    "maximum": ((int, float), operator.pos, operator.le),
    "minLength": ((str,), len, operator.ge),
    "maxLength": ((str,), len, operator.le),
    "minItems": ((list,), len, operator.ge),
    "maxItems": ((list,), len, operator.le),
}
_VALIDATION_KEYWORDS = (
    "type",
    "enum",
    "pattern",
    "items",
    "properties",
    "required",
    "additionalProperties",
)
_ANNOTATION_KEYWORDS = ("$schema", "title", "description", "default", "examples")
# Floats lose integer precision beyond this value, so larger ones are not converted to int.
_MAX_EXACT_FLOAT_INT = 2**53


def _parse_number(text: str) -> float | int:
    value = float(text)
    if not math.isfinite(value):
        raise ValueError(f"not a finite number: {text}")
    return (
        int(value)
        if value.is_integer() and abs(value) <= _MAX_EXACT_FLOAT_INT
        else value
    )


def _build_object(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("a key occurs twice")
    return members


def canonical(value: Any) -> str:
    """Serialize to canonical JSON: keys sorted by code point, no whitespace, minimal escaping."""
    return json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"))


def parse_object(text: str) -> dict[str, Any] | None:
    """Parse a JSON object, with whole numbers as ints. Return None for other or ambiguous input."""
    try:
        value = json.loads(
            text,
            parse_float=_parse_number,
            parse_constant=_parse_number,
            object_pairs_hook=_build_object,
        )
        # Reject lone surrogates, which are valid JSON escapes but cannot be encoded as UTF-8.
        canonical(value).encode()
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _type_names(schema: Schema) -> list[str]:
    names = schema.get("type", list(_TYPES))
    return [names] if isinstance(names, str) else names


def validate_schema(schema: Schema) -> None:
    """Raise ValueError if the schema uses keywords or types unsupported by ``find_violations``."""
    unsupported = {*schema} - {*_VALIDATION_KEYWORDS, *_LIMITS, *_ANNOTATION_KEYWORDS}
    unsupported |= {*_type_names(schema)} - {*_TYPES}
    if unsupported:
        raise ValueError(f"unsupported in a schema: {sorted(unsupported)}")
    re.compile(schema.get("pattern", ""))
    subschemas = schema.get("items"), schema.get("additionalProperties")
    for subschema in (*subschemas, *schema.get("properties", {}).values()):
        if isinstance(subschema, Mapping):
            validate_schema(subschema)


def find_violations(
    value: Any, schema: Schema | bool, path: str = "$"
) -> Iterator[str]:
    """Yield the path and keyword of each JSON Schema constraint that a parsed value violates."""
    if isinstance(schema, bool):
        yield from () if schema else (f"{path}: not allowed",)
        return
    if not any(type(value) in _TYPES[name] for name in _type_names(schema)):
        yield f"{path}: type"
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield f"{path}: enum"
    for keyword, (types, measure, compare) in _LIMITS.items():
        applies = keyword in schema and type(value) in types
        if applies and not compare(measure(value), schema[keyword]):
            yield f"{path}: {keyword}"
    if isinstance(value, str) and not re.search(schema.get("pattern", ""), value):
        yield f"{path}: pattern"
    elif isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif isinstance(value, dict):
        missing = [key for key in schema.get("required", ()) if key not in value]
        yield from (f"{path}.{key}: required" for key in missing)
        for key, member in sorted(value.items()):
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from find_violations(member, subschema, f"{path}.{key}")
