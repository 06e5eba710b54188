"""Strictly typed JSON parsing.

``from_json`` returns null for a numeric field of the wrong type, but coerces ``12`` to ``"12"`` for
a string field. Declaring the field as ``variant`` keeps its JSON type for ``json_string`` to check.
"""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    json_array_length,
    lit,
    schema_of_variant,
    when,
)

STRICT_SYNTAX = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def nested_literal(value: Any, schema: str) -> Column:
    """Build a nested literal from one JSON string, avoiding ``lit``'s JVM call per element."""
    return from_json(lit(json.dumps(value)), schema)


def parse_object(text: Column, schema: str) -> Column:
    """Parse a string that is exactly one JSON object. Any other input yields null fields."""
    # The parser stops after the first object. Wrapping it in an array rejects trailing content.
    is_single_value = json_array_length(concat(lit("["), text, lit(",0]"))) == 2
    return when(is_single_value, from_json(text, schema, STRICT_SYNTAX))


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))
