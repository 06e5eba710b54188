"""Parse the tool calls and results embedded in the text of a chat turn.

Assistant calls and tool results use this markup::

    <tool_call>{"id": ..., "name": ..., "arguments": {...}}</tool_call>
    <tool_result>{"id": ..., "content": ...}</tool_result>

The arguments may also be a JSON string, and ``"depends_on"`` may list the ids of calls that must
come first.
"""

import heapq
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

import pyarrow as pa

from postpulse.llm.json_schema import Schema, canonical, parse_object, find_violations

CALL_TAG, RESULT_TAG = "tool_call", "tool_result"

_STRING_LIST_TYPE = pa.list_(pa.string())
_CALL_FIELDS = {
    "id": pa.string(),
    "name": pa.string(),
    "arguments": pa.string(),
    "depends_on": _STRING_LIST_TYPE,
}
PARSED_TURN_TYPE = pa.struct(
    {
        "content": pa.string(),
        "calls": pa.list_(pa.struct(_CALL_FIELDS)),
        "results": pa.list_(pa.struct({"id": pa.string(), "content": pa.string()})),
        "errors": _STRING_LIST_TYPE,
    }
)


class ToolCall(NamedTuple):
    """A tool call, with its arguments as canonical JSON."""

    id: str
    name: str
    arguments: str
    depends_on: list[str]


def _extract_blocks(text: str, tag: str) -> tuple[str, list[dict[str, Any]]]:
    """Return the text outside ``tag`` blocks and each block's JSON object (empty if malformed)."""
    prefix, *fragments = text.split(f"<{tag}>")
    blocks = [fragment.partition(f"</{tag}>") for fragment in fragments]
    objects = [
        closing_tag and parse_object(body) or {} for body, closing_tag, _ in blocks
    ]
    return "".join([prefix, *(suffix for _, _, suffix in blocks)]).strip(), objects


def topological_sort(
    calls: Sequence[ToolCall],
) -> tuple[list[ToolCall], list[ToolCall]]:
    """Return calls in dependency order (ties in input order), and the calls blocked by a cycle."""
    index_by_id = {call.id: index for index, call in reversed(list(enumerate(calls)))}
    in_degrees = [0] * len(calls)
    dependents = defaultdict(list)
    for index, call in enumerate(calls):
        for dependency_id in index_by_id.keys() & call.depends_on:
            in_degrees[index] += 1
            dependents[index_by_id[dependency_id]].append(index)
    ordered = []
    ready = [index for index, in_degree in enumerate(in_degrees) if not in_degree]
    while ready:
        index = heapq.heappop(ready)
        ordered.append(calls[index])
        for dependent in dependents[index]:
            in_degrees[dependent] -= 1
            if not in_degrees[dependent]:
                heapq.heappush(ready, dependent)
    return ordered, [call for call, in_degree in zip(calls, in_degrees) if in_degree]


def _parse_assistant_turn(text: str, tools: Mapping[str, Schema]) -> tuple:
    content, objects = _extract_blocks(text, CALL_TAG)
    calls, errors = [], []
    for raw_call in objects:
        call_id, name = raw_call.get("id"), raw_call.get("name")
        arguments = raw_call.get("arguments", {})
        depends_on = raw_call.get("depends_on", [])
        arguments = parse_object(arguments) if isinstance(arguments, str) else arguments
        identifiers = (
            [call_id, name, *depends_on] if isinstance(depends_on, list) else [None]
        )
        if not isinstance(arguments, dict) or not all(
            isinstance(item, str) for item in identifiers
        ):
            errors.append("malformed_call")
            continue
        calls.append(
            ToolCall(call_id, name, canonical(arguments), sorted(set(depends_on)))
        )
        if name not in tools:
            errors.append(f"unknown_tool {call_id}")
        violations = find_violations(arguments, tools.get(name, True))
        errors += [
            f"invalid_arguments {call_id} {violation}" for violation in violations
        ]
    ordered, blocked = topological_sort(calls)
    return (
        content,
        ordered + blocked,
        [],
        errors + [f"dependency_cycle {call.id}" for call in blocked],
    )


def _parse_tool_turn(text: str) -> tuple:
    content, objects = _extract_blocks(text, RESULT_TAG)
    raw_results = [(item.get("id"), item.get("content")) for item in objects]
    results = [
        (call_id, value if isinstance(value, str) else canonical(value))
        for call_id, value in raw_results
        if isinstance(call_id, str)
    ]
    if content or not results or len(results) < len(objects):
        return text, [], [], ["malformed_result"]
    return None, [], results, []


def parse_turns(
    roles: pa.Array, texts: pa.Array, tools: Mapping[str, Schema]
) -> pa.Array:
    """Parse assistant and tool turns as ``PARSED_TURN_TYPE``. Result-only turns have null content."""
    parsed = [
        _parse_tool_turn(text) if role == "tool" else _parse_assistant_turn(text, tools)
        for role, text in zip(roles.to_pylist(), texts.to_pylist())
    ]
    return pa.array(parsed, PARSED_TURN_TYPE)
