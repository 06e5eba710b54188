"""Format chat turns as canonical JSON, linking each tool result to its call.

Turns with tool markup (see ``tool_markup``) are parsed once. A hash join on conversation id and
call id then matches each result and dependency to its call, regardless of log order. The text of
all other turns is shuffled only once, when grouping by conversation.

A turn is identified by its ``origin``: the turn number and a hash of its role and text.
"""

import json
from collections.abc import Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    floor,
    format_string,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from postpulse.llm.batches import make_text_udf, with_struct_fields
from postpulse.llm.json_schema import Schema, canonical, validate_schema
from postpulse.llm.tool_markup import CALL_TAG, PARSED_TURN_TYPE, parse_turns
from postpulse.plans.joins import Lookup, join_skewed
from postpulse.plans.workspace import stage_to_parquet

ROLES = ("system", "user", "assistant", "tool")

_RECORD_TYPE = pa.struct(
    {
        "messages": pa.string(),
        "n_messages": pa.int64(),
        "n_calls": pa.int64(),
        "n_linked": pa.int64(),
        "errors": pa.list_(pa.string()),
        "valid": pa.bool_(),
    }
)


def _get_call_references(parsed_df: DataFrame) -> DataFrame:
    """Return one row per call id reference: a ``call``, a dependency (``need``) or a ``result``."""

    def explode_references(
        kind: str, items: Column, id_column: str, *extra_columns: str
    ) -> DataFrame:
        exploded_df = parsed_df.select(
            "conv_id", "origin", posexplode(items).alias("step", "item")
        )
        reference_columns = lit(kind).alias("kind"), col(id_column).alias("call_id")
        position = struct("origin", "step").alias("place")
        return exploded_df.select(
            "conv_id", position, *reference_columns, *extra_columns
        )

    calls_df = explode_references("call", col("calls"), "item.id", "item.name")
    dependencies_df = explode_references("need", flatten("calls.depends_on"), "item")
    results_df = explode_references("result", col("results"), "item.id", "item.content")
    non_calls_df = dependencies_df.unionByName(results_df, allowMissingColumns=True)
    return calls_df.unionByName(non_calls_df, allowMissingColumns=True)


def _link_tool_results(parsed_df: DataFrame) -> DataFrame:
    """Move each call's first result to the call's position and flag invalid references in place."""
    references_df = _get_call_references(parsed_df)
    position = col("place")
    call_position = col("call.place")
    is_call, is_dependency, is_result = (
        col("kind") == kind for kind in ("call", "need", "result")
    )
    first_occurrences_df = references_df.groupBy("conv_id", "call_id").agg(
        F.min(when(is_call, struct("place", "name"))).alias("call"),
        F.min(when(is_result, position)).alias("first_result"),
    )
    joined_df = join_skewed(
        references_df,
        first_occurrences_df.hint("shuffle_hash"),
        ["conv_id", "call_id"],
        "left",
    )
    is_forward_reference = call_position["origin"] > position["origin"]
    error_type = (
        when(is_result & call_position.isNull(), "orphan_result")
        .when(is_result & (position != col("first_result")), "repeated_result")
        .when(
            is_dependency & (call_position.isNull() | is_forward_reference),
            "unknown_dependency",
        )
        .when(is_call & (position != call_position), "repeated_call_id")
    )
    return joined_df.filter(is_result | error_type.isNotNull()).select(
        "conv_id",
        inline(array(when(error_type.isNull(), call_position).otherwise(position))),
        when(is_result, "tool").alias("role"),
        "content",
        "call_id",
        when(error_type.isNull(), col("call.name")).alias("name"),
        array_compact(array(concat(error_type, lit(" "), "call_id"))).alias("errors"),
    )


def _resolve_turn_conflicts(turns_df: DataFrame) -> Lookup:
    """Map each turn number shared by different turns to the digest to keep (``stays``)."""
    grouped_turns = turns_df.select("conv_id", "origin.*").groupBy("conv_id", "turn")
    digests_df = grouped_turns.agg(
        F.min("digest").alias("stays"), F.max("digest").alias("last")
    )
    return Lookup(digests_df.filter("stays != last").drop("last"), ["conv_id", "turn"])


def _build_message(entry: dict[str, Any]) -> dict[str, Any]:
    calls = [
        call | {"arguments": json.loads(call["arguments"])}
        for call in entry.get("calls", ())
    ]
    optional_fields = {
        "tool_calls": calls or None,
        "tool_call_id": entry.get("call_id"),
        "name": entry.get("name"),
    }
    non_null_fields = {
        key: value for key, value in optional_fields.items() if value is not None
    }
    return {"role": entry.get("role"), "content": entry["content"], **non_null_fields}


def _build_record(entries: list[dict[str, Any]]) -> tuple:
    """Build the ``_RECORD_TYPE`` field values from a conversation's sorted entries."""
    messages = [_build_message(entry) for entry in entries if "content" in entry]
    call_ids = [
        call["id"] for message in messages for call in message.get("tool_calls", ())
    ]
    linked_ids = {message["tool_call_id"] for message in messages if "name" in message}
    errors = {error for entry in entries for error in entry.get("errors", ())}
    errors |= {
        entry["position_error"] for entry in entries if "position_error" in entry
    }
    errors |= {
        f"missing_result {call_id}" for call_id in call_ids if call_id not in linked_ids
    }
    errors |= {"unknown_role" for message in messages if message["role"] not in ROLES}
    counts = len(messages), len(call_ids), len(linked_ids)
    return canonical(messages), *counts, sorted(errors), not errors


def _build_records(conversations: pa.Array) -> pa.Array:
    return pa.array(
        [_build_record(json.loads(text)) for text in conversations.to_pylist()],
        _RECORD_TYPE,
    )


def _build_entries(turns_df: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Return the messages and errors of all turns, with origin and step as their sort keys."""
    role, content = col("role"), col("content")
    has_calls = role.eqNullSafe("assistant") & content.contains(f"<{CALL_TAG}>")
    has_markup = has_calls | role.eqNullSafe("tool")
    parse_udf = make_text_udf(
        turns_df.sparkSession,
        lambda *columns: parse_turns(*columns, tools),
        PARSED_TURN_TYPE,
    )
    parsed_df = stage_to_parquet(
        with_struct_fields(turns_df.filter(has_markup), parse_udf("role", "content"))
    )
    return (
        _link_tool_results(parsed_df)
        .unionByName(
            parsed_df.filter(content.isNotNull()).drop("results"),
            allowMissingColumns=True,
        )
        .unionByName(turns_df.filter(~has_markup), allowMissingColumns=True)
    )


def format_conversations(
    turns_df: DataFrame, tools: Mapping[str, Schema], max_turns: int = 256
) -> DataFrame:
    """Format rows of ``(conv_id, turn, role, text)``, given each tool's JSON Schema by name.

    Each output row is one ``part`` of a conversation, covering ``max_turns`` turn numbers starting
    at ``part * max_turns``, so a whole conversation never has to fit in a single task:

    - ``messages``: a canonical JSON array. A turn's calls are sorted in dependency order, directly
      followed by their results in the same order, even if those were logged earlier or in another
      part. Any further result for the same call stays at its logged position.
    - ``n_messages``, ``n_calls`` and ``n_linked`` (the number of calls that have a result).
    - ``errors``, each an error type followed by details, and ``valid``, true if there are none.

    Identical rows are deduplicated and other columns are ignored. Null text is treated as empty. A
    null or unknown role is kept and reported. A turn with a null ``conv_id`` or ``turn`` is
    reported in a separate record with a null part. If different turns share a number, one is kept
    based on its hash and the rest are reported the same way. Empty input produces no rows.
    """
    if max_turns < 1:
        raise ValueError("max_turns must be positive")
    for schema in tools.values():
        validate_schema(schema)
    role = col("role").cast("string").alias("role")
    content = coalesce(col("text").cast("string"), lit("")).alias("content")
    turn = col("turn")
    retained_digest = col("stays")
    origin = struct(
        turn.cast("bigint").alias("turn"), xxhash64(role, content).alias("digest")
    )
    normalized_df = turns_df.select("conv_id", origin.alias("origin"), role, content)

    has_position = col("conv_id").isNotNull() & turn.isNotNull()
    has_valid_position = has_position & (
        retained_digest.isNull() | (retained_digest == col("origin.digest"))
    )
    position_error = when(~has_position, "missing_position").when(
        retained_digest.isNotNull(), format_string("repeated_turn %d", turn)
    )
    entries_df = _build_entries(normalized_df, tools)
    # Entries sort by origin, then step. The turn itself has a null step, so it sorts first.
    entry = struct(
        *entries_df.drop("conv_id").columns, position_error.alias("position_error")
    )
    sorted_entries_json = to_json(
        sort_array(collect_set(entry)), {"ignoreNullFields": "true"}
    )
    parts_df = (
        _resolve_turn_conflicts(normalized_df)
        .attach(entries_df.withColumn("turn", col("origin.turn")))
        .groupBy(
            "conv_id",
            when(has_valid_position, floor(turn / max_turns)).alias("part"),
            when(~has_valid_position, col("origin")).alias("stray"),
        )
        .agg(sorted_entries_json.alias("entries"))
    )
    serialize_udf = make_text_udf(turns_df.sparkSession, _build_records, _RECORD_TYPE)
    return with_struct_fields(parts_df, serialize_udf("entries")).drop(
        "stray", "entries"
    )
