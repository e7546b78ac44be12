"""Linking of tool calls with their results in chat data.

Calls and results meet by conversation and call identifier in a hash join.  A call may wait for
an earlier one; its depth, the number of calls it waits for in turn, orders each conversation so
that no call comes before one it needs.  Depths come from pointer doubling, so a chain of n calls
takes log n joins, and a conversation that holds much of the data is never gathered in one task.
Arguments are checked against the tool's schema and every link is written as canonical JSON.

``status`` says what was found:

* ``linked``: a call and its result.
* ``no_result``, ``no_call``: one without the other, also where an identifier is null.
* ``cyclic``: the call waits for itself through others; its depth is null.

* ``repeated``: a call or result whose identifier an earlier one (by turn, then content) already has.

Exact copies of a call or result are one.  A call that waits for an unknown one waits for nothing.
Columns other than those named play no part, whatever their names; empty tables give an empty one.
A schema with a keyword that can't be checked is refused before anything runs.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.operators.numbering import asc_nulls_last, number_rows
from landledger.session import staged

KEYS = ["conv_id", "call_id"]
TYPES = {"string": str, "boolean": bool, "array": list, "object": dict, "null": type(None)}
#: Keywords of JSON schemas that are checked, and those that only describe.
CHECKED = {
    "type", "enum", "const", "required", "properties", "additionalProperties", "items", "anyOf", "oneOf", "allOf", "not", "$ref",
    "pattern", "minimum", "maximum", "exclusiveMinimum", "exclusiveMaximum", "minLength", "maxLength", "minItems", "maxItems",
}
DESCRIPTIVE = {"title", "description", "default", "examples", "format", "deprecated", "$schema", "$id", "$comment", "$defs", "definitions"}
#: Keyword -> what it compares (a size or the number itself) and whether the value then is too far off.
LIMITS = {
    "minimum": (float, lambda n, limit: n < limit),
    "maximum": (float, lambda n, limit: n > limit),
    "exclusiveMinimum": (float, lambda n, limit: n <= limit),
    "exclusiveMaximum": (float, lambda n, limit: n >= limit),
    "minLength": (str, lambda n, limit: n < limit),
    "maxLength": (str, lambda n, limit: n > limit),
    "minItems": (list, lambda n, limit: n < limit),
    "maxItems": (list, lambda n, limit: n > limit),
}


def unknown_keywords(schema: dict | bool) -> set[str]:
    """Keywords anywhere in ``schema`` that :func:`schema_errors` can't check."""
    if isinstance(schema, bool):
        return set()
    parts = [part for key in ("properties", "$defs", "definitions") for part in schema.get(key, {}).values()]
    parts += [part for key in ("anyOf", "oneOf", "allOf") for part in schema.get(key, [])]
    parts += [schema[key] for key in ("items", "additionalProperties", "not") if key in schema]
    return (set(schema) - CHECKED - DESCRIPTIVE).union(*map(unknown_keywords, parts))


def is_number(value: object) -> bool:
    return isinstance(value, (int, float)) and not isinstance(value, bool)


def has_type(value: object, name: str) -> bool:
    """Whether ``value`` is of a JSON type; 5.0 is an integer there, true is no number."""
    if name in ("number", "integer"):
        return is_number(value) and (name == "number" or value == int(value))
    return isinstance(value, TYPES[name])


def referred(root: dict | bool, pointer: str) -> dict | bool:
    """The part of ``root`` that a reference such as ``#/$defs/place`` names."""
    part = root
    for name in pointer.lstrip("#").split("/")[1:]:
        part = part[name.replace("~1", "/").replace("~0", "~")]
    return part


def schema_errors(value: object, schema: dict | bool, place: str = "$", root: dict | bool | None = None) -> list[str]:
    """Where ``value`` departs from a JSON schema, by the keywords in ``CHECKED``."""
    if isinstance(schema, bool):
        return [] if schema else [f"{place}: not allowed"]
    root = schema if root is None else root
    expected = schema.get("type", [])
    names = [expected] if isinstance(expected, str) else expected
    if names and not any(has_type(value, name) for name in names):
        return [f"{place}: not of type {' or '.join(names)}"]
    errors = schema_errors(value, referred(root, schema["$ref"]), place, root) if "$ref" in schema else []
    same = canonical(value)
    if "enum" in schema and same not in map(canonical, schema["enum"]) or "const" in schema and same != canonical(schema["const"]):
        errors.append(f"{place}: not one of the allowed values")
    for part in schema.get("allOf", []):
        errors += schema_errors(value, part, place, root)
    for keyword, fits in (("anyOf", lambda n: n > 0), ("oneOf", lambda n: n == 1)):
        if keyword in schema and not fits(sum(not schema_errors(value, part, place, root) for part in schema[keyword])):
            errors.append(f"{place}: doesn't fit {keyword}")
    if "not" in schema and not schema_errors(value, schema["not"], place, root):
        errors.append(f"{place}: not allowed")
    if isinstance(value, str) and "pattern" in schema and not re.search(schema["pattern"], value):
        errors.append(f"{place}: doesn't match {schema['pattern']}")
    for keyword, (kind, too_far) in LIMITS.items():
        if keyword in schema and (is_number(value) if kind is float else isinstance(value, kind)):
            if too_far(value if kind is float else len(value), schema[keyword]):
                errors.append(f"{place}: breaks {keyword} {schema[keyword]}")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{place}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name, part in value.items():
            if name not in known and schema.get("additionalProperties") is False:
                errors.append(f"{place}.{name}: unknown")
            else:
                errors += schema_errors(part, known.get(name, schema.get("additionalProperties", True)), f"{place}.{name}", root)
    if isinstance(value, list) and "items" in schema:
        for i, part in enumerate(value):
            errors += schema_errors(part, schema["items"], f"{place}[{i}]", root)
    return errors


def canonical(value: object) -> str:
    """JSON with sorted keys and no blanks."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def checked(call: dict, schemas: dict[str, dict]) -> tuple[str, list[str]]:
    """The canonical JSON of one link and the errors in its arguments."""
    errors = []
    if call["name"] is not None:
        try:
            arguments = json.loads(call["arguments"] or "")
            canonical(arguments)
        except (ValueError, RecursionError):
            errors.append("$: not JSON")
        else:
            call = call | {"arguments": arguments}
            schema = schemas.get(call["name"])
            errors += [f"unknown tool {call['name']}"] if schema is None else schema_errors(arguments, schema)
    return canonical({k: v for k, v in call.items() if v is not None}), errors


def depths(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``depth``: how many calls each one waits for in turn."""
    known = calls.select(*KEYS, F.col("after").alias("up"))
    parents = known.select("conv_id", F.col("call_id").alias("up"), F.lit(1).alias("step"))
    state = staged(
        known.join(parents, ["conv_id", "up"], "left").select(
            *KEYS, F.when(F.col("step").isNotNull(), F.col("up")).alias("up"), F.coalesce("step", F.lit(0)).cast("long").alias("depth")
        ),
        "tool_calls",
    )
    waiting = longest = state.where(F.col("up").isNotNull()).count()
    span = 1
    # No chain is longer than the number of waiting calls; what still waits then runs in a circle.
    while waiting and span <= longest:
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        state = staged(
            state.join(above, ["conv_id", "up"], "left").select(
                *KEYS, F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
            ),
            "tool_calls",
        )
        waiting, span = state.where(F.col("up").isNotNull()).count(), span * 2
    return state.select(*KEYS, F.when(F.col("up").isNull(), F.col("depth")).alias("depth"), F.col("up").isNotNull().alias("cyclic"))


def _first(rows: DataFrame, *values: str) -> DataFrame:
    """One row per identifier; rows without one are left out."""
    named = rows.where(F.col("conv_id").isNotNull() & F.col("call_id").isNotNull())
    return named.groupBy(*KEYS).agg(F.min(F.struct("turn", *values)).alias("_first")).select(*KEYS, "_first.*")


def _repeats(rows: DataFrame, *values: str) -> DataFrame:
    """The rows that :func:`_first` passes over, exact copies of its choice aside."""
    counts = rows.dropna(subset=KEYS).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"))
    repeated = staged(counts.where("n > 1").select(*KEYS), "tool_calls")  # so small as a rule that no text is shuffled
    several = rows.join(repeated, KEYS, "left_semi").distinct()
    first = several.groupBy(*KEYS).agg(F.min(F.struct("turn", *values)).alias("_first")).repartition(F.xxhash64(*KEYS))
    return several.join(first, KEYS).where(~F.struct("turn", *values).eqNullSafe(F.col("_first"))).drop("_first")


def link_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call or result, linked where both exist.

    ``calls`` have ``conv_id``, ``call_id``, ``turn``, ``name``, ``arguments`` (JSON text) and
    ``after`` (the call they wait for, or null); ``results`` have ``conv_id``, ``call_id``, ``turn``
    and ``content``.  Returned are ``conv_id``, ``position`` (from 1; null without an identifier and for repeats),
    ``call_id``, ``depth``, ``status``, ``message`` (canonical JSON) and ``errors``.
    """
    if unknown := set().union(*map(unknown_keywords, schemas.values())):
        raise ValueError(f"keywords of tool schemas that can't be checked: {', '.join(sorted(unknown))}")
    calls = calls.select(*KEYS, "turn", "name", "arguments", "after")
    results = results.select(*KEYS, "turn", "content")
    asked = staged(_first(calls, "name", "arguments", "after").withColumn("asked", F.lit(True)), "tool_calls")
    answered = _first(results, "content").withColumnRenamed("turn", "result_turn").withColumn("answered", F.lit(True))
    both = asked.drop("after").join(answered, KEYS, "full").join(depths(asked), KEYS, "left")
    linked = both.withColumn("turn", F.coalesce("turn", "result_turn"))
    order = ["conv_id", *[asc_nulls_last(c) for c in ("depth", "turn")], "call_id"]
    numbers = staged(number_rows(linked.select(*KEYS, "depth", "turn"), order, "number").select(*KEYS, "number"), "tool_calls")
    # Dealt out anew: joined straight after its aggregate, a long conversation could not be split.
    first = numbers.groupBy("conv_id").agg(F.min("number").alias("first")).repartition(F.xxhash64("conv_id"))
    places = numbers.join(first, "conv_id").select(*KEYS, (F.col("number") - F.col("first") + 1).alias("position"))
    nameless = F.col("conv_id").isNull() | F.col("call_id").isNull()
    rows = (
        linked.join(places, KEYS)
        .unionByName(calls.where(nameless).drop("after").withColumn("asked", F.lit(True)), allowMissingColumns=True)
        .unionByName(results.where(nameless).withColumn("answered", F.lit(True)), allowMissingColumns=True)
        .withColumn("again", F.lit(False))
        .unionByName(_repeats(calls, "name", "arguments", "after").drop("after").withColumn("again", F.lit(True)), allowMissingColumns=True)
        .unionByName(_repeats(results, "content").withColumn("again", F.lit(True)), allowMissingColumns=True)
    )
    status = (
        F.when(F.col("again"), "repeated")
        .when(F.col("cyclic"), "cyclic")
        .when(F.col("asked").isNull(), "no_call")
        .when(F.col("answered").isNull(), "no_result")
        .otherwise("linked")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fields = ["call_id", "name", "arguments", "content"]
        for batch in batches:
            calls_found = batch[fields].astype(object).where(batch[fields].notna(), None).to_dict("records")
            written = [checked(call, schemas) for call in calls_found]
            yield batch.drop(columns=["name", "arguments", "content"]).assign(
                message=[message for message, _ in written], errors=[errors for _, errors in written]
            )

    chosen = rows.select("conv_id", "position", "call_id", "depth", status.alias("status"), "name", "arguments", "content")
    kinds = {f.name: f.dataType.simpleString() for f in chosen.schema.fields}
    return chosen.mapInPandas(
        write,
        f"conv_id {kinds['conv_id']}, position long, call_id {kinds['call_id']}, depth long, status string, "
        "message string, errors array<string>",
    )
