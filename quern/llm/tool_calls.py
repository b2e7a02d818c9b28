"""Tool calls of chats, linked to their results and written as canonical JSON."""

from __future__ import annotations

import json
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.session import cut_lineage

# An argument {"$ref": "id"} stands for the result of another call of the same chat.
REFERENCE = r'"\$ref"\s*:\s*"([^"]+)"'
TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def schema_errors(value: object, schema: Mapping, path: str = "$") -> list[str]:
    """What is wrong with a value: type, enum, required and unknown properties, items, bounds."""
    if isinstance(value, dict) and set(value) == {"$ref"}:
        return []
    kind = schema.get("type")
    if kind and (not isinstance(value, TYPES[kind]) or isinstance(value, bool) and kind in ("integer", "number")):
        return [f"{path}: not {kind}"]
    found = [f"{path}: not allowed"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        found.append(f"{path}: out of bounds")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{path}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for k, v in value.items():
            if k in known:
                found += schema_errors(v, known[k], f"{path}.{k}")
            elif schema.get("additionalProperties") is False:
                found.append(f"{path}.{k}: unknown")
    if isinstance(value, list) and "items" in schema:
        for k, v in enumerate(value):
            found += schema_errors(v, schema["items"], f"{path}[{k}]")
    return found


def canonical(value: object) -> str:
    """JSON with sorted keys and no blanks."""
    return json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"))


def _steps(calls: DataFrame) -> DataFrame:
    """``step`` of every call: one more than the largest step of the calls it refers to.

    Each round settles the calls whose references are settled, for all chats at once.
    Calls in a circle stay without a step.
    """
    key = ["conv_id", "call_id"]
    needs = cut_lineage(calls.select(*key, F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1)))).alias("needed"))
                        .join(calls.selectExpr("conv_id", "call_id as needed").distinct(), ["conv_id", "needed"]).distinct())
    settled = cut_lineage(calls.select(*key).distinct().join(needs.select(*key).distinct(), key, "left_anti").withColumn("step", F.lit(0)))
    done = settled
    while not needs.isEmpty():
        left = needs.join(done.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"], "left")
        new = cut_lineage(left.groupBy(*key).agg((F.max("step") + 1).alias("step"), F.count_if(F.col("step").isNull()).alias("open"))
                          .where("open = 0").drop("open"))
        if new.isEmpty():
            break
        done = cut_lineage(done.union(new))
        needs = cut_lineage(needs.join(new.select(*key), key, "left_anti"))
    return done


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row per call, with its result, its place in the chat's order and its canonical JSON.

    ``calls`` has ``conv_id``, ``call_id``, ``turn``, ``name`` and ``arguments`` (JSON), ``results``
    has ``conv_id``, ``call_id`` and ``content``; ``schemas`` gives the arguments' schema per tool.
    Returns ``conv_id``, ``step``, ``turn``, ``call_id``, ``valid``, ``errors`` and ``message``.
    Sorted by ``step``, ``turn`` and ``call_id``, every call comes after those it refers to.

    A call without a result has a null ``result`` in its message, and so has one whose result
    is null.  Of several results for an identifier the alphabetically first counts; results
    without a call are left out.  Calls that refer to each other in a circle have no step.
    A missing or broken JSON text, and a tool without schema, are errors of the call.  Calls
    without an identifier are kept, with no result.  Repeated calls give one row each.
    """
    @F.pandas_udf("errors array<string>, message string")
    def written(ids: pd.Series, names: pd.Series, arguments: pd.Series, contents: pd.Series) -> pd.DataFrame:
        rows = []
        for call, name, text, content in zip(ids, names, arguments, contents, strict=True):
            try:
                value = json.loads(text)
                errors = schema_errors(value, schemas[name]) if name in schemas else ["$: unknown tool"]
            except (TypeError, ValueError):
                value, errors = None, ["$: not JSON"]
            rows.append((errors, canonical({"id": call, "name": name, "arguments": value, "result": content})))
        return pd.DataFrame(rows, columns=["errors", "message"])

    key = ["conv_id", "call_id"]
    calls = calls.select(*key, "turn", "name", "arguments")
    first = results.groupBy(*key).agg(F.min("content").alias("content"))
    linked = calls.join(first, key, "left").join(_steps(calls), key, "left")
    return (linked.withColumn("written", written("call_id", "name", "arguments", "content"))
            .select("conv_id", "step", "turn", "call_id", (F.size("written.errors") == 0).alias("valid"),
                    "written.errors", "written.message"))
