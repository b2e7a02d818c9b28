"""Finding out what JSON objects held as text contain, and turning them into typed columns."""

from __future__ import annotations

import json
from collections.abc import Iterator
from json.decoder import scanstring

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\r"
KINDS = {'"': "string", "t": "boolean", "f": "boolean", "n": "null", "[": "array", "{": "object"}


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# Numbers stay text, so none is too long or loses digits.
_VALUES = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_refuse)


def _skip(text: str, at: int) -> int:
    while text[at:at + 1] and text[at] in BLANKS:
        at += 1
    return at


def top_level_fields(text: str) -> list[tuple[str, str, str]] | None:
    """Name, JSON type and JSON text of each field of an object.

    None if the text is not valid JSON, is no object, or names a top-level field twice.
    """
    fields: dict[str, tuple[str, str, str]] = {}
    at = _skip(text, 0)
    if text[at:at + 1] != "{":
        return None
    at = _skip(text, at + 1)
    try:
        while text[at] != "}" or fields:
            if text[at] != '"':
                return None
            name, at = scanstring(text, at + 1, True)
            at = _skip(text, at)
            if text[at] != ":" or name in fields:
                return None
            start = _skip(text, at + 1)
            _, at = _VALUES.raw_decode(text, start)
            fields[name] = name, KINDS.get(text[start], "number"), text[start:at]
            at = _skip(text, at)
            if text[at] == "}":
                break
            if text[at] != ",":
                return None
            at = _skip(text, at + 1)
    except (ValueError, IndexError, RecursionError):
        return None
    return list(fields.values()) if _skip(text, at + 1) == len(text) else None


def _clean(text: str) -> str:
    """Text without halves of surrogate pairs, which only escapes can bring in."""
    return text.encode("utf-8", "replace").decode()


def split_json_objects(df: DataFrame, key: str, column: str) -> DataFrame:
    """``key``, ``text`` and ``fields`` (``name``, ``kind``, ``json``) of each text; ``fields`` is NULL for invalid ones.

    Missing texts give no rows.
    """
    kind = "array<struct<name: string, kind: string, json: string>>"
    arrow = pa.list_(pa.struct([("name", pa.string()), ("kind", pa.string()), ("json", pa.string())]))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [top_level_fields(text) for text in batch.column(1).to_pylist()]
            rows = [None if fields is None else [dict(zip(("name", "kind", "json"), (_clean(n), k, v), strict=True)) for n, k, v in fields]
                    for fields in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, arrow)], ["key", "text", "fields"])

    return (df.where(F.col(column).isNotNull()).select(F.col(key).alias("key"), F.col(column).alias("text"))
            .mapInArrow(split, f"key {df.schema[key].dataType.simpleString()}, text string, fields {kind}")
            .withColumnRenamed("key", key))


def typed_value(json_text: Column, kinds: set[str], whole: bool) -> Column:
    """A field's value as a column: its own type if it has a single one, else its JSON text.

    ``whole`` says that all its numbers are whole numbers of 64 bits.  Other numbers stay text,
    as they can have more digits than a double.
    """
    kinds = kinds - {"null"}
    if kinds == {"boolean"}:
        return json_text.try_cast("boolean")
    if kinds == {"number"}:
        return json_text.try_cast("bigint") if whole else F.when(json_text != "null", json_text)
    if kinds == {"string"}:
        return F.get_json_object(F.concat(F.lit('{"v":'), json_text, F.lit("}")), "$.v")
    return json_text
