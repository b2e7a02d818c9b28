"""Reading JSON objects from text that was made up for the tests."""

from __future__ import annotations

import pytest

from quern.plans.events import type_event_props
from quern.sources.json_text import top_level_fields

VALID = {
    "{}": [], ' { "a" : 1 , "B b":null}\n': [("a", "number", "1"), ("B b", "null", "null")],
    '{"\\u0061":"x","o":{"k":1,"k":2},"l":[1,{}]}': [("a", "string", '"x"'), ("o", "object", '{"k":1,"k":2}'), ("l", "array", "[1,{}]")],
    '{"n":-1.50e400,"t":true}': [("n", "number", "-1.50e400"), ("t", "boolean", "true")],
    '{"n":' + "9" * 9000 + "}": [("n", "number", "9" * 9000)],
}
INVALID = ["", "[]", "1", "{", '{"a":1', '{"a":1,}', '{,}', '{"a":1} x', '{"a":1,"\\u0061":2}', "{'a':1}", '{"a":NaN}', '{"a":-Infinity}',
           '{"a":01}', '{"a":"\n"}', '{"a" 1}', '{"a":1 "b":2}', '{"a":.5}', "﻿{}", '{"a":tru}', '{"a":' + "[" * 200_000]


@pytest.mark.parametrize("text", VALID, ids=range(len(VALID)))
def test_valid(text):
    assert top_level_fields(text) == VALID[text]


@pytest.mark.parametrize("text", INVALID, ids=range(len(INVALID)))
def test_invalid(text):
    assert top_level_fields(text) is None


def test_typed_columns(spark, out_dir):
    rows = [(1, '{"a": 1, "m": 1, "s": "x\\n", "A": true}'), (2, '{"a": 22, "m": "1", "s": null, "d": 0.10}'), (3, "{"), (4, None),
            (4, '{"m": [1], "A": false}')]
    spark.createDataFrame(rows, "event_id long, props string").write.parquet(f"{out_dir}/events.parquet")
    found = type_event_props(spark, out_dir, f"{out_dir}/out")
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("a", "number", 2), ("m", "number", 1), ("m", "string", 1), ("m", "array", 1), ("s", "string", 1), ("s", "null", 1),
        ("A", "boolean", 2), ("d", "number", 1), (None, "invalid", 1)], key=str)
    typed = spark.read.parquet(f"{out_dir}/out/typed").orderBy("event_id").toPandas().astype(object)
    assert list(typed.columns) == ["event_id", "A", "a_1", "d", "m", "s"]
    assert typed["m"].tolist() == ["1", '"1"', "[1]"]
    assert typed["s"].tolist()[0] == "x\n" and typed["d"].tolist()[1] == "0.10"
    assert typed["a_1"].tolist()[:2] == [1, 22] and typed["A"].tolist()[::2] == [True, False]
    assert [tuple(r) for r in spark.read.parquet(f"{out_dir}/out/invalid").collect()] == [(3, "{")]
