"""LIBSVM text parsing against a plain Python parser, and an exact write/read round trip."""

from __future__ import annotations

import math
import re

from pyspark.sql import functions as F

from quern.sources.libsvm import parse_svm_text, read_libsvm, sparse_features, with_width, write_libsvm

NUM = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")

# Made-up sample lines for the test, including malformed ones.
LINES = [
    "1.5 1:0.5 3:-2 10:1e-3",
    "  -2 2:1.0\t4:0  \t",
    "0",
    "",
    "abc 1:2",
    "3 0:1.0",
    "3 2:1.0 2:2.0",
    "3 3:1.0 2:2.0",
    "3 1:x",
    "1:0.5 2:0.25",
    "4 1:1e999",
    "nan 1:1",
    "7 692:2.5",
]


def brute(line):
    text = line.strip(" \t")
    if not text:
        return None
    toks = re.split(r"[ \t]+", text)
    if not NUM.match(toks[0]) or not math.isfinite(float(toks[0])):
        return None
    idx, vals = [], []
    for t in toks[1:]:
        m = re.match(r"^(\d+):(.*)$", t)
        if not m or not NUM.match(m.group(2)):
            return None
        i, v = int(m.group(1)), float(m.group(2))
        if i < 1 or not math.isfinite(v) or (idx and i <= idx[-1]):
            return None
        idx.append(i)
        vals.append(v)
    return float(toks[0]), [i - 1 for i in idx], vals


def _frame(spark):
    return spark.createDataFrame([(i, "d", s) for i, s in enumerate(LINES)], "line_id long, dataset string, line string")


def test_parse_matches_brute_force(spark):
    good, bad = parse_svm_text(_frame(spark))
    got = {r.line_id: (r.label, list(r.indices), list(r.values)) for r in good.collect()}
    expect = {i: brute(s) for i, s in enumerate(LINES) if brute(s) is not None}
    assert got == expect
    bad_ids = {r.line_id for r in bad.collect()}
    assert bad_ids == set(range(len(LINES))) - set(expect)
    assert all(r.reason for r in bad.collect())


def test_width_per_dataset(spark):
    good, _ = parse_svm_text(_frame(spark))
    assert {r.width for r in with_width(good, "dataset").collect()} == {692}


def test_libsvm_round_trip(spark, tmp_path):
    good, _ = parse_svm_text(_frame(spark))
    good = with_width(good, "dataset")
    write_libsvm(good, str(tmp_path / "out"))
    back = read_libsvm(spark, str(tmp_path / "out"), 692).collect()
    vectors = sparse_features(good, str(tmp_path / "vectors")).select("label", "features")
    assert "Python" not in vectors._jdf.queryExecution().toString()
    mine = vectors.collect()
    key = lambda r: (r.label, tuple(r.features.toArray().tolist()))
    assert sorted(map(key, back)) == sorted(map(key, mine))


def test_rows_of_one_dataset_stay_in_several_tasks(spark):
    rows = spark.range(400, numPartitions=8).selectExpr("'d' as dataset", "array(int(id)) as indices")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables whose size is not known to be small
    try:
        found = with_width(rows, "dataset").groupBy(F.spark_partition_id(), "width").count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(found) == 8 and {r.width for r in found} == {400}
