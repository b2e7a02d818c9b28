"""Statistics operators against NumPy and pandas on built rows with odd cases."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from quern.operators.stats import (
    approx_distinct, approx_quantiles, describe_table, exact_quantiles, modes, table_profile, value_counts,
)
from quern.functions.expressions import pearson


def _groups(spark):
    rows = [("one", 5.0)]
    rows += [("two", 1.0), ("two", 3.0)]
    rows += [("nan", float("nan")), ("nan", None), ("nan", 2.0)]
    rows += [("many", float(v)) for v in [7, 1, 3, 3, 9, 2, 8, 8, 8, 1, 4]]
    return spark.createDataFrame(rows, "g string, v double")


def test_exact_quantiles_interpolate(spark):
    df = _groups(spark)
    got = {r.g: r for r in exact_quantiles(df, "v", ["g"], [0.25, 0.5, 0.75], ["q1", "q2", "q3"]).collect()}
    data = {"one": [5.0], "two": [1.0, 3.0], "nan": [2.0], "many": [7, 1, 3, 3, 9, 2, 8, 8, 8, 1, 4]}
    for g, vals in data.items():
        for q, name in [(0.25, "q1"), (0.5, "q2"), (0.75, "q3")]:
            assert math.isclose(getattr(got[g], name), float(np.quantile(vals, q)))


def test_modes_keep_ties(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", 3.0), ("b", None)],
                               "g string, v double")
    got = sorted((r.g, r.v, r.n) for r in modes(df, "v", ["g"]).collect())
    assert got == [("a", 1.0, 2), ("a", 2.0, 2)]


def test_value_counts_rank_and_total(spark):
    df = spark.createDataFrame([(float(x),) for x in [3, 1, 1, 2, 2, 2]] + [(None,), (float("nan"),)], "v double")
    got = sorted((r.rank, r.v, r.n) for r in value_counts(df, "v").collect())
    assert got == [(1, 2.0, 3), (2, 1.0, 2), (3, 3.0, 1)]


def test_approx_quantiles_rank_error(spark):
    vals = [float(i) for i in range(1, 2001)]
    df = spark.createDataFrame([("x", v) for v in vals], "g string, v double")
    row = approx_quantiles(df, "v", ["g"], [0.01, 0.5, 0.99], ["a", "b", "c"]).first()
    n = len(vals)
    for p, got in [(0.01, row.a), (0.5, row.b), (0.99, row.c)]:
        rank = vals.index(got) + 1
        assert abs(rank - math.ceil(p * n)) <= 0.01 * n


def test_approx_distinct_exact_when_small(spark):
    rows = [(1, u % 37) for u in range(500)] + [(2, u) for u in range(100)]
    df = spark.createDataFrame(rows, "m int, u long")
    got = {r.m: r.e for r in df.groupBy("m").agg(approx_distinct("u").alias("e")).collect()}
    assert got == {1: 37, 2: 100}


def test_pearson_guards(spark):
    df = spark.createDataFrame([(1.0, 5.0, 1.0), (2.0, 5.0, None), (3.0, 5.0, 2.0)], "a double, b double, c double")
    row = df.agg(pearson("a", "b").alias("const"), pearson("a", "c").alias("pairs")).first()
    assert row.const is None
    assert math.isclose(row.pairs, 1.0)


def test_describe_and_profile(spark):
    df = spark.createDataFrame([("x", 1.0, None), ("y", float("nan"), 3), (None, 3.0, 5)], "t string, d double, i int")
    got = {r.column_name: r for r in describe_table(df).collect()}
    assert got["t"].n_present == 2 and got["t"].min_text == "x" and got["t"].max_text == "y"
    assert got["d"].mean == 2.0 and got["i"].stddev == math.sqrt(2.0)
    prof = {r.column_name: r for r in table_profile(df).collect()}
    assert prof["d"].n_present == 3 and prof["i"].n_present == 2 and prof["i"].data_type == "int"
    assert [prof[c].position for c in ("t", "d", "i")] == [0, 1, 2]


def test_product_groups(spark):
    df = spark.createDataFrame([("a", 2.0), ("a", 1.5), ("b", None)], "g string, v double")
    got = {r.g: r.p for r in df.groupBy("g").agg(F.product("v").alias("p")).collect()}
    assert got["a"] == 3.0 and got["b"] is None


def test_exact_quantiles_hot_group_spread_over_partitions(spark):
    rng = np.random.default_rng(5)
    rows = [("hot" if rng.random() < 0.4 else f"g{rng.integers(0, 20)}", float(rng.normal()))
            for _ in range(4000)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: r for r in exact_quantiles(df, "v", ["g"], [0.25, 0.5, 0.75], ["a", "b", "c"],
                                           ).collect()}
    for g in {g for g, _ in rows}:
        vals = [v for gg, v in rows if gg == g]
        for q, name in [(0.25, "a"), (0.5, "b"), (0.75, "c")]:
            assert math.isclose(getattr(got[g], name), float(np.quantile(vals, q)), abs_tol=1e-12)
