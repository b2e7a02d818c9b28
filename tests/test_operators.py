"""Relational, grouping, ordering, series and expression operators on small built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quern.functions.expressions import bands, normalized_key, safe_ratio, seeded_bucket, seeded_uniform
from quern.operators.grouping import (
    group_agg_all, group_agg_spec, group_count, group_min_max, group_size, monthly_stats, yearly_stats,
)
from quern.operators.ordering import head_rows, rank_rows, sort_rows, tail_rows
from quern.operators.relational import (
    absolute_error, apply_function, derive_difference, derive_ratio, get_group, project_predicate,
    rename_columns, select_columns,
)
from quern.operators.series import (
    at_positions, labelled_series, last_value_dictionary, map_values, mapped_by_literal, slice_from_end,
    slice_positions,
)
from quern.sources.csv import read_csv, read_csv_columns, read_csv_keyed


def _firms(spark):
    return spark.createDataFrame(
        [(1, "Energy", "Oil", 10.0, None), (2, " energy", "Gas", 30.0, 5), (3, "Retail", "Food", None, 7),
         (4, "ENERGY ", "Oil", 20.0, 1), (5, None, "Misc", 5.0, 2)],
        "id long, sector string, industry string, revenue double, staff int")


def test_projection_and_predicates(spark):
    df = _firms(spark)
    assert select_columns(df, ["industry", "id"]).columns == ["industry", "id"]
    assert rename_columns(df, {"revenue": "label"}).columns[3] == "label"
    flags = project_predicate(df, ["id"], F.col("revenue") < 15, "small").orderBy("id").collect()
    assert [r.small for r in flags] == [True, False, None, False, True]
    energy = get_group(df, normalized_key("sector"), "energy")
    assert sorted(r.id for r in energy.collect()) == [1, 2, 4]


def test_derived_columns(spark):
    df = spark.createDataFrame([(5.0, 2.0, 0), (1.0, 3.0, 4), (None, 1.0, None)], "h double, l double, v int")
    out = derive_ratio(derive_difference(df, "spread", "h", "l"), "ratio", "h", "v").collect()
    assert [r.spread for r in out] == [3.0, -2.0, None]
    assert [r.ratio for r in out] == [None, 0.25, None]
    assert [r.e for r in df.select(absolute_error("h", "l").alias("e")).collect()] == [3.0, 2.0, None]
    plus = apply_function(df, ["l"], "h", lambda c: c * 10, "x").collect()
    assert [r.x for r in plus] == [50.0, 10.0, None]
    assert [r.r for r in df.select(safe_ratio("h", "v").alias("r")).collect()] == [None, 0.25, None]


def test_bands_keep_missing_null(spark):
    df = spark.createDataFrame([(299.99,), (300.0,), (649.99,), (650.0,), (None,), (float("nan"),)], "c double")
    got = [r.b for r in df.select(bands("c", [300, 650], ["low", "mid", "high"]).alias("b")).collect()]
    assert got == ["low", "mid", "mid", "high", None, None]


def test_group_operators(spark):
    df = _firms(spark).withColumn("key", normalized_key("sector"))
    assert group_count(df, ["key"]).first().n_groups == 3
    sizes = {r.key: r.n for r in group_size(df, ["key"]).collect()}
    assert sizes == {"energy": 3, "retail": 1, None: 1}
    sums = {r.key: (r.sum_revenue, r.sum_staff) for r in group_agg_all(df, ["key"], "sum", ["revenue", "staff"]).collect()}
    assert sums["energy"] == (60.0, 6) and sums["retail"] == (None, 7)
    spec = group_agg_spec(df, ["key"], {"revenue": ["mean", "max"], "staff": "count"}, size_name="size")
    e = {r.key: r for r in spec.collect()}["energy"]
    assert (e.size, e.mean_revenue, e.max_revenue, e.count_staff) == (3, 20.0, 30.0, 2)
    mm = {r.key: r for r in group_min_max(df, ["key"], ["industry", "revenue"]).collect()}
    assert mm["energy"].min_industry == "Gas" and mm["energy"].max_industry == "Oil"


def test_calendar_roll_ups(spark):
    df = spark.createDataFrame([("a", dt.date(2020, 1, 5), 1.0), ("a", dt.date(2021, 1, 9), 3.0),
                                ("a", dt.date(2021, 2, 1), None)], "t string, d date, c double")
    y = {(r.t, r.year): r.mean_c for r in yearly_stats(df, ["t"], "d", {"c": "mean"}).collect()}
    assert y == {("a", 2020): 1.0, ("a", 2021): 3.0}
    m = {r.month: r.mean_c for r in monthly_stats(df, ["t"], "d", {"c": "mean"}).collect()}
    assert m == {1: 2.0, 2: None}


def test_sorts_heads_tails_ranks(spark):
    df = spark.createDataFrame([(i, float((i * 7) % 5) if i != 3 else None) for i in range(8)], "id long, v double")
    ordered = [r.id for r in sort_rows(df, ["v", "id"]).collect()]
    assert ordered[-1] == 3
    assert [r.id for r in head_rows(df, ["v", "id"], 2).collect()] == ordered[:2]
    assert [r.id for r in tail_rows(df, ["v", "id"], 2).collect()] == list(reversed(ordered[-2:]))
    ranks = {r.id: r.rank for r in rank_rows(df, [F.col("v").desc_nulls_last(), F.col("id")]).collect()}
    assert sorted(ranks.values()) == list(range(1, 9)) and ranks[3] == 8


def test_series_positions(spark):
    df = spark.createDataFrame([(i, f"n{i % 3}", float(i)) for i in range(10)], "id long, name string, v double")
    s = labelled_series(df, "name", "v", ["id"])
    assert sorted(r.pos for r in at_positions(s, [0, 4, 99]).collect()) == [0, 4]
    assert sorted(r.pos for r in slice_positions(s, None, 3).collect()) == [0, 1, 2]
    assert sorted(r.pos for r in slice_from_end(s, 3, 1).collect()) == [7, 8]


def test_dictionaries_and_maps(spark):
    movies = spark.createDataFrame([(1, "A"), (2, "B"), (3, "A")], "id long, title string")
    d = {r.title: (r.id, r.n) for r in last_value_dictionary(movies, "title", "id", "id", "n").collect()}
    assert d == {"A": (3, 2), "B": (2, 1)}
    events = spark.createDataFrame([(10, 1), (11, 4)], "e long, id long")
    got = {r.e: r.title for r in map_values(events, "id", movies, "id", "title", "title").collect()}
    assert got == {10: "A", 11: None}
    lit = events.select("e", mapped_by_literal(F.col("id"), {1: "one"}).alias("m")).collect()
    assert {r.e: r.m for r in lit} == {10: "one", 11: None}


def test_seeded_hashes_are_stable(spark):
    df = spark.range(0, 2000)
    a = df.select(seeded_bucket(1, "id").alias("b"), seeded_uniform(1, F.col("id")).alias("u")).collect()
    b = df.repartition(5).select(seeded_bucket(1, "id").alias("b"), seeded_uniform(1, F.col("id")).alias("u")).collect()
    assert sorted(a) == sorted(b)
    assert all(0 <= r.b < 10000 and 0.0 <= r.u < 1.0 for r in a)


def test_csv_readers(spark, tmp_path):
    path = tmp_path / "data"
    # a made-up headered file without extension, with an empty field and a space in a name
    path.write_text("Name,Stock Price,When\nb,1.5,2020-01-02\na,,2020-01-03\nc,3,\n")
    df = read_csv(spark, str(path))
    assert dict(df.dtypes) == {"Name": "string", "Stock Price": "double", "When": "date"}
    assert df.filter(F.col("Stock Price").isNull()).count() == 1
    assert read_csv_columns(spark, str(path), ["Stock Price"]).columns == ["Stock Price"]
    keyed = read_csv_keyed(spark, str(path), "Name", "Stock Price").orderBy("pos").collect()
    assert [(r.pos, r.label) for r in keyed] == [(0, "b"), (1, "a"), (2, "c")]


def test_vector_round_trip(spark):
    from quern.ml.features import as_array, as_vector
    df = spark.createDataFrame([([1.0, 0.0, 2.5],), ([],)], "a array<double>")
    back = df.select(as_array(as_vector("a")).alias("b")).collect()
    assert [list(r.b) for r in back] == [[1.0, 0.0, 2.5], []]


def test_csv_values_with_line_breaks(spark, tmp_path):
    from quern.sources.csv import read_csv

    (tmp_path / "homes.csv").write_text('id,address\n1,"Long Road 5\nOldtown"\n2,\n')  # made up for the test
    rows = read_csv(spark, str(tmp_path / "homes.csv"), multi_line=True).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, "Long Road 5\nOldtown"), (2, None)]
