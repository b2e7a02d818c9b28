"""Missing-data, lookup and membership operators on built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quern.operators.joins import join_lookup
from quern.operators.missing import fill_by_type, fill_missing, fill_with_mean, keep_min_present, present_counts
from quern.operators.relational import append_rows, filter_all, filter_compare, filter_sql
from quern.operators.series import contains, labelled_series, lookup_labels, requests_frame, slice_labels


def _sales(spark):
    return spark.createDataFrame(
        [(1, "A", None, 10.0), (2, None, "p", float("nan")), (3, "B", "q", None), (4, None, None, None)],
        "id long, company string, person string, amount double")


def test_fill_missing_keeps_types_apart(spark):
    got = fill_missing(_sales(spark), {"amount": 0.0, "person": "unknown"}).orderBy("id").collect()
    assert [r.amount for r in got] == [10.0, 0.0, 0.0, 0.0]
    assert [r.person for r in got] == ["unknown", "p", "q", "unknown"]
    assert [r.company for r in got] == ["A", None, "B", None]
    by_type = fill_by_type(_sales(spark), "z").orderBy("id").collect()
    assert [r.amount for r in by_type][0] == 10.0 and by_type[1].company == "z"


def test_keep_min_present_counts_nan_as_missing(spark):
    got = sorted(r.id for r in keep_min_present(_sales(spark), 3).collect())
    assert got == [1, 3]


def test_present_counts(spark):
    got = {r.column_name: (r.n_rows, r.n_present) for r in present_counts(_sales(spark)).collect()}
    assert got == {"id": (4, 4), "company": (4, 2), "person": (4, 2), "amount": (4, 1)}


def test_fill_with_mean_all_missing_stays_null(spark):
    df = spark.createDataFrame([(1, None), (2, float("nan"))], "id long, age double")
    got = fill_with_mean(df, "age", flag="filled").collect()
    assert all(r.age is None and r.filled for r in got)
    df2 = spark.createDataFrame([(1, None), (2, 4.0), (3, 6.0)], "id long, age double")
    got2 = {r.id: (r.age, r.filled) for r in fill_with_mean(df2, "age", flag="filled").collect()}
    assert got2 == {1: (5.0, True), 2: (4.0, False), 3: (6.0, False)}


def test_filters_agree_across_notations(spark):
    df = spark.createDataFrame([(float(c), float(h)) for c in range(470, 490, 3) for h in (470.0, 485.0)] + [(None, 1.0)],
                               "close double, high double")
    a = filter_sql(df, "close < 480 AND high < 480").collect()
    b = filter_all(df, [F.col("close") < 480, F.col("high") < 480]).collect()
    assert sorted(a) == sorted(b)
    assert filter_compare(df, "close", ">", 480).count() == df.filter("close > 480").count()


def test_append_rows_by_name(spark):
    a = spark.createDataFrame([(1, "x", 2.0)], "id long, s string, v double")
    b = spark.createDataFrame([(2.5, 2)], "v double, id long")
    got = append_rows(a.limit(0), a, b).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(1, "x", 2.0), (2, None, 2.5)]


def test_lookup_labels_repeats_misses_and_stored_nulls(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (2, "b", None), (3, "a", 3.0)], "id long, name string, rev double")
    series = labelled_series(df, "name", "rev", ["id"], keep=["id"])
    req = requests_frame(spark, ["a", "zz", "b"], series.schema["label"].dataType)
    got = sorted((r.request_no, r.found, r.pos, r.value) for r in lookup_labels(series, req, default=-1.0).collect())
    assert got == [(1, True, 0, 1.0), (1, True, 2, 3.0), (2, False, None, -1.0), (3, True, 1, None)]


def test_slice_labels_is_a_range_of_positions(spark):
    df = spark.createDataFrame([(i, n, float(i)) for i, n in enumerate("cabxab")], "id long, name string, rev double")
    series = labelled_series(df, "name", "rev", ["id"])
    assert sorted(r.pos for r in slice_labels(series, "a", "b").collect()) == [1, 2, 3, 4, 5]
    assert slice_labels(series, "x", "c").count() == 0
    assert slice_labels(series, "nope", "b").count() == 0


def test_contains_exact_match(spark):
    df = spark.createDataFrame([("Acme",), ("Ácme",)], "name string")
    probes = requests_frame(spark, ["Acme", "acme", "Ácme"], df.schema["name"].dataType, "probe")
    got = sorted((r.probe_no, r.present) for r in contains(df, "name", probes, "label").collect())
    assert got == [(1, True), (2, False), (3, True)]


def test_join_lookup_fails_on_repeated_key(spark):
    left = spark.createDataFrame([(1, 10), (2, 20)], "id long, k long")
    good = spark.createDataFrame([(10, "t")], "k long, title string")
    assert sorted(tuple(r) for r in join_lookup(left, good, "k").select("id", "title").collect()) == \
        [(1, "t"), (2, None)]
    bad = spark.createDataFrame([(10, "t"), (10, "u")], "k long, title string")
    with pytest.raises(Exception):
        join_lookup(left, bad, "k").collect()


def test_join_lookup_shuffle_path_with_a_hot_key(spark):
    # one key holds about a third of the left rows
    left = spark.range(0, 3000).select(F.col("id"), F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 50)
                                       .cast("long").alias("k"))
    lookup = spark.range(0, 40).select(F.col("id").alias("k"), F.concat(F.lit("t"), F.col("id")).alias("title"))
    got = join_lookup(left, lookup, "k")
    rows = {r.id: r.title for r in got.collect()}
    assert len(rows) == 3000
    assert all(rows[i] == (f"t{7 if i % 3 == 0 else i % 50}" if (7 if i % 3 == 0 else i % 50) < 40 else None)
               for i in range(3000))
