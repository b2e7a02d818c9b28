"""Dense positions, per-group heads and tails, and file order against pandas on built rows."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from quern.operators.ordering import (
    dense_positions, file_order_positions, positions_per_group, tail_per_group, top_n_per_group,
)


def _rows(n=700, seed=3):
    rnd = random.Random(seed)
    # one hot group holding about a third of the rows, some NULL groups and values
    out = []
    for i in range(n):
        g = "hot" if rnd.random() < 0.35 else rnd.choice(["a", "b", "c", None])
        v = None if rnd.random() < 0.05 else rnd.randint(0, 40)
        out.append((i, g, v))
    return out


def _df(spark, rows, parts):
    return spark.createDataFrame(rows, "id long, g string, v int").repartition(parts)


def test_global_positions_match_sort_and_ignore_partitioning(spark):
    rows = _rows()
    expect = sorted(rows, key=lambda r: (r[2] is None, r[2] if r[2] is not None else 0, r[0]))
    for parts in (1, 7):
        got = dense_positions(_df(spark, rows, parts), ["v", "id"]).select("pos", "id").toPandas()
        got = got.sort_values("pos")
        assert list(got["pos"]) == list(range(len(rows)))
        assert list(got["id"]) == [r[0] for r in expect]


def test_positions_within_groups(spark):
    rows = _rows()
    got = dense_positions(_df(spark, rows, 5), ["v", "id"], within=["g"], size_col="n").toPandas()
    pdf = pd.DataFrame(rows, columns=["id", "g", "v"])
    pdf["g"] = pdf["g"].fillna("<null>")
    pdf = pdf.sort_values(["v", "id"], na_position="last")
    pdf["pos"] = pdf.groupby("g").cumcount()
    pdf["n"] = pdf.groupby("g")["id"].transform("size")
    got["g"] = got["g"].fillna("<null>")
    merged = got.merge(pdf, on="id", suffixes=("", "_e"))
    assert len(merged) == len(rows)
    assert (merged["pos"] == merged["pos_e"]).all() and (merged["n"] == merged["n_e"]).all()


def test_top_n_and_tail_per_group(spark):
    rows = _rows()
    df = _df(spark, rows, 4).filter(F.col("g").isNotNull())
    head = top_n_per_group(df, ["g"], ["id"], 3, rank_col="rank").toPandas()
    tail = tail_per_group(df, ["g"], ["id"], 2).toPandas()
    pdf = pd.DataFrame([r for r in rows if r[1] is not None], columns=["id", "g", "v"]).sort_values("id")
    for g, grp in pdf.groupby("g"):
        assert sorted(head[head.g == g]["id"]) == list(grp["id"][:3])
        t = tail[tail.g == g].sort_values("pos")
        assert list(t["id"]) == list(grp["id"][-2:])
        assert list(t["pos"]) == [len(grp) - 2, len(grp) - 1]


def test_positions_per_group_short_series(spark):
    rows = [(i, "s", i) for i in range(4)] + [(100 + i, "l", i) for i in range(30)]
    df = spark.createDataFrame(rows, "id long, g string, v int")
    got = positions_per_group(df, ["g"], ["v"], positions=[0, 5], slices=[(10, 12)], last=3).toPandas()
    short = sorted(got[got.g == "s"]["pos"])
    long_ = sorted(got[got.g == "l"]["pos"])
    assert short == [0, 1, 2, 3]
    assert long_ == [0, 5, 10, 11, 27, 28, 29]


def test_file_order_positions_follow_file_rows(spark, tmp_path):
    pdf = pd.DataFrame({"k": np.arange(5000)[::-1], "x": np.arange(5000) % 7})
    path = str(tmp_path / "t.parquet")
    pdf.to_parquet(path, row_group_size=500)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = file_order_positions(spark.read.parquet(path)).toPandas().sort_values("pos")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert list(got["pos"]) == list(range(5000))
    assert list(got["k"]) == list(pdf["k"])


def test_file_order_positions_across_files(spark, tmp_path):
    folder = tmp_path / "feed"
    folder.mkdir()
    parts = [pd.DataFrame({"k": np.arange(i * 1000, (i + 1) * 1000)[::-1]}) for i in range(3)]
    for i, part in enumerate(parts):
        part.to_parquet(str(folder / f"part-{i}.parquet"), row_group_size=300)
    got = file_order_positions(spark.read.parquet(str(folder))).toPandas().sort_values("pos")
    assert list(got["pos"]) == list(range(3000))
    assert list(got["k"]) == [k for part in parts for k in part["k"]]
