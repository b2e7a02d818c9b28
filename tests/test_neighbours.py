"""Neighbour search against the distances of all vectors from all others."""

from __future__ import annotations

import numpy as np

from quern.ml import neighbours
from quern.ml.neighbours import search_index, write_index


def test_recall_and_copies(spark, out_dir):
    rng = np.random.default_rng(5)
    points = np.concatenate([rng.normal(size=(900, 12)), np.repeat(rng.normal(size=(1, 12)), 300, axis=0)])
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    write_index(vectors, out_dir, k=5)
    found = search_index(spark, out_dir, vectors, k=5).toPandas()
    apart = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    np.testing.assert_allclose(found["distance"], apart[found["vec_id"], found["neighbour_id"]], rtol=1e-6, atol=1e-12)
    np.fill_diagonal(apart, np.inf)
    assert (found["vec_id"] != found["neighbour_id"]).all() and not found.duplicated(["vec_id", "neighbour_id"]).any()
    assert set(found.groupby("vec_id")["rank"].apply(lambda r: tuple(sorted(r)))) == {(1, 2, 3, 4, 5)} and found["vec_id"].nunique() == 1200
    assert (np.diff(found.sort_values(["vec_id", "rank"])["distance"].to_numpy().reshape(-1, 5)) >= 0).all()
    worst = np.sort(apart, axis=1)[:, 4]
    assert (found["distance"] <= worst[found["vec_id"]] * (1 + 1e-9)).mean() >= 0.9


def test_few_vectors_and_new_queries(spark, out_dir):
    kind = "vec_id long, embedding array<double>"
    write_index(spark.createDataFrame([(1, [0.0]), (2, [1.0]), (3, [5.0])], kind), f"{out_dir}/few")
    found = search_index(spark, f"{out_dir}/few", spark.createDataFrame([(9, [4.0]), (1, [0.0])], kind)).collect()
    assert sorted((r.vec_id, r.rank, r.neighbour_id) for r in found) == [(1, 1, 2), (1, 2, 3), (9, 1, 3), (9, 2, 2), (9, 3, 1)]
    write_index(spark.createDataFrame([], kind), f"{out_dir}/none")
    assert search_index(spark, f"{out_dir}/none", spark.createDataFrame([], kind)).count() == 0


def test_search_in_parts_of_bounded_size(spark, out_dir, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_ROWS", 60)
    dealt, search = spark.sparkContext.accumulator(0), neighbours._search_cells

    def counted(stored, asking, *rest):
        assert max(len(stored), len(asking)) < 120
        dealt.add(len(asking))
        return search(stored, asking, *rest)

    monkeypatch.setattr(neighbours, "_search_cells", counted)
    points = np.random.default_rng(6).normal(size=(600, 24))
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    write_index(vectors, out_dir, k=3)
    found = search_index(spark, out_dir, vectors, k=3).toPandas()
    assert dealt.value == 600 * 10  # once for each part, however many cells are searched
    apart = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    np.fill_diagonal(apart, np.inf)
    assert len(found) == 1800
    assert (found["distance"] <= np.sort(apart, axis=1)[found["vec_id"], 2] * (1 + 1e-9)).mean() >= 0.9
