"""Nearest neighbours of vectors through a stored index of cells.

k-means centres cut the space into cells, about as many as the root of the number of vectors.
A vector is compared with those in the cells whose centres lie nearest to it.  How many cells
that takes is measured: some vectors are compared with all others, and enough cells are
searched to find the given share of their neighbours.

Equal vectors are stored once, with the first of their ids, so very many copies of a vector
do not fill a cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quern.ml.features import as_vector
from quern.ml.models import fit_kmeans

# Vectors that centres are fitted on, and vectors that the number of cells to search is measured on.
FITTED_ROWS, MEASURED_ROWS = 50_000, 200
COMPARED_AT_ONCE = 1 << 22
# Vectors of one part in a search, and parts at least, which keep all cores busy.
PART_ROWS, LEAST_PARTS = 100_000, 8
STRIPS = 32


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` from all rows of ``b``, up to rounding."""
    return (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1)[None] - 2 * a @ b.T


def _sampled(rows: DataFrame, total: int, size: int) -> DataFrame:
    """About ``size`` of ``total`` rows, chosen by a hash of the vector."""
    return rows.where(F.pmod(F.xxhash64("embedding"), F.lit(1 << 30)) < int(min(1.0, size / max(total, 1)) * (1 << 30)))


def _nearest(rows: pd.DataFrame, asked: np.ndarray, names: np.ndarray, count: int) -> pd.DataFrame:
    """The ``count`` nearest of ``rows`` for each of ``asked``, with exact distances."""
    points, found = np.stack(rows["embedding"]), []
    step = max(1, COMPARED_AT_ONCE // len(points))
    for start in range(0, len(asked), step):
        part = asked[start:start + step]
        apart = _distances(part, points)
        best = np.argpartition(apart, min(count, len(points)) - 1, axis=1)[:, :count]
        exact = np.sqrt(((part[:, None] - points[best]) ** 2).sum(axis=2))
        found.append(pd.DataFrame({"asked": np.repeat(names[start:start + step], best.shape[1]), "distance": exact.ravel(),
                                   "ids": rows["ids"].to_numpy()[best.ravel()], "cell": rows["cell"].to_numpy()[best.ravel()]}))
    return pd.concat(found) if found else pd.DataFrame({"asked": [], "distance": [], "ids": [], "cell": []})


def _keep_nearest(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("asked").orderBy("distance", F.col("ids")[0])
    return found.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= count).drop("_place")


def write_index(vectors: DataFrame, path: str, k: int = 10, recall: float = 0.97, seed: int = 1) -> None:
    """Store an index of ``vectors`` (``vec_id``, ``embedding``: arrays of one length) for searches of ``k`` neighbours.

    ``<path>/vectors`` holds each different vector with its first ids and its cell, ``<path>/centres``
    the cells, and ``<path>/searched`` the number of cells to search for a ``recall`` of that share.
    """
    spark = vectors.sparkSession
    same = Window.partitionBy("embedding").orderBy("vec_id")
    (vectors.withColumn("_place", F.row_number().over(same)).where(F.col("_place") <= k + 1)
     .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).write.mode("overwrite").parquet(f"{path}/distinct"))
    rows = spark.read.parquet(f"{path}/distinct")
    total = rows.count()
    features = rows.withColumn("features", as_vector("embedding"))
    if total == 0:
        rows.withColumn("cell", F.lit(0)).write.mode("overwrite").parquet(f"{path}/vectors")
        return
    model = fit_kmeans(_sampled(features, total, FITTED_ROWS), k=max(1, round(total ** 0.5)), seed=seed, max_iter=10)
    centres = np.array(model.clusterCenters())
    model.transform(features).select("embedding", "ids", F.col("prediction").alias("cell")).write.mode("overwrite").parquet(f"{path}/vectors")
    spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centres)], "cell int, centre array<double>").write.mode(
        "overwrite").parquet(f"{path}/centres")

    stored = spark.read.parquet(f"{path}/vectors")
    asked = np.array([r.embedding for r in _sampled(stored, total, MEASURED_ROWS).select("embedding").collect()]).reshape(-1, centres.shape[1])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield _nearest(batch, asked, np.arange(len(asked)), k + 1)

    found = _keep_nearest(stored.mapInPandas(compare, "asked long, distance double, ids array<long>, cell int"), k + 1).select("asked", "cell").toPandas()
    ranks = np.argsort(np.argsort(_distances(asked, centres), axis=1), axis=1)
    needed = ranks[found["asked"].to_numpy(np.int64), found["cell"].to_numpy(np.int64)]
    searched = int(np.quantile(needed, recall, method="higher")) + 1 if len(needed) else len(centres)
    spark.createDataFrame([(searched,)], "cells int").write.mode("overwrite").parquet(f"{path}/searched")


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _lowest(values: np.ndarray, count: int) -> np.ndarray:
    """Columns of the ``count`` lowest values of each row, in any order."""
    width = values.shape[1] // STRIPS
    if width <= 2 * count:
        return np.argpartition(values, min(count, values.shape[1]) - 1, axis=1)[:, :count]
    # Columns that are ``width`` apart form a set.  The lowest values lie in the sets with the lowest minima.
    minima = values[:, :STRIPS * width].reshape(len(values), STRIPS, width).min(axis=1)
    sets = np.argpartition(minima, count - 1, axis=1)[:, :count]
    rest = np.arange(STRIPS * width, values.shape[1])
    columns = np.hstack([*(sets + i * width for i in range(STRIPS)), np.broadcast_to(rest, (len(values), len(rest)))])
    best = np.argpartition(np.take_along_axis(values, columns, axis=1), count - 1, axis=1)[:, :count]
    return np.take_along_axis(columns, best, axis=1)


def _search_cells(stored: pa.Table, asking: pa.Table, centres: np.ndarray, searched: int, count: int) -> pa.Table:
    """The ``count`` nearest of ``stored`` for each of ``asking``, one row for each, with exact distances.

    Vectors with the same nearest centre are looked up together, in all cells that any of them needs.
    """
    names, near, sizes, distances, places = asking["asked"].to_numpy(), [], [], [], []
    if len(stored) and len(asking):
        asked, order = _matrix(asking["embedding"]), np.argsort(stored["cell"].to_numpy(), kind="stable")
        points = _matrix(stored["embedding"])[order]
        lengths, cells = (points ** 2).sum(axis=1), stored["cell"].to_numpy()[order]
        step = max(1, COMPARED_AT_ONCE // max(len(centres), len(points)))
        home = np.concatenate([_distances(asked[i:i + step], centres).argmin(axis=1) for i in range(0, len(asked), step)])
        alike = np.argsort(home, kind="stable")
        for group in np.split(alike, np.flatnonzero(np.diff(home[alike])) + 1):
            for start in range(0, len(group), step):
                rows = group[start:start + step]
                part, wanted = asked[rows], np.zeros(len(centres), bool)
                wanted[np.argpartition(_distances(part, centres), searched - 1, axis=1)[:, :searched]] = True
                own = slice(None) if wanted.all() else np.flatnonzero(wanted[cells])
                compared = points[own]
                if not len(compared):
                    continue
                # The length of the asked vector is the same for all, so it does not change the order.
                apart = (-2 * part) @ compared.T
                apart += lengths[own]
                best = _lowest(apart, count)
                distances.append(np.sqrt(((part[:, None] - compared[best]) ** 2).sum(axis=2)).ravel())
                places.append(order[own][best].ravel())
                near.append(names[rows])
                sizes.append(np.full(len(rows), best.shape[1]))
    ends = np.cumsum(np.concatenate([[0], *sizes]), dtype=np.int32)
    ids = stored["ids"].combine_chunks().take(pa.array(np.concatenate([np.empty(0, np.int64), *places])))
    found = pa.StructArray.from_arrays([pa.array(np.concatenate([np.empty(0), *distances])), ids], ["distance", "ids"])
    return pa.table({"asked": np.concatenate([np.empty(0, np.int64), *near]), "near": pa.ListArray.from_arrays(pa.array(ends), found)})


def search_index(spark: SparkSession, path: str, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest stored vectors of each row of ``queries`` (``vec_id``, ``embedding``).

    Returns ``vec_id``, ``rank``, ``neighbour_id`` and ``distance``.  A stored vector with the query's own
    vec_id is no neighbour.  ``k`` is at most that of the index.

    Stored and asked vectors are dealt into parts of bounded size, and each task searches one part for
    another.  So a vector is copied once for each part, not for each of the cells to search.
    """
    stored = spark.read.parquet(f"{path}/vectors")
    total = stored.count()
    if total == 0:
        return spark.createDataFrame([], "vec_id long, rank int, neighbour_id long, distance double")
    # The centres are about as many as the root of the number of vectors.
    centres = np.array([r.centre for r in spark.read.parquet(f"{path}/centres").orderBy("cell").collect()])
    searched = spark.read.parquet(f"{path}/searched").first().cells

    def search(vectors: pa.Table, asking: pa.Table) -> pa.Table:
        return _search_cells(vectors, asking, centres, searched, k + 1)

    def parts(rows: int) -> int:
        return max(LEAST_PARTS, -(-rows // PART_ROWS))

    stored_parts, asking_parts = parts(total), parts(queries.count())
    vectors = stored.select("*", F.pmod(F.xxhash64("embedding"), F.lit(stored_parts)).cast("int").alias("part"),
                            F.explode(F.sequence(F.lit(0), F.lit(asking_parts - 1))).alias("asking_part"))
    # Equal queries are searched once.
    asking = queries.select("embedding").distinct().withColumn("asked", F.xxhash64("embedding")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(stored_parts - 1))).alias("part"),
        F.pmod("asked", F.lit(asking_parts)).cast("int").alias("asking_part"))
    found = vectors.groupBy("part", "asking_part").cogroup(asking.groupBy("part", "asking_part")).applyInArrow(
        search, "asked long, near array<struct<distance: double, ids: array<long>>>")
    nearest = F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, k + 1)
    lists = found.groupBy("asked").agg(nearest.alias("near")).select("asked", F.slice(F.sort_array(F.flatten(F.transform(
        "near", lambda n: F.transform(n["ids"], lambda i: F.struct(n["distance"].alias("distance"), i.alias("neighbour_id")))))),
        1, k + 1).alias("near"))
    return (queries.withColumn("asked", F.xxhash64("embedding")).join(lists, "asked")
            .select("vec_id", F.posexplode(F.slice(F.filter("near", lambda n: n["neighbour_id"] != F.col("vec_id")), 1, k)).alias("pos", "of"))
            .select("vec_id", (F.col("pos") + 1).alias("rank"), "of.neighbour_id", "of.distance"))
