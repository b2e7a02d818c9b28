"""Jobs over vectors that are stored as arrays (table ``embeddings``)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.ml.features import as_array, as_vector
from quern.ml.models import fit_pca, signed_components
from quern.ml.neighbours import search_index, write_index
from quern.session import job_dir
from quern.sources.tables import read_table


def embeddings(spark: SparkSession, base_dir: str) -> tuple[DataFrame, int | None]:
    """Embeddings as doubles, and their common length (None if there are none).

    Embeddings that are missing, empty or hold a missing or infinite value are left out.  Raises
    ValueError if the others differ in length.
    """
    values = F.col("embedding").cast("array<double>")
    rows = read_table(spark, base_dir, "embeddings").select("vec_id", values.alias("embedding")).where(
        (F.size("embedding") > 0) & ~F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))))
    shortest, longest = rows.agg(F.min(F.size("embedding")), F.max(F.size("embedding"))).first()
    if shortest != longest:
        raise ValueError(f"embeddings have between {shortest} and {longest} values")
    return rows, shortest


def embedding_pca(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Embeddings projected, unscaled and uncentred, onto their top ``k`` principal components."""
    rows, length = embeddings(spark, base_dir)
    names = [f"pc{i + 1}" for i in range(k)]
    if length is None:
        return spark.createDataFrame([], ", ".join(["vec_id long", *(f"{name} double" for name in names)]))
    data = rows.select("vec_id", as_vector("embedding").alias("features"))
    model = fit_pca(data, "features", k)
    signs = np.sign((signed_components(model) * model.pc.toArray()).sum(axis=0))
    return model.transform(data).select("vec_id", as_array("_pca").alias("p")).select(
        "vec_id", *[(F.col("p")[i] * float(signs[i])).alias(name) for i, name in enumerate(names)])


def nearest_embeddings(spark: SparkSession, base_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """The ``k`` nearest others of every embedding, through an index that is stored for further searches.

    At least nine in ten neighbours are right; ``quern.ml.neighbours.search_index`` looks up more vectors.
    """
    rows, _ = embeddings(spark, base_dir)
    path = job_dir(spark, "nearest_embeddings", base_dir, out_dir)
    write_index(rows, path, k)
    return search_index(spark, path, rows, k)
