"""Jobs over a wholesaler's customers and their yearly spend by product group
(table ``wholesale_spend``): segment roll-ups, k-means segments and PCA."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.ml.features import assemble
from quern.ml.models import (
    assign_clusters, centre_rows, centre_table, fit_kmeans, fit_pca, project, signed_components,
)
from quern.session import job_dir
from quern.sources.tables import read_table

SPEND = ["fresh", "milk", "grocery", "frozen", "detergents_paper", "delicassen"]
SEGMENT_FEATURES = ["fresh", "milk", "grocery", "detergents_paper", "delicassen"]


def spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "wholesale_spend")


def channel_region_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer count and mean spend of every product group by channel and region."""
    df = spend(spark, base_dir)
    return df.groupBy("channel", "region").agg(
        F.count(F.lit(1)).alias("n_customers"), *[F.avg(c).alias(f"mean_{c}") for c in SPEND])


CHANNEL_REGION_SPEND_SQL = ("SELECT channel, region, count(*) AS n_customers, "
                            + ", ".join(f"avg({c}) AS mean_{c}" for c in SPEND)
                            + " FROM wholesale_spend GROUP BY channel, region")


def fixed_centre_kmeans_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clustering cost against stand-in centres: the mean spend vector of each channel.

    The centres are one small row per channel, computed by Spark; each
    customer's smallest squared distance is column arithmetic.
    """
    df = spend(spark, base_dir).select("channel", *[F.col(c).cast("double").alias(c) for c in SEGMENT_FEATURES])
    centres_df = df.groupBy("channel").agg(*[F.avg(c).alias(c) for c in SEGMENT_FEATURES]).orderBy("channel")
    # one small row per channel value: the stand-in model
    centres = [[float(r[c]) for c in SEGMENT_FEATURES] for r in centres_df.collect()]
    scored = assign_clusters(df, F.array(*SEGMENT_FEATURES), centres)
    return scored.agg(F.lit(len(centres)).cast("int").alias("n_centres"), F.count(F.lit(1)).alias("n_rows"),
                      F.sum("sq_dist").alias("cost"))


FIXED_CENTRE_KMEANS_COST_SQL = """
WITH c AS (SELECT channel, avg(fresh) AS f, avg(milk) AS m, avg(grocery) AS g,
                  avg(detergents_paper) AS d, avg(delicassen) AS l FROM wholesale_spend GROUP BY channel),
dist AS (SELECT w.customer_id, min((w.fresh - c.f) ^ 2 + (w.milk - c.m) ^ 2 + (w.grocery - c.g) ^ 2
                                   + (w.detergents_paper - c.d) ^ 2 + (w.delicassen - c.l) ^ 2) AS d
         FROM wholesale_spend w, c GROUP BY w.customer_id)
SELECT CAST((SELECT count(*) FROM c) AS INTEGER) AS n_centres, count(*) AS n_rows, sum(d) AS cost FROM dist
"""


def wholesale_segments(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       k: int = 16, seed: int = 1, max_iter: int = 20) -> DataFrame:
    """Cluster customers into ``k`` segments on five unscaled spend columns.

    Writes the centres and the cost (sum of squared distances to the nearest
    centre); each customer's segment is the nearest reported centre.
    """
    root = job_dir(spark, "wholesale_segments", base_dir, out_dir)
    df = spend(spark, base_dir).select("customer_id", *[F.col(c).cast("double").alias(c) for c in SEGMENT_FEATURES])
    data = assemble(df, SEGMENT_FEATURES, "features", handle_invalid="error")
    model = fit_kmeans(data, k=k, seed=seed, max_iter=max_iter)
    centres = centre_rows(model)
    centre_table(spark, centres).write.mode("overwrite").parquet(f"{root}/centres")
    scored = assign_clusters(df, F.array(*SEGMENT_FEATURES), centres)
    scored.agg(F.sum("sq_dist").alias("cost"), F.count(F.lit(1)).alias("n_rows")) \
        .write.mode("overwrite").parquet(f"{root}/cost")
    return scored.select("customer_id", F.col("cluster").cast("int"))


def pca_project(spark: SparkSession, base_dir: str, out_dir: str | None = None, k: int = 3) -> DataFrame:
    """Project the six spend columns (unscaled, uncentred) onto the top ``k`` principal components."""
    root = job_dir(spark, "pca_project", base_dir, out_dir)
    df = spend(spark, base_dir).select("customer_id", *[F.col(c).cast("double").alias(c) for c in SPEND])
    data = assemble(df, SPEND, "features", handle_invalid="error")
    model = fit_pca(data, "features", k)
    comps = signed_components(model)
    spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(model.explainedVariance.toArray())],
                          "component int, variance_share double").write.mode("overwrite") \
        .parquet(f"{root}/explained_variance")
    names = [f"pc{i + 1}" for i in range(k)]
    return df.select("customer_id", *project([F.col(c) for c in SPEND], comps, names))
