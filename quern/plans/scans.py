"""Jobs over cell-nucleus scan measurements (table ``tumor_scans``): scaling and PCA."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.ml.features import as_array, standard_scale
from quern.ml.models import fit_pca, project, signed_components
from quern.session import job_dir
from quern.sources.tables import read_table

# The ten measured properties; each appears as mean_X, se_X and worst_X.
PROPERTIES = ["radius", "texture", "perimeter", "area", "smoothness", "compactness", "concavity",
              "concave_points", "symmetry", "fractal_dimension"]


def measurement_columns(df: DataFrame) -> list[str]:
    """The 30 measurement columns in schema order."""
    prefixes = ("mean_", "se_", "worst_")
    return [c for c in df.columns if c.startswith(prefixes)]


def scans(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tumor_scans")


def standard_scale_scans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each measurement divided by its sample standard deviation (0.0 where that is 0), not centred."""
    df = scans(spark, base_dir)
    cols = measurement_columns(df)
    scaled, _ = standard_scale(df.select("scan_id", *cols), cols, "scaled")
    return scaled.select("scan_id", as_array("scaled").alias("scaled"))


def _scaled_sql(columns: list[str]) -> str:
    parts = ", ".join(f"CASE WHEN stddev_samp({c}) OVER () > 0 THEN {c} / stddev_samp({c}) OVER () ELSE 0.0 END"
                      for c in columns)
    return f"SELECT scan_id, [{parts}] AS scaled FROM tumor_scans"


STANDARD_SCALE_SCANS_SQL = _scaled_sql([f"{p}_{x}" for p in ("mean", "se", "worst") for x in PROPERTIES])


def tumor_pca(spark: SparkSession, base_dir: str, out_dir: str | None = None, k: int = 4) -> DataFrame:
    """Scale the 30 measurements and project each scan onto the top ``k`` principal components.

    Writes the explained variance share of each component.
    """
    root = job_dir(spark, "tumor_pca", base_dir, out_dir)
    df = scans(spark, base_dir)
    cols = measurement_columns(df)
    scaled, scaler = standard_scale(df.select("scan_id", *cols), cols, "scaled")
    model = fit_pca(scaled, "scaled", k)
    comps = signed_components(model)
    spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(model.explainedVariance.toArray())],
                          "component int, variance_share double").write.mode("overwrite") \
        .parquet(f"{root}/explained_variance")
    std = scaler.std.toArray()
    scaled_cols = [(F.col(c) / F.lit(float(s))) if s > 0 else F.lit(0.0) for c, s in zip(cols, std)]
    names = [f"pc{i + 1}" for i in range(k)]
    return df.select("scan_id", *project(scaled_cols, comps, names))
