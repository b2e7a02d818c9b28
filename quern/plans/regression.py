"""Elastic-net linear models of a label on named numeric columns.

Shared by the shop-spend, home-price and sparse-sample jobs: fit Spark's
elastic-net linear regression (features standardised inside the solver),
report the intercept, one coefficient per feature, then RMSE and R² of the
fitted values; write per-row residuals keyed by the row id and the
objective per iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.ml.features import assemble
from quern.ml.models import coefficient_rows, fit_linear, fitted_metrics, training_history


def linear_fit_report(spark: SparkSession, df: DataFrame, id_col: str, label: str,
                      feature_cols: Sequence[str] | None, root: str, term_names: Sequence[str],
                      features_col: str | None = None, reg_param: float = 0.3,
                      elastic_net_param: float = 0.8, max_iter: int = 100) -> DataFrame:
    """Fit, write residuals and history under ``root``, and return ``(term, value)`` rows."""
    data = df.select(id_col, F.col(label).cast("double").alias("label"),
                     *(feature_cols or []), *([features_col] if features_col else []))
    if feature_cols:
        data = assemble(data, feature_cols, "features", handle_invalid="skip")
    elif features_col != "features":
        data = data.withColumnRenamed(features_col, "features")
    model = fit_linear(data, reg_param=reg_param, elastic_net_param=elastic_net_param, max_iter=max_iter)
    fitted = model.transform(data).select(id_col, "label", "prediction")
    fitted.select(id_col, (F.col("label") - F.col("prediction")).alias("residual")) \
        .write.mode("overwrite").parquet(f"{root}/residuals")
    history = training_history(spark, model)
    history.write.mode("overwrite").parquet(f"{root}/objective_history")
    rmse, r2 = fitted_metrics(fitted)
    metrics = fitted.agg(rmse.alias("rmse"), r2.alias("r2"))
    coefs = spark.createDataFrame(coefficient_rows(model, term_names), "term string, value double")
    tail = metrics.selectExpr("stack(2, 'rmse', rmse, 'r2', r2) as (term, value)")
    return coefs.unionByName(tail)
