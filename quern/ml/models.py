"""Model fitting on ``pyspark.ml`` and reports of fitted models as DataFrames.

Training is Spark's: each optimiser step broadcasts the current weights and
aggregates gradients over all partitions.  What comes back to the driver is
bounded by the model size (coefficients, centres, a components matrix).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, PCA, StringIndexer, VectorAssembler, VectorSlicer
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import TrainValidationSplit
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.ml.evaluation import nearest_centre


# --- linear and logistic regression -------------------------------------------------

def fit_linear(df: DataFrame, features: str = "features", label: str = "label", reg_param: float = 0.3,
               elastic_net_param: float = 0.8, max_iter: int = 100, fit_intercept: bool = True,
               tol: float = 1e-10):
    """Elastic-net linear regression with standardised features (Spark's objective)."""
    est = LinearRegression(featuresCol=features, labelCol=label, regParam=reg_param,
                           elasticNetParam=elastic_net_param, maxIter=max_iter,
                           fitIntercept=fit_intercept, standardization=True, tol=tol)
    return est.fit(df)


def fit_logistic(df: DataFrame, features: str = "features", label: str = "label", reg_param: float = 0.3,
                 elastic_net_param: float = 0.8, max_iter: int = 10, fit_intercept: bool = True):
    """Binary logistic regression; regParam 0 gives the unregularised fit."""
    est = LogisticRegression(featuresCol=features, labelCol=label, regParam=reg_param,
                             elasticNetParam=elastic_net_param, maxIter=max_iter,
                             fitIntercept=fit_intercept, family="binomial")
    return est.fit(df)


def coefficient_rows(model, names: Sequence[str]) -> list[tuple[str, float]]:
    """('intercept', b) then (name, w_j) for each feature of a fitted linear model."""
    coef = model.coefficients.toArray()
    return [("intercept", float(model.intercept))] + [(n, float(w)) for n, w in zip(names, coef)]


def training_history(spark: SparkSession, model) -> DataFrame:
    """Objective per iteration of a linear or logistic fit, beside the number of iterations that it took."""
    total = model.summary.totalIterations
    return spark.createDataFrame([(i, float(v), total) for i, v in enumerate(model.summary.objectiveHistory)],
                                 "iteration int, objective double, total_iterations int")


def fitted_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> tuple[Column, Column]:
    """RMSE and R² of fitted values, as aggregate columns."""
    err = F.col(label) - F.col(prediction)
    rmse = F.sqrt(F.avg(err * err))
    r2 = F.lit(1.0) - F.try_divide(F.sum(err * err), F.var_pop(label) * F.count(label))
    return rmse, r2


# --- classification pipelines -------------------------------------------------------

def classifier_pipeline(numeric: Sequence[str], label: str = "label", reg_param: float = 0.0,
                        max_iter: int = 100) -> Pipeline:
    """Assemble numeric columns into ``features`` and fit a logistic classifier."""
    return Pipeline(stages=[VectorAssembler(inputCols=list(numeric), outputCol="features"),
                            _classifier("features", label, reg_param, max_iter)])


def _classifier(features: str, label: str, reg_param: float, max_iter: int) -> LogisticRegression:
    return LogisticRegression(featuresCol=features, labelCol=label, regParam=reg_param,
                              maxIter=max_iter, fitIntercept=True, threshold=0.5)


def fit_categorical_classifier(train: DataFrame, categorical: Sequence[str], numeric: Sequence[str], label: str = "label",
                               reg_param: float = 0.0, max_iter: int = 100) -> PipelineModel:
    """Logistic classifier on indicators of categories and on numeric columns, all fitted on ``train``.

    Categories are numbered by frequency.  The last known one has no indicator, so that the others
    and the intercept stay independent; a category that ``train`` lacks has its own.
    """
    idx = [f"{c}_idx" for c in categorical]
    vec = [f"{c}_vec" for c in categorical]
    encoding = Pipeline(stages=[
        StringIndexer(inputCols=list(categorical), outputCols=idx, stringOrderType="frequencyDesc", handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=False),
        VectorAssembler(inputCols=[*vec, *numeric], outputCol="encoded")]).fit(train)
    kept, start = [], 0
    for labels in encoding.stages[0].labelsArray:
        known = len(labels)
        kept += [start + i for i in range(known + 1) if i != known - 1]
        start += known + 1
    kept += range(start, start + len(numeric))
    rest = Pipeline(stages=[VectorSlicer(inputCol="encoded", outputCol="features", indices=kept),
                            _classifier("features", label, reg_param, max_iter)])
    return PipelineModel([*encoding.stages, *rest.fit(encoding.transform(train)).stages])


# --- clustering ---------------------------------------------------------------------

def fit_kmeans(df: DataFrame, features: str = "features", k: int = 2, seed: int = 1, max_iter: int = 20):
    """Euclidean k-means (k-means|| initialisation)."""
    return KMeans(featuresCol=features, k=k, seed=seed, maxIter=max_iter,
                  distanceMeasure="euclidean").fit(df)


def centre_rows(model) -> list[list[float]]:
    return [list(map(float, c)) for c in model.clusterCenters()]


def centre_table(spark: SparkSession, centres: list[list[float]]) -> DataFrame:
    """Centres as ``(cluster, feature_index, centre)`` rows."""
    rows = [(i, j, v) for i, c in enumerate(centres) for j, v in enumerate(c)]
    return spark.createDataFrame(rows, "cluster int, feature_index int, centre double")


def assign_clusters(df: DataFrame, features: Column, centres: list[list[float]]) -> DataFrame:
    """Nearest centre (lowest number on ties) and squared distance for every row.

    ``features`` is an ``array<double>`` column expression.
    """
    idx, dist = nearest_centre(features, centres)
    return df.withColumn("cluster", idx).withColumn("sq_dist", dist)


# --- principal components -------------------------------------------------------------

def fit_pca(df: DataFrame, features: str, k: int):
    """Top-k principal components of the sample covariance (n - 1) matrix."""
    return PCA(k=k, inputCol=features, outputCol="_pca").fit(df)


def signed_components(model) -> np.ndarray:
    """Components as columns, each signed so its largest-magnitude entry is positive."""
    pc = model.pc.toArray().copy()
    for j in range(pc.shape[1]):
        i = int(np.argmax(np.abs(pc[:, j])))
        if pc[i, j] < 0:
            pc[:, j] = -pc[:, j]
    return pc


def project(columns: Sequence[Column], components: np.ndarray, names: Sequence[str]) -> list[Column]:
    """Dot products of the raw (uncentred) vector with each component, as column arithmetic."""
    out = []
    for j, name in enumerate(names):
        terms = [c * F.lit(float(components[i, j])) for i, c in enumerate(columns)]
        out.append(sum(terms[1:], terms[0]).alias(name))
    return out


# --- recommendation -----------------------------------------------------------------

def fit_als(df: DataFrame, user: str, item: str, rating: str, rank: int = 10, max_iter: int = 5,
            reg_param: float = 0.01, seed: int = 42):
    """Explicit-feedback ALS; unseen users or items predict NaN."""
    return ALS(userCol=user, itemCol=item, ratingCol=rating, rank=rank, maxIter=max_iter,
               regParam=reg_param, implicitPrefs=False, coldStartStrategy="nan", seed=seed).fit(df)


# --- tuning ---------------------------------------------------------------------------

def linear_grid(est: LinearRegression, reg_params: Sequence[float],
                fit_intercepts: Sequence[bool] = (True, False),
                elastic_net_params: Sequence[float] = (0.0, 0.5, 1.0)) -> list[dict]:
    """Grid points in listed order: reg_param, then fit_intercept, then elastic_net_param."""
    return [{est.regParam: float(r), est.fitIntercept: bool(fi), est.elasticNetParam: float(e)}
            for r in reg_params for fi in fit_intercepts for e in elastic_net_params]


def tune_linear(train: DataFrame, reg_params: Sequence[float], metric: str, seed: int = 12345,
                train_ratio: float = 0.8, max_iter: int = 100, parallelism: int = 4):
    """Fit every grid point on ``train_ratio`` of the training rows and score it on the rest.

    Returns the fitted split (its best model is refitted on all training
    rows) and the grid in listed order.
    """
    est = LinearRegression(featuresCol="features", labelCol="label", maxIter=max_iter)
    grid = linear_grid(est, reg_params)
    evaluator = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName=metric)
    tvs = TrainValidationSplit(estimator=est, estimatorParamMaps=grid, evaluator=evaluator,
                               trainRatio=train_ratio, seed=seed, parallelism=parallelism)
    return tvs.fit(train), grid, est


def grid_report(spark: SparkSession, grid: list[dict], est: LinearRegression, metrics: Sequence[float],
                metric_name: str, larger_is_better: bool) -> DataFrame:
    """One row per grid point with its validation metric and ``is_best`` (first on ties)."""
    vals = [float(m) for m in metrics]
    best = max(vals) if larger_is_better else min(vals)
    best_i = vals.index(best)
    rows = [(float(p[est.regParam]), bool(p[est.fitIntercept]), float(p[est.elasticNetParam]), v, i == best_i)
            for i, (p, v) in enumerate(zip(grid, vals))]
    return spark.createDataFrame(
        rows, f"reg_param double, fit_intercept boolean, elastic_net_param double, {metric_name} double, "
              "is_best boolean")
