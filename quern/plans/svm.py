"""Jobs over raw labelled sparse-sample lines (table ``svm_lines``).

Lines of two datasets, 'regression' (real labels) and 'binary' (0/1), are
parsed once per job; malformed lines go to a quarantine with a reason.
Models use each dataset's width (its largest index) as the vector length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.ml.features import as_array, split_by_key
from quern.ml.models import (
    assign_clusters, centre_rows, centre_table, coefficient_rows, fit_kmeans, fit_logistic, grid_report,
    training_history, tune_linear,
)
from quern.plans.regression import linear_fit_report
from quern.session import job_dir, spread
from quern.sources.libsvm import sparse_features, parse_svm_text, read_libsvm, with_width, write_libsvm
from quern.sources.tables import read_table

# The tuning grid's regularisation strengths.
SVM_REG_PARAMS = [0.1, 0.01]


def parsed_lines(spark: SparkSession, base_dir: str, dataset: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parsed samples (with each dataset's width) and quarantined lines, of one dataset or all.

    The regular expressions run once: their result is checkpointed, and both
    outputs and the width are read from that checkpoint.
    """
    lines = read_table(spark, base_dir, "svm_lines")
    raw = spread(lines if dataset is None else lines.where(F.col("dataset") == dataset))
    good, bad = parse_svm_text(raw)
    return with_width(good, "dataset"), bad


def parse_svm_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse all lines: quarantine malformed ones, write parsed samples per dataset
    (Parquet and LIBSVM text) and return the parsed rows."""
    root = job_dir(spark, "parse_svm_lines", base_dir, out_dir)
    good, bad = parsed_lines(spark, base_dir)
    bad.select("line_id", "dataset", "line", "reason").write.mode("overwrite").parquet(f"{root}/quarantine")
    out = good.select("line_id", "dataset", "label", F.col("indices").cast("array<int>"),
                      F.col("values").cast("array<double>"), F.col("width").cast("int"))
    out.write.mode("overwrite").partitionBy("dataset").parquet(f"{root}/samples")
    write_libsvm(out, f"{root}/libsvm", partition_by="dataset")
    return spark.read.schema(out.schema).parquet(f"{root}/samples").select(
        "line_id", "dataset", "label", "indices", "values", "width")


def samples(spark: SparkSession, base_dir: str, dataset: str, root: str) -> tuple[DataFrame, int]:
    """Parsed samples of one dataset with feature vectors of its width, stored under ``root``, and the width."""
    rows = sparse_features(parsed_lines(spark, base_dir, dataset)[0], f"{root}/vectors")
    return rows, int(rows.agg(F.coalesce(F.max("width"), F.lit(0))).first()[0])


def svm_linear_fit(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Elastic-net linear model of the parsed regression samples: coefficients, RMSE, R²."""
    root = job_dir(spark, "svm_linear_fit", base_dir, out_dir)
    data, width = samples(spark, base_dir, "regression", root)
    names = [f"x{j}" for j in range(width)]
    return linear_fit_report(spark, data, "line_id", "label", None, root, names, features_col="features")


def svm_logistic_fit(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                     max_iter: int = 10) -> DataFrame:
    """Elastic-net logistic classifier (ten iterations) on the parsed binary samples.

    The samples are written as LIBSVM text and read back with Spark's LIBSVM
    reader; the objective per iteration is written beside the coefficients.
    """
    root = job_dir(spark, "svm_logistic_fit", base_dir, out_dir)
    rows, _ = parsed_lines(spark, base_dir, "binary")
    width = int(rows.agg(F.coalesce(F.max("width"), F.lit(0))).first()[0])
    write_libsvm(rows, f"{root}/libsvm")
    data = read_libsvm(spark, f"{root}/libsvm", width)
    model = fit_logistic(data, max_iter=max_iter)
    training_history(spark, model).write.mode("overwrite").parquet(f"{root}/objective_history")
    names = [f"x{j}" for j in range(width)]
    return spark.createDataFrame(coefficient_rows(model, names), "term string, value double")


def svm_regression_tuning(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          seed: int = 12345, train_share: float = 0.9) -> DataFrame:
    """Tune a linear model on the regression samples over a 12-point grid by lowest
    validation RMSE; refit the best and write test predictions keyed by line_id."""
    root = job_dir(spark, "svm_regression_tuning", base_dir, out_dir)
    data, _ = samples(spark, base_dir, "regression", root)
    data = data.select("line_id", "label", "features")
    train, test = split_by_key(data, "line_id", seed, train_share)
    fitted, grid, est = tune_linear(train, SVM_REG_PARAMS, "rmse", seed=seed)
    fitted.bestModel.transform(test).select("line_id", "label", "prediction") \
        .write.mode("overwrite").parquet(f"{root}/test_predictions")
    return grid_report(spark, grid, est, fitted.validationMetrics, "validation_rmse", larger_is_better=False)


def svm_kmeans(spark: SparkSession, base_dir: str, out_dir: str | None = None, k: int = 2,
               seed: int = 1, max_iter: int = 20) -> DataFrame:
    """Two-group k-means of the binary samples (labels ignored); centres as rows, cost written.

    The cost is recomputed from the reported centres: the sum over samples of
    the squared distance to the nearer centre.
    """
    root = job_dir(spark, "svm_kmeans", base_dir, out_dir)
    data, _ = samples(spark, base_dir, "binary", root)
    model = fit_kmeans(data, k=k, seed=seed, max_iter=max_iter)
    centres = centre_rows(model)
    scored = assign_clusters(data, as_array("features"), centres)
    scored.agg(F.sum("sq_dist").alias("cost"), F.count(F.lit(1)).alias("n_rows")) \
        .write.mode("overwrite").parquet(f"{root}/cost")
    return centre_table(spark, centres)


def scan_libsvm_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the parsed samples as LIBSVM text, a folder for each dataset, and read them back."""
    root = job_dir(spark, "scan_libsvm_files", base_dir, out_dir)
    parse_svm_lines(spark, base_dir, root)
    lines = spark.read.schema("value string, dataset string").text(f"{root}/libsvm")
    good, _ = parse_svm_text(lines, "value")
    return with_width(good, "dataset").select("dataset", "label", "indices", "values", "width")
