"""Model jobs checked by properties: exact minimiser, monotone objective, nearest centres,
eigenvectors, held-out accuracy and planted signal."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quern.ml.evaluation import confusion_matrix, regression_metrics
from quern.ml.features import as_array, assemble, split_by_key
from quern.ml.models import fit_categorical_classifier, fit_logistic, fit_linear
from quern.plans import listings, passengers, ratings, scans, svm, visits, wholesale
from tests.exact_solvers import elastic_net


def test_linear_fit_is_the_exact_minimiser(spark, medium, out_dir):
    got = {r.term: r.value for r in listings.housing_price_regression(spark, medium, out_dir).collect()}
    t = pq.read_table(f"{medium}/home_listings.parquet").to_pandas()
    b, w = elastic_net(t[listings.HOME_FEATURES].values, t["price"].values, 0.3, 0.8)
    assert math.isclose(got["intercept"], b, rel_tol=1e-5)
    for name, wj in zip(listings.HOME_FEATURES, w):
        assert math.isclose(got[name], wj, rel_tol=1e-5, abs_tol=1e-9)
    resid = spark.read.parquet(f"{out_dir}/residuals")
    assert resid.count() == len(t)
    fitted_sse = resid.agg(F.sum(F.col("residual") ** 2)).first()[0]
    assert math.isclose(math.sqrt(fitted_sse / len(t)), got["rmse"], rel_tol=1e-9)
    hist = [r.objective for r in spark.read.parquet(f"{out_dir}/objective_history").orderBy("iteration").collect()]
    assert all(b <= a + 1e-12 for a, b in zip(hist, hist[1:]))


def test_logistic_objective_never_rises(spark, medium, out_dir):
    coef = svm.svm_logistic_fit(spark, medium, out_dir)
    assert coef.first().term == "intercept"
    history = spark.read.parquet(f"{out_dir}/objective_history").orderBy("iteration").collect()
    hist = [r.objective for r in history]
    assert 1 <= len(hist) <= 11 and {r.total_iterations for r in history} <= {len(hist) - 1, len(hist)}
    assert all(b <= a + 1e-12 for a, b in zip(hist, hist[1:]))


def test_classifiers_beat_majority(spark, medium, out_dir):
    for job in (visits.ad_click_classifier, passengers.survival_classifier):
        cm = job(spark, medium, out_dir).collect()
        total = sum(r.n for r in cm)
        assert len(cm) == 4 and total > 0
        majority = max(sum(r.n for r in cm if r.actual == a) for a in (0, 1)) / total
        assert cm[0].accuracy > majority


def test_confusion_matrix_zero_cells(spark):
    pred = spark.createDataFrame([(1, 1), (1, 1), (0, 1)], "actual int, predicted int")
    got = {(r.actual, r.predicted): r.n for r in confusion_matrix(pred).collect()}
    assert got == {(0, 0): 0, (0, 1): 1, (1, 0): 0, (1, 1): 2}


def test_segments_are_nearest_centres(spark, small, out_dir):
    seg = wholesale.wholesale_segments(spark, small, out_dir).toPandas()
    centres = spark.read.parquet(f"{out_dir}/centres").toPandas()
    c = centres.pivot(index="cluster", columns="feature_index", values="centre").sort_index().values
    x = pq.read_table(f"{small}/wholesale_spend.parquet").to_pandas().set_index("customer_id")
    x = x.loc[seg["customer_id"], wholesale.SEGMENT_FEATURES].values.astype(float)
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
    assert (d.argmin(1) == seg["cluster"].values).all()
    cost = spark.read.parquet(f"{out_dir}/cost").first().cost
    assert math.isclose(cost, d.min(1).sum(), rel_tol=1e-9)


def test_pca_matches_numpy(spark, small, out_dir):
    got = scans.tumor_pca(spark, small, out_dir).orderBy("scan_id").toPandas()
    t = pq.read_table(f"{small}/tumor_scans.parquet").to_pandas().sort_values("scan_id")
    cols = [c for c in t.columns if c.startswith(("mean_", "se_", "worst_"))]
    x = t[cols].values / t[cols].values.std(0, ddof=1)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    vecs = vecs[:, ::-1][:, :4]
    for j in range(4):
        i = np.argmax(np.abs(vecs[:, j]))
        vecs[:, j] *= np.sign(vecs[i, j])
    assert np.allclose(got[["pc1", "pc2", "pc3", "pc4"]].values, x @ vecs, rtol=1e-6, atol=1e-6)


def test_tuning_reports_every_grid_point(spark, medium, out_dir):
    g = listings.housing_price_tuning(spark, medium, out_dir).toPandas()
    assert len(g) == 42 and g["is_best"].sum() == 1
    assert g.loc[g["is_best"], "validation_r2"].iloc[0] == g["validation_r2"].max()
    s = svm.svm_regression_tuning(spark, medium, out_dir).toPandas()
    assert len(s) == 12 and s.loc[s["is_best"], "validation_rmse"].iloc[0] == s["validation_rmse"].min()


def test_als_beats_training_mean(spark, medium, out_dir):
    summary = ratings.movie_ratings_als(spark, medium, out_dir).first()
    pred = spark.read.parquet(f"{out_dir}/test_predictions").filter(~F.isnan("prediction"))
    pairs = spark.read.parquet(f"{out_dir}/current_pairs")
    assert summary.n_scored == pred.count()
    assert 0.15 < summary.n_test / pairs.count() < 0.25
    train_mean = pairs.join(spark.read.parquet(f"{out_dir}/test_predictions").select("user_id", "movie_id"),
                            ["user_id", "movie_id"], "left_anti").agg(F.avg("rating")).first()[0]
    baseline = pred.agg(F.avg(F.abs(F.col("rating") - F.lit(train_mean)))).first()[0]
    assert summary.mean_abs_error < baseline
    hot = pairs.groupBy("movie_id").count().orderBy(F.col("count").desc()).first().movie_id
    hot_test = spark.read.parquet(f"{out_dir}/test_predictions").filter(F.col("movie_id") == hot)
    assert hot_test.count() > 0 and hot_test.filter(F.isnan("prediction")).count() == 0


def test_split_is_disjoint_and_partition_free(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    a, b = split_by_key(df.repartition(1), "k", 7, 0.7)
    c, d = split_by_key(df.repartition(9), "k", 7, 0.7)
    ka = {r.k for r in a.collect()}
    assert ka == {r.k for r in c.collect()}
    assert ka.isdisjoint({r.k for r in b.collect()}) and len(ka) + b.count() == 5000
    assert 0.66 < len(ka) / 5000 < 0.74


def test_sample_is_reproducible_and_sized(spark, medium):
    s1 = ratings.sample_ratings(spark, medium)
    s2 = ratings.sample_ratings(spark, medium)
    ids = [r.rating_id for r in s1.collect()]
    assert sorted(ids) == sorted(r.rating_id for r in s2.collect()) and len(ids) == len(set(ids))
    n = ratings.rating_events(spark, medium, rated_only=False).count()
    assert abs(len(ids) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)


def test_last_known_category_has_no_indicator(spark):
    rows = [("a", 1.0, 0), ("a", 2.0, 1), ("a", 5.0, 0), ("b", 3.0, 1), ("b", 1.0, 0), ("c", 2.0, 1)]
    model = fit_categorical_classifier(spark.createDataFrame(rows, "kind string, size double, label int"), ["kind"], ["size"])
    asked = spark.createDataFrame([(k, 7.0) for k in ("a", "b", "c", "new")], "kind string, size double")
    got = {r.kind: r.features.toArray().tolist() for r in model.transform(asked).collect()}
    assert got == {"a": [1, 0, 0, 7], "b": [0, 1, 0, 7], "c": [0, 0, 0, 7], "new": [0, 0, 1, 7]}
