"""Jobs whose result SQL cannot state, checked against brute-force versions on the tables."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quern.plans import listings, passengers, prices, ratings, svm, wholesale
from tests.exact_solvers import elastic_net
from tests.test_libsvm import brute


def _table(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pandas()


def test_approx_close_quantiles_rank_error(spark, medium):
    got = prices.approx_close_quantiles(spark, medium).toPandas()
    t = _table(medium, "daily_prices").drop_duplicates()
    for _, row in got.iterrows():
        vals = np.sort(t.loc[(t.ticker == row.ticker) & t.close.notna(), "close"].values)
        n = len(vals)
        for p, q in [(0.01, row.q01), (0.5, row.q50), (0.99, row.q99)]:
            ranks = np.flatnonzero(vals == q) + 1
            assert len(ranks) and np.min(np.abs(ranks - math.ceil(p * n))) <= 0.01 * n
        assert row.q01 <= row.q50 <= row.q99


def test_approx_distinct_raters_within_bounds(spark, medium):
    got = {r.movie_id: r.approx_users for r in ratings.approx_distinct_raters(spark, medium).collect()}
    t = _table(medium, "ratings").drop_duplicates("rating_id")
    exact = t[t.rating.notna()].groupby("movie_id")["user_id"].nunique().to_dict()
    assert set(got) == set(exact)
    for m, e in exact.items():
        assert got[m] == e if e <= 100 else abs(got[m] - e) <= 0.1 * e


def test_approx_rating_median_rank_error(spark, odd):
    got = ratings.approx_rating_median(spark, odd).toPandas()
    t = _table(odd, "ratings").drop_duplicates("rating_id")
    t = t[t.rating.notna()]
    for _, row in got.iterrows():
        vals = np.sort(t.loc[t.movie_id == row.movie_id, "rating"].values)
        assert row.n_events == len(vals)
        ranks = np.flatnonzero(vals == row.approx_median) + 1
        assert np.min(np.abs(ranks - math.ceil(0.5 * len(vals)))) <= 0.01 * len(vals)


def test_pca_project_matches_numpy(spark, small, out_dir):
    got = wholesale.pca_project(spark, small, out_dir).orderBy("customer_id").toPandas()
    t = _table(small, "wholesale_spend").sort_values("customer_id")
    x = t[wholesale.SPEND].values.astype(float)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    vecs = vecs[:, ::-1][:, :3]
    for j in range(3):
        i = np.argmax(np.abs(vecs[:, j]))
        vecs[:, j] *= np.sign(vecs[i, j])
    assert np.allclose(got[["pc1", "pc2", "pc3"]].values, x @ vecs, rtol=1e-6, atol=1e-4)
    shares = spark.read.parquet(f"{out_dir}/explained_variance").orderBy("component").toPandas()
    assert np.allclose(shares["variance_share"].values, vals[::-1][:3] / vals.sum(), rtol=1e-6)


def test_ecommerce_and_svm_fits_are_exact_minimisers(spark, small, out_dir):
    got = {r.term: r.value for r in listings.ecommerce_spend_regression(spark, small, out_dir).collect()}
    t = _table(small, "shop_customers")
    b, w = elastic_net(t[listings.SHOP_FEATURES].values, t["yearly_amount_spent"].values, 0.3, 0.8)
    assert math.isclose(got["intercept"], b, rel_tol=1e-5)
    assert all(math.isclose(got[c], v, rel_tol=1e-5, abs_tol=1e-9) for c, v in zip(listings.SHOP_FEATURES, w))

    terms = svm.svm_linear_fit(spark, small, out_dir).toPandas()
    lines = _table(small, "svm_lines")
    parsed = [(r.line_id, brute(r.line)) for r in lines[lines.dataset == "regression"].itertuples()]
    parsed = [(i, p) for i, p in parsed if p is not None]
    width = max(max(p[1]) + 1 for _, p in parsed if p[1])
    x = np.zeros((len(parsed), width))
    y = np.zeros(len(parsed))
    for k, (_, (label, idx, vals)) in enumerate(parsed):
        x[k, idx] = vals
        y[k] = label
    b, w = elastic_net(x, y, 0.3, 0.8)
    coef = dict(zip(terms.term, terms.value))
    assert len(terms) == width + 3
    assert math.isclose(coef["intercept"], b, rel_tol=1e-4, abs_tol=1e-6)
    assert max(abs(coef[f"x{j}"] - w[j]) for j in range(width)) < 1e-4 * max(1.0, np.abs(w).max())


def test_parse_svm_lines_job_matches_brute_force(spark, odd, out_dir):
    got = {r.line_id: (r.label, list(r.indices), list(r.values)) for r in svm.parse_svm_lines(spark, odd, out_dir).collect()}
    lines = _table(odd, "svm_lines")
    expect = {r.line_id: brute(r.line) for r in lines.itertuples() if brute(r.line) is not None}
    assert got == expect
    quarantined = spark.read.parquet(f"{out_dir}/quarantine")
    assert quarantined.count() + len(got) == len(lines)
    assert quarantined.filter(F.col("reason").isNull()).count() == 0


def test_svm_kmeans_cost_uses_nearer_centre(spark, small, out_dir):
    centres = svm.svm_kmeans(spark, small, out_dir).toPandas()
    c = centres.pivot(index="cluster", columns="feature_index", values="centre").sort_index().values
    lines = _table(small, "svm_lines")
    rows = [brute(r.line) for r in lines[lines.dataset == "binary"].itertuples()]
    rows = [r for r in rows if r is not None]
    x = np.zeros((len(rows), c.shape[1]))
    for k, (_, idx, vals) in enumerate(rows):
        x[k, idx] = vals
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1).min(1).sum()
    assert math.isclose(spark.read.parquet(f"{out_dir}/cost").first().cost, d, rel_tol=1e-9)


def test_profile_table(spark, odd):
    got = {r.column_name: r for r in passengers.profile_table(spark, odd).collect()}
    arrow = pq.read_table(f"{odd}/passengers.parquet")
    assert list(sorted(got, key=lambda c: got[c].position)) == arrow.column_names
    for c in arrow.column_names:
        # NaN counts as present: only NULLs are missing in a schema profile
        assert got[c].n_rows == arrow.num_rows and got[c].n_present == arrow.num_rows - arrow.column(c).null_count
    assert got["passenger_id"].data_type == "bigint" and got["age"].data_type == "double"


def test_ingest_daily_prices_covers_every_distinct_row(spark, odd, out_dir):
    first = prices.ingest_daily_prices(spark, odd, out_dir)
    clean = first.drop("year")
    quarantine = spark.read.parquet(f"{out_dir}/quarantine")
    assert quarantine.filter(F.col("reason").isNull()).count() == 0
    covered = clean.unionByName(quarantine.drop("reason")).distinct().count()
    assert covered == clean.count() + quarantine.count()
    assert covered == spark.read.parquet(f"{odd}/daily_prices.parquet").distinct().count()
    assert clean.groupBy("ticker", "trade_date").count().filter("count > 1").count() == 0
    before = sorted(first.collect())
    again = prices.ingest_daily_prices(spark, odd, out_dir)
    assert sorted(again.collect()) == before
