"""CSV exports, recommendations, embeddings and LIBSVM files against small brute-force versions."""

from __future__ import annotations

import numpy as np
import pytest

from quern.plans import ratings, reviews, svm, vectors

HEADER = "review_id,title,stars,written_on,review\n"


@pytest.fixture
def review_tables(spark, tmp_path):
    # Reviews made up for the test, with faults of every kind.
    good = ('1,"A, B",5,2024-01-02,"two\nlines and ""quotes"""\n\n2,,,,\n3,x"y,4,2024-02-03,back\\slash\n')
    bad = 'x,t,1,2024-01-01,r\n,t,1,2024-01-01,r\n5,t,1.5,2024-01-01,r\n6,t,1,2024-02-30,r\n7,t,1\n8,"t"u,1,,\n'
    rows = [(1, HEADER + good), (2, HEADER + bad + '9,t,1,,"open\n10,t,2,,r\n'), (3, "id,title\n1,x\n"), (4, None)]
    spark.createDataFrame(rows, "file_id long, content string").write.parquet(f"{tmp_path}/review_files.parquet")
    spark.createDataFrame([(1, "A, B"), (2, "A, B"), (3, "t")], "movie_id long, title string") \
        .write.parquet(f"{tmp_path}/movies.parquet")
    return str(tmp_path)


def test_review_files_are_typed_and_faults_set_aside(spark, review_tables):
    got = reviews.load_review_files(spark, review_tables, f"{review_tables}/out").orderBy("review_id").collect()
    assert [(r.review_id, r.title, r.stars, str(r.written_on), r.review) for r in got] == [
        (1, "A, B", 5, "2024-01-02", 'two\nlines and "quotes"'), (2, None, None, "None", None),
        (3, 'x"y', 4, "2024-02-03", "back\\slash")]
    reasons = [r.reason for r in spark.read.parquet(f"{review_tables}/out/quarantine").collect()]
    assert sorted(reasons) == sorted([
        "review_id is no integer", "review_id is no integer", "stars is no integer", "written_on is no date",
        "wrong number of fields", "text after a quoted field", "quoted field stays open"])


def test_review_stars_use_the_last_movie_of_a_title(spark, review_tables):
    got = {r.movie_id: (r.n_reviews, r.n_stars, r.mean_stars) for r in reviews.review_stars_by_movie(spark, review_tables).collect()}
    assert got == {2: (1, 1, 5.0), 3: (4, 3, 1.0), None: (2, 1, 4.0)}


def test_recommendations_leave_out_rated_movies(spark, small):
    got = ratings.recommend_movies(spark, small).toPandas()
    pairs = ratings.current_ratings(ratings.ratings(spark, small)).select("user_id", "movie_id", "rating").toPandas()
    movies = pairs["movie_id"].nunique()
    expected = (movies - pairs.groupby("user_id")["movie_id"].nunique()).clip(upper=10)
    assert got.groupby("user_id").size().to_dict() == expected[expected > 0].to_dict()
    assert not len(got.merge(pairs, on=["user_id", "movie_id"])) and not got.duplicated(["user_id", "movie_id"]).any()
    ordered = got.sort_values(["user_id", "rank"])
    assert (ordered.groupby("user_id")["predicted_rating"].diff().dropna() <= 0).all()
    assert (ordered["rank"] == ordered.groupby("user_id").cumcount() + 1).all()


def test_embedding_pca_equals_an_exact_decomposition(spark, tmp_path):
    data = np.random.default_rng(3).normal(size=(60, 5)) * [5, 4, 3, 1, 1] + 2
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(90, None), (91, []), (92, [1.0, None, 1.0, 1.0, 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = vectors.embedding_pca(spark, str(tmp_path)).orderBy("vec_id").toPandas()
    axes = np.linalg.eigh(np.cov(data.T))[1][:, ::-1][:, :3]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), range(3)])
    np.testing.assert_allclose(got[["pc1", "pc2", "pc3"]].to_numpy(), data @ axes, atol=1e-8)


def test_embeddings_of_different_length_fail(spark, tmp_path):
    spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>") \
        .write.parquet(f"{tmp_path}/embeddings.parquet")
    with pytest.raises(ValueError):
        vectors.embedding_pca(spark, str(tmp_path))


def test_libsvm_files_give_the_parsed_samples_back(spark, small):
    def rows(df):
        return sorted(map(repr, df.select("dataset", "label", "indices", "values", "width").collect()))

    assert rows(svm.scan_libsvm_files(spark, small)) == rows(svm.parse_svm_lines(spark, small))
