"""Jobs over movie ratings (tables ``ratings`` and ``movies``).

Ratings arrive as a feed: some events are re-delivered (rows with an equal
``rating_id`` are copies, and count once), some arrive late, a few have no
rating, and one movie holds about a tenth of all events.  A re-rating of a
(user, movie) pair is a separate event with its own id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quern.functions.expressions import seeded_uniform
from quern.ml.features import split_by_key
from quern.ml.models import fit_als
from quern.ml.recommend import best_new_items
from quern.operators.dedupe import first_per_key
from quern.operators.joins import join_lookup
from quern.operators.ordering import dense_positions, file_order_positions
from quern.operators.relational import append_rows
from quern.operators.series import lookup_labels
from quern.operators.stats import approx_distinct, value_counts
from quern.session import job_dir, source_job_dir
from quern.sources.tables import read_table, table_path
from quern.streaming.ratings import (
    PAIR_KEYS, flatten_pairs, fold_pairs, read_current_ratings, read_hourly_ratings,
    read_watermarked_hourly_ratings, run_current_ratings, run_hourly_ratings,
    run_watermarked_hourly_ratings,
)
from quern.streaming.tables import read_newest, write_change

RATING_COLUMNS = ["rating_id", "user_id", "movie_id", "rating", "rated_at", "ingested_at"]
DEFAULT_CUTOFF = "2024-07-01 00:00:00"


def ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ratings")


def movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movies")


def rating_events(spark: SparkSession, base_dir: str, rated_only: bool = True) -> DataFrame:
    """One row per rating_id; with ``rated_only`` the events without a rating are left out.

    Copies of an event are identical, so the NULL-rating filter runs before
    the de-duplication and shrinks its shuffle.
    """
    df = ratings(spark, base_dir)
    if rated_only:
        df = df.filter(F.col("rating").isNotNull())
    return first_per_key(df, ["rating_id"])


EVENTS = "(SELECT DISTINCT ON (rating_id) * FROM ratings WHERE rating IS NOT NULL)"


# --- lookups and dictionaries -----------------------------------------------------

def rating_movie_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct rating event with its movie title (NULL when the movie is unknown).

    A repeated movie_id in the catalogue fails the job instead of duplicating events.
    """
    events = rating_events(spark, base_dir, rated_only=False) \
        .select("rating_id", "user_id", "movie_id", "rating")
    titled = join_lookup(events, movies(spark, base_dir).select("movie_id", "title"), "movie_id")
    return titled.select("rating_id", "user_id", "movie_id", "rating", "title")


RATING_MOVIE_TITLES_SQL = """
SELECT r.rating_id, r.user_id, r.movie_id, r.rating, m.title
FROM (SELECT DISTINCT ON (rating_id) * FROM ratings) r LEFT JOIN movies m USING (movie_id)
"""


def title_to_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title-to-movie dictionary; a repeated title maps to its last listed (largest) movie_id."""
    return movies(spark, base_dir).groupBy("title").agg(
        F.max("movie_id").alias("movie_id"), F.count(F.lit(1)).alias("n_movies"))


TITLE_TO_MOVIE_SQL = "SELECT title, max(movie_id) AS movie_id, count(*) AS n_movies FROM movies GROUP BY title"


def get_or_default(spark: SparkSession, base_dir: str,
                   calls: Sequence[tuple[str, int | None]] | None = None) -> DataFrame:
    """Release year of every movie with a requested title, or the call's default if there is none.

    Without ``calls`` the most frequent title is asked for, and a title that is absent.
    """
    catalogue = movies(spark, base_dir)
    if calls is None:
        top = catalogue.groupBy("title").count().orderBy(F.desc("count"), "title").limit(1).collect()
        calls = [*((row["title"], 0) for row in top), ("No Such Film", 0), ("No Such Film", None)]
    requests = spark.createDataFrame([(i, *call) for i, call in enumerate(calls, 1)],
                                     "request_no int, label string, default int")
    series = catalogue.selectExpr("title as label", "movie_id as pos", "release_year as value")
    return lookup_labels(series, requests).selectExpr(
        "request_no as call_no", "label as title", "pos as movie_id", "value as release_year")


GET_OR_DEFAULT_SQL = """
WITH calls AS (
  SELECT 1 AS call_no, (SELECT title FROM movies GROUP BY title ORDER BY count(*) DESC, title LIMIT 1) AS title, 0 AS fill
  UNION ALL SELECT 2, 'No Such Film', 0 UNION ALL SELECT 3, 'No Such Film', NULL)
SELECT call_no, title, movie_id, CASE WHEN movie_id IS NULL THEN fill ELSE release_year END AS release_year
FROM calls LEFT JOIN movies USING (title)
"""


# --- appends --------------------------------------------------------------------------

def append_rating_batches(spark: SparkSession, base_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Append two batches by column name: the second lacks ``ingested_at`` and lists its
    columns in reverse order; its ``ingested_at`` comes out NULL."""
    df = ratings(spark, base_dir)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    first = df.filter(F.col("ingested_at") < cut)
    second = df.filter(F.col("ingested_at") >= cut).select(*reversed(RATING_COLUMNS[:-1]))
    return append_rows(first, second)


APPEND_RATING_BATCHES_SQL = """
SELECT * FROM ratings WHERE ingested_at < TIMESTAMP '2024-07-01 00:00:00'
UNION ALL
SELECT rating_id, user_id, movie_id, rating, rated_at, NULL::TIMESTAMP AS ingested_at
FROM ratings WHERE ingested_at >= TIMESTAMP '2024-07-01 00:00:00'
"""


# --- genres --------------------------------------------------------------------------------

def genre_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rated movies, rating events and mean rating per genre (NULL: no genre or unknown movie).

    Events are added up per movie first, so only one row per movie meets the catalogue.
    """
    rated = rating_events(spark, base_dir).groupBy("movie_id").agg(
        F.count("rating").alias("n"), F.sum("rating").alias("total"))
    genres = movies(spark, base_dir).select("movie_id", F.array_distinct(F.array_compact("genres")).alias("genres"))
    return (rated.join(genres, "movie_id", "left").select("n", "total", F.explode_outer("genres").alias("genre"))
            .groupBy("genre").agg(F.count(F.lit(1)).alias("n_movies"), F.sum("n").alias("n_events"),
                                  (F.sum("total") / F.sum("n")).alias("mean_rating")))


GENRE_RATING_STATS_SQL = f"""
SELECT genre, count(DISTINCT movie_id) AS n_movies, count(*) AS n_events, avg(rating) AS mean_rating
FROM {EVENTS} LEFT JOIN (SELECT * FROM (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM movies)
                         WHERE genre IS NOT NULL) USING (movie_id)
GROUP BY genre
"""


# --- statistics -------------------------------------------------------------------------

def rating_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each rating value occurs, most frequent first."""
    return value_counts(rating_events(spark, base_dir), "rating")


RATING_VALUE_COUNTS_SQL = f"""
SELECT rating, n, CAST(row_number() OVER (ORDER BY n DESC, rating) AS INTEGER) AS rank
FROM (SELECT rating, count(*) AS n FROM {EVENTS} GROUP BY rating)
"""


def movie_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per movie: events, distinct raters, rating statistics and the catalogue title.

    The distinct count is planned as a two-level aggregate keyed first by
    (movie, user), so the movie holding a tenth of all events is spread over
    many tasks before its final, pre-aggregated merge.
    """
    ev = rating_events(spark, base_dir)
    stats = ev.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"), F.stddev_samp("rating").alias("stddev_rating"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))
    titled = join_lookup(stats, movies(spark, base_dir).select("movie_id", "title"), "movie_id")
    return titled.select("movie_id", "title", "n_events", "n_users", "mean_rating", "stddev_rating",
                         "min_rating", "max_rating")


MOVIE_RATING_STATS_SQL = f"""
SELECT s.movie_id, m.title, n_events, n_users, mean_rating, stddev_rating, min_rating, max_rating
FROM (SELECT movie_id, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
             avg(rating) AS mean_rating, stddev_samp(rating) AS stddev_rating,
             min(rating) AS min_rating, max(rating) AS max_rating
      FROM {EVENTS} GROUP BY movie_id) s LEFT JOIN movies m USING (movie_id)
"""


def approx_distinct_raters(spark: SparkSession, base_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct raters per movie from mergeable HLL sketches (about 0.8% error).

    A sketch of distinct users ignores repeated rows, so re-delivered events
    need no de-duplication shuffle: one partial aggregation does all the work.
    """
    ev = ratings(spark, base_dir).filter(F.col("rating").isNotNull())
    return ev.groupBy("movie_id").agg(approx_distinct("user_id", lg_config_k).alias("approx_users"))


def approx_rating_median(spark: SparkSession, base_dir: str, accuracy: int = 1000) -> DataFrame:
    """Exact event count and approximate median rating per movie (rank error about n / accuracy)."""
    ev = rating_events(spark, base_dir)
    counts = ev.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.percentile_approx("rating", 0.5, accuracy).alias("approx_median"))
    return counts


def monthly_rating_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, mean rating and late arrivals (over an hour after rating) per calendar month."""
    ev = rating_events(spark, base_dir)
    late = F.col("ingested_at") > F.col("rated_at") + F.expr("INTERVAL 1 HOUR")
    return ev.groupBy(F.year("rated_at").cast("int").alias("year"),
                      F.month("rated_at").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("n_events"), F.avg("rating").alias("mean_rating"),
        F.count_if(late).alias("n_late"))


MONTHLY_RATING_TREND_SQL = f"""
SELECT CAST(year(rated_at) AS INTEGER) AS year, CAST(month(rated_at) AS INTEGER) AS month,
       count(*) AS n_events, avg(rating) AS mean_rating,
       count(*) FILTER (WHERE ingested_at > rated_at + INTERVAL 1 HOUR) AS n_late
FROM {EVENTS} GROUP BY ALL
"""


def top_users_by_ratings(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most active raters: events and distinct movies, ranked by events then user_id.

    A top-k report: the global order is a take-ordered (each task keeps its
    own k best), and only the k rows are ranked.
    """
    ev = rating_events(spark, base_dir)
    per_user = ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_events"),
                                         F.count_distinct("movie_id").alias("n_movies"))
    top = per_user.orderBy(F.col("n_events").desc(), F.col("user_id").asc()).limit(k)
    # ranks only the k rows that survived the take-ordered
    w = Window.orderBy(F.col("n_events").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "n_events", "n_movies")


TOP_USERS_BY_RATINGS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n_events DESC, user_id) AS INTEGER) AS rank, user_id,
         n_events, n_movies
  FROM (SELECT user_id, count(*) AS n_events, count(DISTINCT movie_id) AS n_movies
        FROM {EVENTS} GROUP BY user_id)) WHERE rank <= 100
"""


def sample_ratings(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of distinct rating events.

    Each event is kept when a hash of (seed, rating_id) falls below
    ``fraction``: the same seed and events give the same rows on any cluster.
    """
    # Copies share their rating_id, so they pass or fail the hash test
    # together: testing first leaves only the sample to de-duplicate.
    kept = ratings(spark, base_dir).filter(seeded_uniform(seed, F.col("rating_id")) < F.lit(fraction))
    return first_per_key(kept, ["rating_id"]).select(*RATING_COLUMNS)


def ratings_file_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense 0-based position of every stored rating row in file (arrival) order."""
    return file_order_positions(ratings(spark, base_dir)).select("pos", "rating_id", "rating")


RATINGS_FILE_POSITIONS_SQL = """
SELECT row_number() OVER () - 1 AS pos, rating_id, rating FROM ratings
"""


# --- current rating per (user, movie) ------------------------------------------------

def current_ratings(events: DataFrame) -> DataFrame:
    """Current rating of each (user, movie) from any set of events.

    Repeated rating_ids count once; the current event is the latest rated_at,
    ties to the larger rating_id; ``n_events`` counts distinct kept ids.
    """
    return flatten_pairs(fold_pairs(events))


CURRENT_RATINGS_SQL = f"""
SELECT user_id, movie_id, arg_max(rating, (rated_at, rating_id)) AS rating,
       max(rated_at) AS rated_at, arg_max(rating_id, (rated_at, rating_id)) AS rating_id,
       count(*) AS n_events
FROM {EVENTS} GROUP BY user_id, movie_id
"""


def merge_rating_batch(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw events into a stored pair table ``(user_id, movie_id, rating_ids, current)``.

    The batch is folded per pair, then full-outer-joined on the pair: the id
    sets are united (a repeated rating_id adds nothing) and the later of the
    two current events wins.  Merging the same batch twice changes nothing.
    """
    incoming = fold_pairs(batch).select(
        "user_id", "movie_id", F.col("rating_ids").alias("b_ids"), F.col("current").alias("b_cur"))
    j = existing.join(incoming, ["user_id", "movie_id"], "full_outer")
    empty = F.array().cast("array<bigint>")
    ids = F.array_union(F.coalesce("rating_ids", empty), F.coalesce("b_ids", empty))
    e_key = F.struct(F.col("current.rated_at"), F.col("current.rating_id"))
    b_key = F.struct(F.col("b_cur.rated_at"), F.col("b_cur.rating_id"))
    cur = (F.when(F.col("current").isNull(), F.col("b_cur"))
           .when(F.col("b_cur").isNull(), F.col("current"))
           .when(b_key > e_key, F.col("b_cur")).otherwise(F.col("current")))
    return j.select("user_id", "movie_id", ids.alias("rating_ids"), cur.alias("current"))


def merge_into_pair_table(spark: SparkSession, path: str, batch: DataFrame, number: int) -> None:
    """Merge a batch of raw events into the pair table at ``path``, as change ``number``.

    Only the pairs that the batch has are written.  They are merged with the changes
    before this one, so repeating a merge that was stopped completes it.
    """
    stored = read_newest(spark, path, PAIR_KEYS, before=number).join(batch.select(*PAIR_KEYS), PAIR_KEYS, "left_semi")
    write_change(merge_rating_batch(stored, batch), path, number)


def upsert_latest_ratings(spark: SparkSession, base_dir: str, cutoff: str = DEFAULT_CUTOFF,
                          out_dir: str | None = None, repeat_merge: bool = True) -> DataFrame:
    """Build the current-ratings table from events before ``cutoff``, merge the later
    events as one batch, and return the merged table.

    With ``repeat_merge`` the batch is merged a second time, which changes nothing.
    """
    table = job_dir(spark, "upsert_latest_ratings", base_dir, out_dir) + "/pairs"
    df = ratings(spark, base_dir)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    write_change(fold_pairs(df.filter(F.col("ingested_at") < cut)), table, 0)
    merges = 2 if repeat_merge else 1
    for number in range(1, merges + 1):
        merge_into_pair_table(spark, table, df.filter(F.col("ingested_at") >= cut), number)
    return flatten_pairs(read_newest(spark, table, PAIR_KEYS, before=merges + 1))


UPSERT_LATEST_RATINGS_SQL = CURRENT_RATINGS_SQL


# --- streams ---------------------------------------------------------------------------

def ratings_source(base_dir: str) -> str:
    """File pattern of the rating feed: the ratings table and any files added beside it."""
    return table_path(base_dir, "ratings") + "*"


# Files per micro-batch for the rating streams: a large backlog is drained in
# bounded batches instead of one batch holding everything.
MAX_FILES_PER_TRIGGER = 1000


def ingest_ratings_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Stream the rating feed into the restartable current-ratings table and return the table."""
    source = ratings_source(base_dir)
    root = source_job_dir(spark, "ingest_ratings_stream", source, out_dir)
    run_current_ratings(spark, source, root, max_files_per_trigger)
    return read_current_ratings(spark, root).select(
        "user_id", "movie_id", "rating", "rated_at", "rating_id", "n_events")


INGEST_RATINGS_STREAM_SQL = CURRENT_RATINGS_SQL


def hourly_movie_ratings_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Stream hourly rating counts and means per movie, counting late events."""
    source = ratings_source(base_dir)
    root = source_job_dir(spark, "hourly_movie_ratings_stream", source, out_dir)
    run_hourly_ratings(spark, source, root, max_files_per_trigger)
    return read_hourly_ratings(spark, root)


HOURLY_MOVIE_RATINGS_STREAM_SQL = f"""
SELECT movie_id, date_trunc('hour', rated_at) AS window_start,
       date_trunc('hour', rated_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS n_ratings, avg(rating) AS mean_rating
FROM {EVENTS} GROUP BY ALL
"""


def watermarked_hourly_ratings_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                      lateness: str = "6 hours",
                                      max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Stream hourly rating counts per movie, dropping events later than the watermark."""
    source = ratings_source(base_dir)
    root = source_job_dir(spark, "watermarked_hourly_ratings_stream", source + "|" + lateness, out_dir)
    run_watermarked_hourly_ratings(spark, source, root, lateness, max_files_per_trigger)
    return read_watermarked_hourly_ratings(spark, root)



# --- collaborative filtering -------------------------------------------------------------

def movie_ratings_als(spark: SparkSession, base_dir: str, out_dir: str | None = None, seed: int = 42,
                      train_share: float = 0.8, rank: int = 10, max_iter: int = 5,
                      reg_param: float = 0.01) -> DataFrame:
    """Factorise current ratings, predict held-out pairs and summarise the absolute error.

    Pairs are split by a seeded hash of (user, movie).  ALS needs 32-bit ids,
    so users and movies are renumbered with dense positions and joined back.
    Test predictions are written keyed by user_id and movie_id; a pair whose
    user or movie has no training rating stays unscored (NaN).
    """
    root = job_dir(spark, "movie_ratings_als", base_dir, out_dir)
    coded = coded_pairs(spark, base_dir, root)
    key = F.concat_ws(":", F.col("user_id").cast("string"), F.col("movie_id").cast("string"))
    train, test = split_by_key(coded.withColumn("_pair", key), "_pair", seed, train_share)
    model = fit_als(train, "user_idx", "movie_idx", "rating", rank=rank, max_iter=max_iter,
                    reg_param=reg_param, seed=seed)
    pred = model.transform(test).select("user_id", "movie_id", "rating", F.col("prediction").cast("double"))
    pred.write.mode("overwrite").parquet(f"{root}/test_predictions")
    scored = spark.read.parquet(f"{root}/test_predictions")
    err = F.when(~F.isnan("prediction"), F.abs(F.col("rating") - F.col("prediction")))
    return scored.agg(F.count(F.lit(1)).alias("n_test"), F.count(err).alias("n_scored"),
                      F.avg(err).alias("mean_abs_error"), F.stddev_samp(err).alias("stddev_abs_error"),
                      F.min(err).alias("min_abs_error"), F.max(err).alias("max_abs_error"))



def cut_pairs(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Current rating per (user, movie), written once under ``root`` and read back."""
    current_ratings(ratings(spark, base_dir)).write.mode("overwrite").parquet(f"{root}/current_pairs")
    return spark.read.parquet(f"{root}/current_pairs")


def with_short_ids(pairs: DataFrame) -> DataFrame:
    """Add ``user_idx`` and ``movie_idx``: dense 32-bit numbers of users and movies."""
    for col in ("user_id", "movie_id"):
        idx = col.replace("_id", "_idx")
        codes = dense_positions(pairs.select(col).distinct(), [col], pos_col=idx)
        pairs = pairs.join(codes, col).withColumn(idx, F.col(idx).cast("int"))
    return pairs


def coded_pairs(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Current ratings with short ids, written once under ``root`` as fits read them many times."""
    with_short_ids(cut_pairs(spark, base_dir, root)).write.mode("overwrite").parquet(f"{root}/coded_pairs")
    return spark.read.parquet(f"{root}/coded_pairs")


def recommend_movies(spark: SparkSession, base_dir: str, out_dir: str | None = None, count: int = 10,
                     seed: int = 42) -> DataFrame:
    """The movies that each user has not rated and would rate highest by a factorisation of all ratings."""
    root = job_dir(spark, "recommend_movies", base_dir, out_dir)
    pairs = coded_pairs(spark, base_dir, root)
    if pairs.isEmpty():
        return spark.createDataFrame([], "user_id long, rank int, movie_id long, predicted_rating double, title string")
    model = fit_als(pairs, "user_idx", "movie_idx", "rating", seed=seed)
    best = best_new_items(model.userFactors, model.itemFactors, pairs.selectExpr("user_idx as user", "movie_idx as item"), count)
    return (best.withColumnsRenamed({"user": "user_idx", "item": "movie_idx"})
            .join(pairs.select("user_idx", "user_id").distinct(), "user_idx")
            .join(pairs.select("movie_idx", "movie_id").distinct(), "movie_idx")
            .join(movies(spark, base_dir).select("movie_id", "title"), "movie_id", "left")
            .select("user_id", "rank", "movie_id", F.col("score").cast("double").alias("predicted_rating"), "title"))
