"""Jobs over the history of ratings: what was known before each, who came back, and what is liked together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.functions.expressions import nan_to_null
from quern.operators.running import deal_by_time, running
from quern.plans.ratings import current_ratings, rating_events, ratings
from quern.session import cut_lineage, job_dir


def rating_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and mean of the ratings that each rating's movie had received, and its user given, before that moment.

    Ratings of the same moment do not see each other, so nothing of what a model is to predict leaks in.
    """
    found = rating_events(spark, base_dir).where(~F.isnan("rating")).select("rating_id", "user_id", "movie_id", "rated_at", "rating")
    for of in ("movie", "user"):
        found = running(deal_by_time(found, f"{of}_id", "rated_at"), f"{of}_id", own=False,
                        sums={f"{of}_n": F.lit(1), f"{of}_total": F.col("rating")}).drop("_at", "_part")
    return found.select("rating_id", "user_id", "movie_id", "rated_at", "rating", *[c for of in ("movie", "user") for c in (
        F.coalesce(f"{of}_n", F.lit(0)).alias(f"{of}_n"), (F.col(f"{of}_total") / F.col(f"{of}_n")).alias(f"{of}_mean"))])


RATING_HISTORY_FEATURES_SQL = """
WITH e AS (SELECT DISTINCT ON (rating_id) rating_id, user_id, movie_id, rated_at, rating
           FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating))
SELECT *, count(*) OVER m AS movie_n, avg(rating) OVER m AS movie_mean, count(*) OVER u AS user_n, avg(rating) OVER u AS user_mean
FROM e WINDOW
    m AS (PARTITION BY movie_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
    u AS (PARTITION BY user_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""


def movies_liked_together(spark: SparkSession, base_dir: str, liked: float = 4, support: float = 0.02,
                          confidence: float = 0.2) -> DataFrame:
    """Rules "users who like these movies often like that one too", from the current ratings.

    Frequent sets of movies come from a distributed FP-tree.  A rule needs at least ``support`` of the
    users who like any movie, and ``confidence`` of those who like its antecedent.
    """
    likes = current_ratings(rating_events(spark, base_dir)).where((nan_to_null("rating") >= liked))
    users = cut_lineage(likes.groupBy("user_id").agg(F.collect_set("movie_id").alias("items")))
    total = users.count()
    # The tree rounds the least count in its own way, so it gets a slightly lower one and the exact test follows.
    sets = FPGrowth(minSupport=max(0.0, support - 0.5 / max(total, 1))).fit(users).freqItemsets if total else None
    if sets is None:
        return spark.createDataFrame([], "antecedent array<long>, consequent long, n_users long, confidence double, lift double")
    sets = cut_lineage(sets.select(F.sort_array("items").alias("movies"), F.col("freq").alias("n_users"))
                       .where(F.col("n_users") >= F.lit(support) * total))
    rules = sets.where(F.size("movies") > 1).select("movies", "n_users", F.explode("movies").alias("consequent")).select(
        F.array_remove("movies", F.col("consequent")).alias("antecedent"), "consequent", "n_users")
    return (rules.join(sets.select(F.col("movies").alias("antecedent"), F.col("n_users").alias("of")), "antecedent")
            .join(sets.where(F.size("movies") == 1).select(F.col("movies")[0].alias("consequent"), F.col("n_users").alias("fans")), "consequent")
            .withColumn("confidence", F.col("n_users") / F.col("of")).where(F.col("confidence") >= confidence)
            .select("antecedent", "consequent", "n_users", "confidence", (F.col("confidence") / (F.col("fans") / total)).alias("lift")))


def write_daily_raters(events: DataFrame, path: str, lg_entries: int = 14) -> None:
    """Store a sketch of each day's distinct users (``day``, ``users``).

    Sketches of any days can be united and intersected later.  With 2^14 entries they are
    exact up to that many users, and then err by about 1 %.
    """
    (events.groupBy(F.col("rated_at").cast("date").alias("day")).agg(F.theta_sketch_agg("user_id", lg_entries).alias("users"))
     .write.mode("overwrite").parquet(path))


def shared_raters(daily: DataFrame, periods: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Estimated users active in both of any two ``periods`` (``first``, ``last``: days, both included)."""
    days = periods.distinct().select("first", "last", F.explode(F.sequence("first", "last")).alias("day"))
    users = cut_lineage(days.join(daily, "day", "left").groupBy("first", "last")
                        .agg(F.theta_union_agg("users", lg_entries).alias("users")))
    other = users.select(F.col("first").alias("first_b"), F.col("last").alias("last_b"), F.col("users").alias("users_b"))
    # The result has a row for every two periods.
    return users.join(other, F.expr("struct(first, last) <= struct(first_b, last_b)")).select(
        F.col("first").alias("period_a"), F.col("first_b").alias("period_b"),
        F.theta_sketch_estimate(F.theta_intersection("users", "users_b")).alias("n_both"))


def rater_retention(spark: SparkSession, base_dir: str, periods: Sequence[tuple[str, str]] | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Estimate how many users rated in both of any two periods, from one small stored summary per day.

    ``periods`` are pairs of a first and a last day; by default, every month in which someone rated.
    """
    path = f"{job_dir(spark, 'rater_retention', base_dir, out_dir)}/daily"
    write_daily_raters(ratings(spark, base_dir), path)
    daily = spark.read.parquet(path)
    if periods is None:
        chosen = daily.select(F.trunc("day", "month").alias("first"), F.last_day("day").alias("last")).distinct()
    else:
        chosen = spark.createDataFrame(list(periods), "first string, last string").select(
            F.col("first").cast("date"), F.col("last").cast("date"))
    return shared_raters(daily, chosen)
