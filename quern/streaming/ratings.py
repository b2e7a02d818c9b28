"""Structured Streaming jobs over rating events.

The feed is append-only files of rating events (schema declared, never
inferred).  Three jobs:

* ``run_current_ratings`` keeps each user's current rating per movie.  The
  state is one small record per (user, movie): the set of rating_ids seen
  for the pair and the latest event by (rated_at, rating_id).  A re-delivered
  event is a copy of an earlier one, so adding it to the set and to the
  arg-max changes nothing; the result does not depend on batch boundaries,
  restarts or arrival order.
* ``run_hourly_ratings`` counts events per movie and hour of rating time,
  however late they arrive (state grows with the number of events).
* ``run_watermarked_hourly_ratings`` does the same but drops events that
  arrive after a lateness watermark, which bounds the state.

Each micro-batch writes its changed keys to a table of changes
(``quern.streaming.tables``): a replayed batch writes the same rows again, and
the checkpoint makes restarts resume where they stopped.  Readers take the
newest row of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quern.sources.tables import RATINGS_SCHEMA
from quern.streaming.tables import read_newest, write_change

PAIR_KEYS = ["user_id", "movie_id"]
HOUR_KEYS = ["movie_id", "window_start"]

CURRENT_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "rating_id", "n_events"]


def read_rating_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                       schema: T.StructType = RATINGS_SCHEMA) -> DataFrame:
    """Rating events as a stream from files matching ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def pair_state_columns() -> list:
    """Aggregates that fold any set of events of one (user, movie) pair.

    Both are insensitive to repeats and to order: a set of ids and an
    arg-max by (rated_at, rating_id).
    """
    return [
        F.collect_set("rating_id").alias("rating_ids"),
        F.max_by(F.struct("rating", "rated_at", "rating_id"),
                 F.struct("rated_at", "rating_id")).alias("current"),
    ]


def fold_pairs(events: DataFrame) -> DataFrame:
    """Current event and distinct event ids per pair, for a batch of events."""
    return (events.filter(F.col("rating").isNotNull())
            .groupBy("user_id", "movie_id").agg(*pair_state_columns()))


def flatten_pairs(pairs: DataFrame) -> DataFrame:
    """``(user_id, movie_id, rating_ids, current)`` to the published columns."""
    return pairs.select("user_id", "movie_id", "current.rating", "current.rated_at",
                        "current.rating_id", F.size("rating_ids").cast("long").alias("n_events"))


def _write_batches(out_dir: str, prepare):
    """foreachBatch handler: each micro-batch is one change of the table, under its own number."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_change(prepare(batch), f"{out_dir}/table", batch_id)
    return write


def run_current_ratings(spark: SparkSession, source: str, out_dir: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Run the current-ratings stream over everything available now, then stop.

    Each micro-batch upserts its changed pairs into ``<out_dir>/table``; the
    checkpoint lives in ``<out_dir>/checkpoint``.
    """
    events = read_rating_stream(spark, source, max_files_per_trigger)
    pairs = fold_pairs(events)
    q = (pairs.writeStream.outputMode("update")
         .foreachBatch(_write_batches(out_dir, lambda b: b))
         .option("checkpointLocation", f"{out_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_current_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current-ratings table maintained by the stream."""
    return flatten_pairs(read_newest(spark, f"{out_dir}/table", PAIR_KEYS))


def hourly_columns() -> list:
    return [F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating")]


def _hourly(events: DataFrame) -> DataFrame:
    return (events.groupBy("movie_id", F.window("rated_at", "1 hour").alias("w"))
            .agg(*hourly_columns()))


def _flatten_hourly(df: DataFrame) -> DataFrame:
    return df.select("movie_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "n_ratings", "mean_rating")


def run_hourly_ratings(spark: SparkSession, source: str, out_dir: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Stream hourly counts and means per movie; every event counts, however late."""
    events = read_rating_stream(spark, source, max_files_per_trigger)
    kept = events.dropDuplicates(["rating_id"]).filter(F.col("rating").isNotNull())
    q = (_hourly(kept).writeStream.outputMode("update")
         .foreachBatch(_write_batches(out_dir, _flatten_hourly))
         .option("checkpointLocation", f"{out_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_hourly_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The hourly table maintained by the stream."""
    return read_newest(spark, f"{out_dir}/table", HOUR_KEYS).select(
        "movie_id", "window_start", "window_end", "n_ratings", "mean_rating")


def run_watermarked_hourly_ratings(spark: SparkSession, source: str, out_dir: str,
                                   lateness: str = "6 hours",
                                   max_files_per_trigger: int | None = None) -> None:
    """Hourly counts per movie that ignore events later than ``lateness`` behind the
    newest rating time seen.

    The watermark bounds both the duplicate filter and the open hours: an
    hour's state is dropped once the watermark passes its end, and later
    events for it are ignored.  Each micro-batch upserts the hours it changed,
    so open hours are visible too and closed hours keep their final counts.
    """
    events = read_rating_stream(spark, source, max_files_per_trigger)
    # Watermarks need a zoned timestamp.  The wall-clock rating time is pinned
    # to UTC (whatever the session zone), so hour windows fall on whole
    # wall-clock hours, and the bounds are turned back into wall-clock times.
    tz = spark.conf.get("spark.sql.session.timeZone")
    zoned = events.withColumn("rated_at", F.to_utc_timestamp(F.col("rated_at").cast("timestamp"), tz))
    kept = (zoned.withWatermark("rated_at", lateness)
            .dropDuplicatesWithinWatermark(["rating_id"])
            .filter(F.col("rating").isNotNull()))

    def wall_clock(batch: DataFrame) -> DataFrame:
        out = _flatten_hourly(batch)
        for c in ("window_start", "window_end"):
            out = out.withColumn(c, F.from_utc_timestamp(F.col(c), tz).cast("timestamp_ntz"))
        return out

    q = (_hourly(kept).writeStream.outputMode("update")
         .foreachBatch(_write_batches(out_dir, wall_clock))
         .option("checkpointLocation", f"{out_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_watermarked_hourly_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The hourly table maintained by the watermarked stream."""
    return read_hourly_ratings(spark, out_dir)
