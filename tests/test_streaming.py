"""Rating streams: results do not depend on batch boundaries, restarts or repeats."""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quern.plans.ratings import current_ratings, merge_rating_batch, ratings
from quern.streaming.ratings import (
    fold_pairs, flatten_pairs, read_current_ratings, read_hourly_ratings, read_watermarked_hourly_ratings,
    run_current_ratings, run_hourly_ratings, run_watermarked_hourly_ratings,
)


def _feed(src_dir, base, parts):
    """Split the ratings table into arrival-ordered files, as a feed would deliver them."""
    table = pq.read_table(os.path.join(base, "ratings.parquet"))
    n = table.num_rows
    step = n // parts + 1
    os.makedirs(src_dir, exist_ok=True)
    files = []
    for i in range(parts):
        path = os.path.join(src_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_current_ratings_stream_survives_restart(spark, odd, tmp_path):
    feed = str(tmp_path / "feed")
    files = _feed(feed, odd, 6)
    stash = str(tmp_path / "later")
    os.makedirs(stash)
    for f in files[3:]:
        os.rename(f, os.path.join(stash, os.path.basename(f)))
    out = str(tmp_path / "out")
    run_current_ratings(spark, feed, out, max_files_per_trigger=1)
    for f in files[3:]:
        os.rename(os.path.join(stash, os.path.basename(f)), f)
    run_current_ratings(spark, feed, out, max_files_per_trigger=2)
    run_current_ratings(spark, feed, out)
    cols = ["user_id", "movie_id", "rating", "rated_at", "rating_id", "n_events"]
    expect = current_ratings(ratings(spark, odd))
    assert _rows(read_current_ratings(spark, out), cols) == _rows(expect, cols)


def test_hourly_stream_matches_batch(spark, odd, tmp_path):
    feed = str(tmp_path / "feed")
    _feed(feed, odd, 4)
    out = str(tmp_path / "out")
    run_hourly_ratings(spark, feed, out, max_files_per_trigger=1)
    ev = ratings(spark, odd).dropDuplicates(["rating_id"]).filter(F.col("rating").isNotNull())
    expect = ev.groupBy("movie_id", F.date_trunc("hour", "rated_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("m"))
    got = read_hourly_ratings(spark, out)
    g = {(r.movie_id, r.window_start): (r.n_ratings, round(r.mean_rating, 9)) for r in got.collect()}
    e = {(r.movie_id, r.window_start): (r.n, round(r.m, 9)) for r in expect.collect()}
    assert g == e


def test_watermarked_stream_counts_no_more_than_all_events(spark, small, tmp_path):
    feed = str(tmp_path / "feed")
    _feed(feed, small, 4)
    out = str(tmp_path / "out")
    run_watermarked_hourly_ratings(spark, feed, out, lateness="2 hours", max_files_per_trigger=1)
    got = read_watermarked_hourly_ratings(spark, out)
    total = ratings(spark, small).dropDuplicates(["rating_id"]).filter(F.col("rating").isNotNull()).count()
    assert 0 < got.agg(F.sum("n_ratings")).first()[0] <= total
    assert got.filter(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 HOUR")).count() == 0
    # with a lateness longer than the feed spans, nothing is dropped: the result is the unbounded one
    wide = str(tmp_path / "wide")
    run_watermarked_hourly_ratings(spark, feed, wide, lateness="400 days", max_files_per_trigger=1)
    unbounded = str(tmp_path / "unbounded")
    run_hourly_ratings(spark, feed, unbounded, max_files_per_trigger=2)
    cols = ["movie_id", "window_start", "window_end", "n_ratings", "mean_rating"]
    assert _rows(read_watermarked_hourly_ratings(spark, wide), cols) == \
        _rows(read_hourly_ratings(spark, unbounded), cols)
    # hour windows stay on whole wall-clock hours in a half-hour-offset session zone
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        india = str(tmp_path / "india")
        run_watermarked_hourly_ratings(spark, feed, india, lateness="400 days", max_files_per_trigger=1)
        assert _rows(read_watermarked_hourly_ratings(spark, india), cols) == \
            _rows(read_hourly_ratings(spark, unbounded), cols)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_merge_is_idempotent_and_equals_all_at_once(spark, odd):
    df = ratings(spark, odd)
    cut = F.lit("2024-07-01 00:00:00").cast("timestamp_ntz")
    before, batch = df.filter(F.col("ingested_at") < cut), df.filter(F.col("ingested_at") >= cut)
    once = merge_rating_batch(fold_pairs(before), batch)
    twice = merge_rating_batch(once, batch)
    cols = ["user_id", "movie_id", "rating", "rated_at", "rating_id", "n_events"]
    all_at_once = _rows(current_ratings(df), cols)
    assert _rows(flatten_pairs(once), cols) == all_at_once
    assert _rows(flatten_pairs(twice), cols) == all_at_once


def test_current_ratings_and_streams_match_sql(spark, small, odd, tmp_path):
    from quern.plans.ratings import (
        CURRENT_RATINGS_SQL, HOURLY_MOVIE_RATINGS_STREAM_SQL, hourly_movie_ratings_stream, ingest_ratings_stream,
    )
    from tests.oracle import assert_same, duck

    for base in (small, odd):
        assert_same(current_ratings(ratings(spark, base)), duck(base, CURRENT_RATINGS_SQL))
    out = str(tmp_path / "ingest")
    assert_same(ingest_ratings_stream(spark, odd, out_dir=out), duck(odd, CURRENT_RATINGS_SQL))
    out = str(tmp_path / "hourly")
    assert_same(hourly_movie_ratings_stream(spark, odd, out_dir=out), duck(odd, HOURLY_MOVIE_RATINGS_STREAM_SQL))


def test_watermark_drops_late_events_only(spark, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    # Made-up ratings: when the last file arrives, 20:00 has been seen, so hours up to 18:00 are closed.
    for number, hours in enumerate([[12], [20], [10, 19]]):
        rows = pa.table({"rating_id": [number * 10 + h for h in hours], "user_id": [1] * len(hours), "movie_id": [5] * len(hours),
                         "rating": [4.0] * len(hours), "rated_at": [datetime(2024, 1, 1, h) for h in hours]})
        pq.write_table(rows, feed / f"{number}.parquet")
        os.utime(feed / f"{number}.parquet", (1_700_000_000 + number * 60,) * 2)
    out = str(tmp_path / "out")
    run_watermarked_hourly_ratings(spark, str(feed), out, lateness="2 hours", max_files_per_trigger=1)
    assert sorted(r.window_start.hour for r in read_watermarked_hourly_ratings(spark, out).collect()) == [12, 19, 20]
