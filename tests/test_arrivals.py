"""Streams that are stopped and go on when more files have arrived."""

from __future__ import annotations

from pyspark.sql import functions as F
from quern.plans.reviews import review_records, scan_csv_columns
from quern.plans.visits import score_arriving_visits, visits, write_click_model


def test_scored_visits(spark, medium, out_dir):
    cutoff = "2023-10-01 00:00:00"
    write_click_model(spark, medium, f"{out_dir}/model", cutoff)
    rows = spark.read.parquet(f"{medium}/ad_visits.parquet")
    for part in (0, 1):
        rows.where(F.col("visit_id") % 2 == part).write.mode("append").parquet(f"{out_dir}/visits")
        found = score_arriving_visits(spark, f"{out_dir}/visits", f"{out_dir}/model", f"{out_dir}/out", cutoff)
    due = visits(spark, medium).where(F.col("visited_at") >= cutoff).dropna(subset=["age", "area_income"])
    joined = found.join(due.select("visit_id", "clicked"), "visit_id").agg(
        F.count("*"), F.avg((F.col("clicked") == F.col("prediction")).cast("int"))).first()
    assert found.count() == joined[0] == due.count()
    assert joined[1] > 0.85


def test_csv_columns_in_file_order(spark, small):
    found = scan_csv_columns(spark, small, ["stars", "title"]).collect()
    records = review_records(spark, small).where("fault is null").select("file_id", "stars", "title").collect()
    assert sorted(map(tuple, records), key=str) == sorted(((r.file_id, r.stars, r.title) for r in found), key=str)
    ends = {}
    for row in found:
        assert row.pos == ends.get(row.file_id, 0)
        ends[row.file_id] = row.pos + 1
