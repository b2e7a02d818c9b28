"""Positions on tables that are large enough for range partitions to be sampled."""

from quern.plans import firms


def _write_firms(spark, folder, n=30_000):
    """Firms made up for the test, with ids in an order that differs from the file's."""
    (spark.range(n).selectExpr(
        "(id * 7919) % 30000 as firm_id", "concat('Firm ', lpad((id * 7919) % 30000, 6, '0')) as company",
        "if(id % 3 = 0, 'Energy', 'Retail') as sector", "concat('Industry ', id % 7) as industry",
        "'Oslo, NO' as location", "double(id % 1000) as revenue", "double(id % 50) as profits", "id % 900 as employees")
     .repartition(8).write.parquet(f"{folder}/firms.parquet"))
    return str(folder)


def test_positions_follow_the_listing_order_of_a_large_table(spark, tmp_path):
    series = firms.firm_series(spark, _write_firms(spark, tmp_path))
    assert series.where("pos != firm_id").count() == 0
    assert series.select("pos").distinct().count() == 30_000


def test_jobs_that_use_positions_on_a_large_table(spark, tmp_path):
    folder = _write_firms(spark, tmp_path)
    listed = firms.firms_sorted_by_name(spark, folder)
    assert listed.select("old_pos").distinct().count() == 30_000
