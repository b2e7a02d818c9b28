"""Ordered and positional jobs give the same rows whatever the shuffle partitioning."""

from __future__ import annotations

import pytest

from quern.plans import firms, prices, ratings, sales

JOBS = [sales.sales_ranked, firms.firms_sorted_by_name, firms.sector_members, prices.ticker_close_describe,
        prices.close_by_position, ratings.rating_value_counts, ratings.ratings_file_positions]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_for_any_partition_count(spark, odd, job):
    results = []
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            # sums of floats may differ in the last bits with the summation order
            results.append(sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                                  for r in job(spark, odd).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]
