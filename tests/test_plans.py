"""Physical plans have the intended shape: pruned scans, partial aggregation,
window group limits, take-ordered top-k, and no Python outside the one vector helper."""

from __future__ import annotations

import pytest

from quern.plans import firms, prices, ratings, sales, visits


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_schema(plan: str, table: str) -> str:
    for line in plan.splitlines():
        if "FileScan" in line and f"{table}.parquet" in line:
            return line[line.index("ReadSchema:"):]
    raise AssertionError(f"no scan of {table}")


JOBS = [
    (prices.yearly_price_stats, "daily_prices"), (prices.ticker_peak_day, "daily_prices"),
    (sales.company_sales_stats, "rep_sales"), (firms.sector_top_firm, "firms"),
    (firms.industry_head_rows, "firms"), (ratings.movie_rating_stats, "ratings"),
    (ratings.monthly_rating_trend, "ratings"), (ratings.top_users_by_ratings, "ratings"),
    (visits.click_rate_by_hour, "ad_visits"), (prices.close_modes, "daily_prices"),
]


@pytest.mark.parametrize("job,table", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_no_python_in_plans(spark, small, job, table):
    plan = _plan(job(spark, small))
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_scans_read_only_needed_columns(spark, small):
    schema = _scan_schema(_plan(ratings.monthly_rating_trend(spark, small)), "ratings")
    assert "user_id" not in schema and "movie_id" not in schema
    schema = _scan_schema(_plan(visits.click_rate_by_hour(spark, small)), "ad_visits")
    assert "ad_topic_line" not in schema and "city" not in schema


def test_group_heads_are_limited_before_the_shuffle(spark, small):
    for job in (firms.industry_head_rows, firms.sector_top_firm, prices.close_modes, prices.ticker_peak_day):
        plan = _plan(job(spark, small))
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_k_is_take_ordered(spark, small):
    assert "TakeOrderedAndProject" in _plan(ratings.top_users_by_ratings(spark, small))


def test_aggregates_are_partial_before_shuffle(spark, small):
    plan = _plan(sales.company_sales_stats(spark, small))
    assert "partial_" in plan


def test_lookup_catalogue_is_broadcast_after_its_size_check(spark, small):
    plan = _plan(ratings.rating_movie_titles(spark, small))
    assert "BroadcastHashJoin" in plan
