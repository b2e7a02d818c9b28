"""Running aggregates of a key that is spread over many tasks equal a plain walk over its rows."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from quern.operators.running import deal_by_time, running


@pytest.fixture
def many_parts(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


@pytest.mark.parametrize("own", [True, False])
def test_hot_key_over_many_parts(spark, many_parts, own):
    rng = random.Random(1)
    start = datetime.datetime(2024, 3, 31)
    rows = [(i, rng.choice([1, 1, 1, 2, None]), start + datetime.timedelta(microseconds=rng.randrange(300)), rng.choice([None, 1, 5, 9]))
            for i in range(600)]
    events = spark.createDataFrame(rows, "i long, user long, at timestamp_ntz, v long")
    series = deal_by_time(events, "user", "at")
    assert series.where("user = 1").select("_part").distinct().count() > 2
    found = {r.i: (r.total, r.most) for r in running(series, "user", {"total": F.col("v")}, {"most": F.col("v")}, own).collect()}
    for i, user, at, _ in rows:
        seen = [v for _, u, t, v in rows if u == user and v is not None and (t < at or own and t == at)]
        assert found[i] == (sum(seen) if seen else None, max(seen, default=None))
