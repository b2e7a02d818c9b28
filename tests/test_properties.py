"""Property tests on generated rows: positions and quantiles agree with plain Python and NumPy."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quern.operators.ordering import dense_positions
from quern.operators.stats import exact_quantiles

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]),
                          st.one_of(st.none(), st.integers(-5, 5).map(float), st.just(float("nan")))),
                min_size=1, max_size=60)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_positions_follow_python_sort(spark, rows):
    data = [(i, g, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, g string, v double")
    got = dense_positions(df, ["v", "id"], within=["g"]).toPandas()

    # ascending with NULLs last; Spark orders NaN above every number
    def key(row):
        i, _, v = row
        if v is None:
            return (2, 0.0, i)
        if math.isnan(v):
            return (1, 0.0, i)
        return (0, v, i)

    for g in {g for _, g, _ in data}:
        expect = [i for i, _, _ in sorted((r for r in data if r[1] == g), key=key)]
        mine = got[got.g == g].sort_values("pos")
        assert list(mine["id"]) == expect
        assert list(mine["pos"]) == list(range(len(expect)))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_exact_quantiles_follow_numpy(spark, rows):
    df = spark.createDataFrame(list(rows), "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, "v", ["g"], [0.1, 0.5, 0.9], ["a", "b", "c"]).collect()}
    for g in {g for g, _ in rows}:
        vals = [v for gg, v in rows if gg == g and v is not None and not math.isnan(v)]
        if not vals:
            assert g not in got
            continue
        for q, name in [(0.1, "a"), (0.5, "b"), (0.9, "c")]:
            assert math.isclose(getattr(got[g], name), float(np.quantile(vals, q)), abs_tol=1e-9)
