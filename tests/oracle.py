"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import glob
import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, np.integer, np.floating)):
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, digits) + 0.0
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        v = v.to_pydatetime() if isinstance(v, pd.Timestamp) else v
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == datetime.time(0) else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "toArray"):
        v = v.toArray()
    if hasattr(v, "tolist"):
        return tuple(_norm(x, digits) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(pdf: pd.DataFrame, digits: int) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    out = [tuple(_norm(v, digits) for v in row) for row in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, expected: pd.DataFrame, digits: int = 6, rel: float = 1e-9):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = rows_of(got, digits), rows_of(expected, digits)
    mismatches = []
    for a, b in zip(g, e):
        if a != b and not _close_rows(a, b, rel):
            mismatches.append((a, b))
    assert not mismatches, mismatches[:5]


def _close_rows(a, b, rel):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x == y:
            continue
        if isinstance(x, float) and isinstance(y, float):
            if abs(x - y) <= rel * max(1.0, abs(x), abs(y)) or abs(x - y) <= 1e-6 * max(1.0, abs(y)):
                continue
        return False
    return True
