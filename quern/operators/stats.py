"""Whole-table and per-group statistics.

Every measure is an aggregate with a map-side partial step, so one heavy
group is pre-aggregated on each executor before anything is shuffled.  The
exact quantiles avoid holding a group's values in one task: they rank the
values with a range-partitioned sort and pick the few ranks they need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quern.functions.expressions import (
    ColumnOrName, col_of, is_floating, nan_to_null, pearson, quote, sql_type_name,
)
from quern.operators.ordering import dense_positions


def _present(df: DataFrame, column: str) -> Column:
    return nan_to_null(column) if is_floating(df, column) else F.col(column)


def summary_stats(df: DataFrame, column: str, by: Sequence[ColumnOrName] = (),
                  prefix: str = "") -> DataFrame:
    """Count, present count, sum, mean, min, max, sample variance and deviation.

    NaN counts as missing.  Sample variance and deviation are NULL below two values.
    """
    v = _present(df, column)
    aggs = [
        F.count(F.lit(1)).alias(f"{prefix}n_rows"),
        F.count(v).alias(f"{prefix}n_present"),
        F.sum(v).alias(f"{prefix}sum"),
        F.avg(v).alias(f"{prefix}mean"),
        F.min(v).alias(f"{prefix}min"),
        F.max(v).alias(f"{prefix}max"),
        F.var_samp(v).alias(f"{prefix}var"),
        F.stddev_samp(v).alias(f"{prefix}stddev"),
    ]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def product_of(c: ColumnOrName) -> Column:
    """Product of the present values of a group (NULL when there are none)."""
    return F.product(col_of(c))


def correlation(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Pearson correlation over complete pairs; NULL when undefined."""
    return pearson(a, b)


def percent_where(predicate: Column) -> Column:
    """Percentage of rows meeting ``predicate``."""
    return F.try_divide(F.count_if(predicate).cast("double"), F.count(F.lit(1))) * F.lit(100.0)


def value_counts(df: DataFrame, column: str, by: Sequence[str] = (), ascending: bool = False,
                 rank_col: str | None = "rank", count_col: str = "n") -> DataFrame:
    """Frequency of each present value, with a 1-based rank by count then value.

    The count is a partial aggregate.  The rank is a dense position over the
    counted values (range-partitioned, never a single-task window).
    """
    v = _present(df, column)
    counted = (df.select(*by, v.alias(column)).filter(F.col(column).isNotNull())
               .groupBy(*by, column).agg(F.count(F.lit(1)).alias(count_col)))
    if rank_col is None:
        return counted
    order = [F.col(count_col).asc() if ascending else F.col(count_col).desc(), F.col(column).asc()]
    ranked = dense_positions(counted, order, within=list(by), pos_col="_p")
    return ranked.withColumn(rank_col, (F.col("_p") + 1).cast("int")).drop("_p")


def modes(df: DataFrame, column: str, by: Sequence[str], count_col: str = "n") -> DataFrame:
    """All most frequent present values of each group, ties kept.

    ``rank() <= 1`` is planned as a window group limit, which keeps only the
    leading counts of each group before the shuffle.
    """
    counted = value_counts(df, column, by, rank_col=None, count_col=count_col)
    w = Window.partitionBy(*by).orderBy(F.col(count_col).desc())
    return (counted.withColumn("_r", F.rank().over(w)).filter(F.col("_r") <= 1)
            .select(*by, column, count_col))


def exact_quantiles(df: DataFrame, column: str, by: Sequence[str], probs: Sequence[float],
                    names: Sequence[str]) -> DataFrame:
    """Linearly interpolated quantiles per group, exact.

    With sorted present values x_0..x_{n-1}, the q-quantile is
    x_f + (h - f)(x_{f+1} - x_f), h = q(n-1), f = floor(h).  Values are ranked
    with ``dense_positions`` (range-partitioned, so a huge group is spread over
    many tasks) and only the ranks f and f + 1 of each q survive the filter.
    """
    vals = df.select(*by, _present(df, column).alias("_v")).filter(F.col("_v").isNotNull())
    ranked = dense_positions(vals, [F.col("_v").asc()], within=list(by), pos_col="_pos",
                             size_col="_n")
    conds = []
    for q in probs:
        h = (F.col("_n") - 1) * F.lit(float(q))
        f = F.floor(h)
        conds.append((F.col("_pos") == f) | (F.col("_pos") == f + 1))
    keep = conds[0]
    for c in conds[1:]:
        keep = keep | c
    picked = ranked.filter(keep)
    aggs = [F.first("_n").alias("_n")]
    for i, q in enumerate(probs):
        h = (F.col("_n") - 1) * F.lit(float(q))
        f = F.floor(h)
        aggs.append(F.max(F.when(F.col("_pos") == f, F.col("_v"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when(F.col("_pos") == f + 1, F.col("_v"))).alias(f"_hi{i}"))
    grouped = picked.groupBy(*by).agg(*aggs)
    out = [F.col(b) for b in by]
    for i, (q, name) in enumerate(zip(probs, names)):
        h = (F.col("_n") - 1) * F.lit(float(q))
        frac = h - F.floor(h)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        out.append(F.when(hi.isNull(), lo).otherwise(lo + frac * (hi - lo)).alias(name))
    return grouped.select(*out)


def describe_series(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """count, mean, std, min, interpolated quartiles and max of a column per group.

    Groups whose values are all missing keep a row with n = 0 and NULL fields.
    """
    v = _present(df, column)
    basic = df.groupBy(*by).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    quarts = exact_quantiles(df, column, by, [0.25, 0.5, 0.75], ["q25", "median", "q75"])
    joined = basic.join(quarts, on=list(by), how="left")
    return joined.select(*by, "n", "mean", "stddev", "min", "q25", "median", "q75", "max")


def approx_quantiles(df: DataFrame, column: str, by: Sequence[str], probs: Sequence[float],
                     names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles from a mergeable sketch; rank error about n / accuracy.

    Each returned value is a value of the group.  Sketches are merged map-side,
    so memory per group is bounded whatever the group size.
    """
    v = _present(df, column)
    arr = F.array(*[F.lit(float(p)) for p in probs])
    g = (df.select(*by, v.alias("_v")).filter(F.col("_v").isNotNull())
         .groupBy(*by).agg(F.percentile_approx("_v", arr, accuracy).alias("_q")))
    return g.select(*by, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct(c: ColumnOrName, lg_config_k: int = 14) -> Column:
    """Estimated count of distinct values from an HLL sketch.

    ``lg_config_k = 14`` gives a relative standard error near 0.8%.  The sketch
    keeps an exact list of hashes while a group is small, so small counts come
    out exact.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col_of(c), lg_config_k))


def is_unique(df: DataFrame, column: str) -> DataFrame:
    """n_rows, n_distinct, n_missing and whether no value repeats.

    Two missing values count as a repeat.
    """
    c = F.col(column)
    g = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(c).alias("n_distinct"),
               F.count_if(c.isNull()).alias("n_missing"))
    return g.withColumn("is_unique", (F.col("n_distinct") == F.col("n_rows") - F.col("n_missing"))
                        & (F.col("n_missing") <= 1))


def describe_table(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Summary of every column in one pass: present count, mean, sample deviation,
    minimum and maximum.

    Numeric columns fill ``mean, stddev, min_num, max_num``; text and dates fill
    ``min_text, max_text`` (dates as ISO text).  One aggregate computes all
    columns, then ``stack`` reshapes it to one typed row per column.
    """
    cols = list(columns) if columns else df.columns
    aggs = []
    rows = []
    for i, name in enumerate(cols):
        dt = df.schema[name].dataType
        c = F.col(name)
        if isinstance(dt, T.NumericType):
            v = nan_to_null(c.cast("double")) if is_floating(df, name) else c.cast("double")
            aggs += [F.count(c).alias(f"n{i}"), F.avg(v).alias(f"a{i}"),
                     F.stddev_samp(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"),
                     F.max(v).alias(f"hi{i}")]
            rows.append((name, f"n{i}", f"a{i}", f"s{i}", f"lo{i}", f"hi{i}", "null", "null"))
        else:
            aggs += [F.count(c).alias(f"n{i}"), F.min(c).alias(f"tlo{i}"), F.max(c).alias(f"thi{i}")]
            rows.append((name, f"n{i}", "null", "null", "null", "null",
                         f"cast(tlo{i} as string)", f"cast(thi{i} as string)"))
    wide = df.agg(*aggs)
    parts = []
    for name, n, a, s, lo, hi, tlo, thi in rows:
        lit = "'" + name.replace("'", "''") + "'"
        parts.append(f"{lit}, {n}, cast({a} as double), cast({s} as double), cast({lo} as double), "
                     f"cast({hi} as double), cast({tlo} as string), cast({thi} as string)")
    expr = (f"stack({len(rows)}, {', '.join(parts)}) as "
            "(column_name, n_present, mean, stddev, min_num, max_num, min_text, max_text)")
    return wide.selectExpr(expr)


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, 0-based position, SQL type, row count, non-null count.

    NaN counts as present here: this is a schema profile, not a cleaning rule.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count(F.col(quote(f.name))).alias(f"p{i}") for i, f in enumerate(fields)]
    wide = df.agg(*aggs)
    parts = []
    for i, f in enumerate(fields):
        name = "'" + f.name.replace("'", "''") + "'"
        dtype = "'" + sql_type_name(f.dataType).replace("'", "''") + "'"
        parts.append(f"{name}, {i}, {dtype}, p{i}")
    expr = f"stack({len(fields)}, {', '.join(parts)}) as (column_name, position, data_type, n_present)"
    return wide.selectExpr(expr, "n_rows").select(
        "column_name", F.col("position").cast("int").alias("position"), "data_type", "n_rows", "n_present")


__all__ = [
    "summary_stats", "product_of", "correlation", "percent_where", "value_counts", "modes",
    "exact_quantiles", "describe_series", "approx_quantiles", "approx_distinct", "is_unique",
    "describe_table", "table_profile",
]
