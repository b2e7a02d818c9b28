"""Grouped aggregations that keep one row per group.

All of them are single ``groupBy().agg()`` plans: Spark computes partial
aggregates on each executor and shuffles one row per group and task, so a
group holding a third of the table does not land whole in one task.
First/last values use ``min_by``/``max_by`` over an ordering key instead of
relying on row order, which Spark does not keep.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quern.functions.expressions import (
    ColumnOrName, col_of, is_floating, nan_to_null, numeric_columns, orderable_columns,
)

AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "sum": F.sum, "mean": F.avg, "min": F.min, "max": F.max, "count": F.count,
    "std": F.stddev_samp, "var": F.var_samp, "median": F.median, "nunique": F.count_distinct,
    "first": F.first, "product": F.product,
}


def _value(df: DataFrame, name: str) -> Column:
    return nan_to_null(name) if is_floating(df, name) else F.col(name)


def group_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number of groups (distinct key combinations; NULL keys form a group)."""
    return df.select(*keys).distinct().agg(F.count(F.lit(1)).alias("n_groups"))


def group_size(df: DataFrame, keys: Sequence[ColumnOrName], name: str = "n") -> DataFrame:
    """Rows per group, NULL values included."""
    return df.groupBy(*[col_of(k) for k in keys]).agg(F.count(F.lit(1)).alias(name))


def group_agg_all(df: DataFrame, keys: Sequence[str], fn: str,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Apply one function to every numeric non-key column: ``<fn>_<column>``."""
    cols = list(columns) if columns else numeric_columns(df, exclude=keys)
    f = AGGREGATES[fn]
    return df.groupBy(*keys).agg(*[f(_value(df, c)).alias(f"{fn}_{c}") for c in cols])


def group_min_max(df: DataFrame, keys: Sequence[ColumnOrName], columns: Sequence[str] | None = None,
                  numeric_only: bool = False) -> DataFrame:
    """Min and max of each column on its own; text compares in binary order.

    Each column is aggregated separately, so one output row may mix rows.
    """
    key_names = [k for k in keys if isinstance(k, str)]
    if columns is None:
        columns = numeric_columns(df, key_names) if numeric_only else orderable_columns(df, key_names)
    aggs = []
    for c in columns:
        v = _value(df, c)
        aggs += [F.min(v).alias(f"min_{c}"), F.max(v).alias(f"max_{c}")]
    return df.groupBy(*[col_of(k) for k in keys]).agg(*aggs)


def group_agg_spec(df: DataFrame, keys: Sequence[ColumnOrName],
                   spec: Mapping[str, str | Sequence[str]], size_name: str | None = None) -> DataFrame:
    """Several functions per column in one aggregate: ``{column: fn or [fn, ...]}``.

    Output columns are ``<fn>_<column>``; ``size_name`` adds the row count
    (NULLs included).  Spark's own dict form allows only one function per column.
    """
    aggs = []
    if size_name:
        aggs.append(F.count(F.lit(1)).alias(size_name))
    for column, fns in spec.items():
        for fn in ([fns] if isinstance(fns, str) else fns):
            aggs.append(AGGREGATES[fn](_value(df, column)).alias(f"{fn}_{column}"))
    return df.groupBy(*[col_of(k) for k in keys]).agg(*aggs)


def first_last_present(df: DataFrame, keys: Sequence[ColumnOrName], order: str,
                       columns: Sequence[str]) -> DataFrame:
    """First and last non-missing value of each column per group, in ``order``.

    ``min_by(c, when(c present, order))`` ignores rows where ``c`` is missing,
    so each column's first value may come from a different row.
    """
    aggs = []
    for c in columns:
        present = F.col(c).isNotNull() & (~F.isnan(F.col(c)) if is_floating(df, c) else F.lit(True))
        ordkey = F.when(present, F.col(order))
        aggs.append(F.min_by(F.col(c), ordkey).alias(f"first_{c}"))
    for c in columns:
        present = F.col(c).isNotNull() & (~F.isnan(F.col(c)) if is_floating(df, c) else F.lit(True))
        ordkey = F.when(present, F.col(order))
        aggs.append(F.max_by(F.col(c), ordkey).alias(f"last_{c}"))
    return df.groupBy(*[col_of(k) for k in keys]).agg(*aggs)


def yearly_stats(df: DataFrame, keys: Sequence[ColumnOrName], date_col: str,
                 spec: Mapping[str, str | Sequence[str]], size_name: str | None = None) -> DataFrame:
    """Aggregates per group and calendar year of ``date_col`` (column ``year``)."""
    year = F.year(date_col).cast("int").alias("year")
    return group_agg_spec(df, [*keys, year], spec, size_name)


def monthly_stats(df: DataFrame, keys: Sequence[ColumnOrName], date_col: str,
                  spec: Mapping[str, str | Sequence[str]]) -> DataFrame:
    """Aggregates per group and month of the year, pooling all years (column ``month``)."""
    month = F.month(date_col).cast("int").alias("month")
    return group_agg_spec(df, [*keys, month], spec)


__all__ = [
    "AGGREGATES", "group_count", "group_size", "group_agg_all", "group_min_max", "group_agg_spec",
    "first_last_present", "yearly_stats", "monthly_stats",
]
