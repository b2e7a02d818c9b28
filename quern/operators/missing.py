"""Dropping and filling missing values.

"Missing" means NULL, and also NaN in floating columns, which Spark's
aggregates would otherwise count as a value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quern.functions.expressions import is_missing, is_present


def drop_missing_any(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL or NaN in any of ``subset`` (all columns by default)."""
    cols = list(subset) if subset else df.columns
    return df.na.drop(how="any", subset=cols)


def keep_min_present(df: DataFrame, threshold: int, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with at least ``threshold`` present values (counts present values, not nulls)."""
    cols = list(subset) if subset else df.columns
    present = sum((F.when(is_present(df, c), 1).otherwise(0) for c in cols), F.lit(0))
    return df.filter(present >= F.lit(threshold))


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill each named column's NULLs (and NaNs in floating columns) with its own default.

    A default is only applied to its own column, so a number never lands in a
    text column and a text never in a number column.
    """
    out = []
    for f in df.schema.fields:
        if f.name in defaults:
            fill = F.lit(defaults[f.name]).cast(f.dataType)
            out.append(F.when(is_missing(df, f.name), fill).otherwise(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def fill_by_type(df: DataFrame, value) -> DataFrame:
    """Fill every column of the value's kind: a number fills all numeric columns,
    a text fills all string columns."""
    if isinstance(value, str):
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    else:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    return fill_missing(df, {c: value for c in cols})


def fill_with_mean(df: DataFrame, column: str, flag: str | None = None) -> DataFrame:
    """Replace missing values of ``column`` by the mean of its present values.

    The mean is a scalar subquery: Spark computes the one-row aggregate once and
    inlines it, so nothing is collected by hand and no join is needed.  If no
    value is present the column stays missing.
    """
    src = F.col(column).cast("double")
    present = F.when(~is_missing(df, column), src)
    mean = df.agg(F.avg(present)).scalar()
    missing = is_missing(df, column)
    out = df.withColumn(flag or "_missing", missing)
    out = out.withColumn(column, F.when(F.col(flag or "_missing"), mean).otherwise(src))
    return out if flag else out.drop("_missing")


def present_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: column_name, n_rows, n_present (NULL and NaN are missing).

    A single aggregate pass computes every count, then ``stack`` turns the wide
    row into one row per column.
    """
    cols = list(columns) if columns else df.columns
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count(F.when(is_present(df, c), 1)).alias(f"p{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', p{i}" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, n_present)", "n_rows") \
        .select("column_name", "n_rows", "n_present")


__all__ = [
    "drop_missing_any", "keep_min_present", "fill_missing", "fill_by_type",
    "fill_with_mean", "present_counts",
]
