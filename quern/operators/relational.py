"""Projections, filters, derived columns and appends.

These are thin on purpose: Catalyst already prunes columns, pushes the
filters into the Parquet scan and folds constants, so each operator only
states the projection or predicate.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quern.functions.expressions import ColumnOrName, apply_elementwise, col_of, safe_ratio


def select_columns(df: DataFrame, columns: Sequence[ColumnOrName]) -> DataFrame:
    """Keep the given columns, in the given order."""
    return df.select(*[col_of(c) for c in columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, e.g. a model target to ``label``."""
    return df.withColumnsRenamed(dict(mapping))


def filter_compare(df: DataFrame, column: str, op: str, value) -> DataFrame:
    """Rows where ``column <op> value``; NULL fails the comparison."""
    return df.filter(compare(column, op, value))


def compare(column: ColumnOrName, op: str, value) -> Column:
    c = col_of(column)
    ops: dict[str, Callable[[Column], Column]] = {
        ">": lambda v: c > v, ">=": lambda v: c >= v, "<": lambda v: c < v,
        "<=": lambda v: c <= v, "==": lambda v: c == v, "!=": lambda v: c != v,
    }
    if op not in ops:
        raise ValueError(f"unknown comparison {op!r}")
    return ops[op](F.lit(value))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose value equals ``value`` exactly (numbers or text)."""
    return df.filter(F.col(column) == F.lit(value))


def filter_all(df: DataFrame, predicates: Sequence[Column]) -> DataFrame:
    """Rows meeting every predicate (logical AND)."""
    cond = F.lit(True)
    for p in predicates:
        cond = cond & p
    return df.filter(cond)


def filter_sql(df: DataFrame, predicate: str) -> DataFrame:
    """Rows meeting a SQL predicate given as text, e.g. ``"close < 480 AND high < 480"``."""
    return df.filter(predicate)


def project_predicate(df: DataFrame, keep: Sequence[str], predicate: Column, name: str) -> DataFrame:
    """Project a predicate as a boolean column beside ``keep``; no row is removed."""
    return df.select(*keep, predicate.alias(name))


def get_group(df: DataFrame, key_expr: Column, key_value) -> DataFrame:
    """All rows of one group: a filter on the key, so no shuffle is needed."""
    return df.filter(key_expr == F.lit(key_value))


def derive_difference(df: DataFrame, name: str, a: str, b: str) -> DataFrame:
    """Add ``a - b`` as ``name`` (e.g. the daily price range)."""
    return df.withColumn(name, F.col(a) - F.col(b))


def derive_ratio(df: DataFrame, name: str, a: str, b: str) -> DataFrame:
    """Add ``a / b`` as ``name``; NULL where ``b`` is NULL or zero."""
    return df.withColumn(name, safe_ratio(a, b))


def absolute_error(a: ColumnOrName, b: ColumnOrName) -> Column:
    return F.abs(col_of(a) - col_of(b))


def apply_function(df: DataFrame, keep: Sequence[str], column: str,
                   fn: Callable[[Column], Column], name: str = "value") -> DataFrame:
    """Apply a caller's element-wise function to one column."""
    return df.select(*keep, apply_elementwise(column, fn).alias(name))


def append_rows(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Append tables by column name, keeping repeats.

    Columns missing from one side become NULL; column order follows the
    first table.  An empty first table (``df.limit(0)``) is allowed.
    """
    out = first
    for other in others:
        out = out.unionByName(other, allowMissingColumns=True)
    return out
