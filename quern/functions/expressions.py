"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so that they stay inside
whole-stage code generation; none of them calls Python per row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str

_FLOATING = (T.DoubleType, T.FloatType)


def col_of(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote(name: str) -> str:
    """Back-quote a column name for use inside SQL text (names may hold spaces)."""
    return "`" + name.replace("`", "``") + "`"


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, _FLOATING)


def is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.NumericType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric columns in schema order, without the excluded ones (e.g. group keys)."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def orderable_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Columns whose values can be compared: numbers, text, dates, times, booleans."""
    ok = (T.NumericType, T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, ok) and f.name not in exclude]


def normalized_key(c: ColumnOrName) -> Column:
    """Grouping key that ignores case and surrounding white space.

    ``trim`` alone strips only blanks, so a regular expression removes any run
    of white space at either end before lower-casing (Unicode-aware).
    """
    return F.lower(F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", ""))


def wall_micros(c: ColumnOrName) -> Column:
    """Microseconds since 1970 of a timestamp without time zone, whatever the session's zone is."""
    c = col_of(c)
    seconds = F.unix_date(c.cast("date")).cast("long") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")


def nan_to_null(c: ColumnOrName) -> Column:
    """Turn NaN into NULL so that aggregates skip it like a missing value."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def is_missing(df: DataFrame, name: str) -> Column:
    """True where a value is NULL, or NaN in a floating column."""
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if is_floating(df, name) else c.isNull()


def is_present(df: DataFrame, name: str) -> Column:
    return ~is_missing(df, name)


def safe_ratio(a: ColumnOrName, b: ColumnOrName) -> Column:
    """a / b as a double, NULL when b is NULL or zero (never an ANSI error)."""
    return F.try_divide(col_of(a).cast("double"), col_of(b).cast("double"))


def pearson(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Pearson correlation over complete pairs, NULL for fewer than two pairs
    or a constant side.

    Spark's ``corr`` raises DIVIDE_BY_ZERO under ANSI mode for a constant
    column, so the coefficient is assembled from guarded moments.
    """
    a, b = col_of(a).cast("double"), col_of(b).cast("double")
    both = a.isNotNull() & b.isNotNull()
    pa = F.when(both, a)
    pb = F.when(both, b)
    cov = F.covar_samp(pa, pb)
    sa = F.stddev_samp(pa)
    sb = F.stddev_samp(pb)
    ok = (F.count(pa) >= 2) & (sa > 0) & (sb > 0)
    return F.when(ok, F.try_divide(cov, sa * sb))


def bands(c: ColumnOrName, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label a number by half-open bands ``[-inf, e0), [e0, e1), ..., [e_last, inf)``.

    ``labels`` has one more entry than ``edges``.  A missing value stays NULL.
    Compiles to a single CASE expression, no user function.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("bands needs len(labels) == len(edges) + 1")
    c = col_of(c)
    expr = F.when(c.isNull() | F.isnan(c), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels[:-1]):
        expr = expr.when(c < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def apply_elementwise(c: ColumnOrName, fn: Callable[[Column], Column]) -> Column:
    """Apply a caller's element-wise function written over Columns.

    Functions over Columns stay in the JVM.  A function over pandas Series can
    be wrapped with ``pandas_udf`` by the caller and passed here unchanged.
    """
    return fn(col_of(c))


def seeded_bucket(seed: int, key: ColumnOrName, modulus: int = 10000) -> Column:
    """Reproducible bucket of a row key: first 8 hex digits of md5('<seed>:<key>') mod ``modulus``.

    Depends only on the key, never on partitioning, so a split made with it
    is the same on any cluster and can be stated in SQL.
    """
    text = F.concat(F.lit(f"{seed}:"), col_of(key).cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("long") % F.lit(modulus)).cast("int")


def seeded_uniform(seed: int, *keys: ColumnOrName) -> Column:
    """A uniform number in [0, 1) derived from a seed and row keys by hashing.

    Used for Bernoulli sampling that is the same for the same seed and rows,
    whatever the partitioning.
    """
    h = F.xxhash64(F.lit(seed), *[col_of(k) for k in keys])
    mantissa = F.shiftrightunsigned(h, 11)
    return mantissa.cast("double") / F.lit(float(1 << 53))


def sql_type_name(dt: T.DataType) -> str:
    """Lower-case SQL type name, e.g. bigint, int, double, timestamp_ntz, array<string>."""
    return dt.simpleString().lower()
