"""Ordered series: access by position and by label, lookups and membership.

A series is a DataFrame ``(pos, label, value)``: ``pos`` is the 0-based
position in an explicit order, ``label`` may repeat.  Requests (lists of
labels, positions or probe values) are small by nature and become a small
DataFrame joined to the series; everything else is filters and aggregates,
so no operator needs the series in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quern.operators.ordering import dense_positions


def labelled_series(df: DataFrame, label: str, value: str, order: Sequence[str],
                    keep: Sequence[str] = ()) -> DataFrame:
    """Make ``(pos, label, value, *keep)`` from two columns and a total order."""
    base = df.select(*order, *[k for k in keep if k not in order],
                     F.col(label).alias("label"), F.col(value).alias("value"))
    return dense_positions(base, list(order), pos_col="pos")


def at_positions(series: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Rows at the given positions; an absent position gives no row."""
    return series.filter(F.col("pos").isin([int(p) for p in positions]))


def take_positions(series: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows at requested positions, tagged with their request number.

    ``requests`` is ``(request_no, pos)``; a position asked twice appears
    twice, an absent one gives no row.  Sort by ``request_no`` for request order.
    """
    # the request list is the caller's: one row per request
    return F.broadcast(requests).join(series, "pos", "inner")


def slice_positions(series: DataFrame, start: int | None, stop: int | None) -> DataFrame:
    """Half-open slice ``[start, stop)`` of positions; either end may be open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("pos") >= start)
    if stop is not None:
        cond = cond & (F.col("pos") < stop)
    return series.filter(cond)


def slice_from_end(series: DataFrame, count_from_end: int, stop_from_end: int = 0) -> DataFrame:
    """Positions ``[n - count_from_end, n - stop_from_end)``, n being the series length.

    The length is a scalar subquery, computed once by Spark.
    """
    n = series.agg(F.count(F.lit(1))).scalar()
    return series.filter((F.col("pos") >= n - count_from_end) & (F.col("pos") < n - stop_from_end))


def _requests(spark: SparkSession, values: Sequence, dtype: T.DataType, name: str) -> DataFrame:
    schema = T.StructType([T.StructField("request_no", T.IntegerType(), False),
                           T.StructField(name, dtype, True)])
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], schema)


def requests_frame(spark: SparkSession, values: Sequence, dtype: T.DataType,
                   name: str = "label") -> DataFrame:
    """A small request list as ``(request_no, <name>)``, request_no 1-based."""
    return _requests(spark, values, dtype, name)


def lookup_labels(series: DataFrame, requests: DataFrame, default=None,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Every match of each requested label, or one default row for a missing label.

    ``requests`` is ``(request_no, label)``; a column ``default`` gives each its own
    default.  Output: request_no, label, found, pos, *keep, value.  ``found`` tells
    a stored NULL from a default.  The series itself is never shuffled.
    """
    # the request list is the caller's: one row per request
    hits = series.join(F.broadcast(requests.select("request_no", "label")), "label").select(
        "request_no", "label", F.lit(True).alias("found"), "pos", *keep, "value")
    fill = F.col("default") if "default" in requests.columns else F.lit(default)
    missed = requests.join(hits.select("request_no").distinct(), "request_no", "left_anti").select(
        "request_no", "label", F.lit(False).alias("found"), fill.cast(series.schema["value"].dataType).alias("value"))
    return hits.unionByName(missed, allowMissingColumns=True)


def slice_labels(series: DataFrame, start_label, end_label) -> DataFrame:
    """Rows from the first position of ``start_label`` to the last of ``end_label``.

    Both ends are included; it is a range of positions, not of label order.
    No rows when either label is absent or the end comes first.
    """
    bounds = series.agg(
        F.min(F.when(F.col("label") == F.lit(start_label), F.col("pos"))).alias("lo"),
        F.max(F.when(F.col("label") == F.lit(end_label), F.col("pos"))).alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    return series.filter((F.col("pos") >= lo) & (F.col("pos") <= hi))


def contains(df: DataFrame, column: str, probes: DataFrame, kind: str) -> DataFrame:
    """Whether each probe occurs in ``column``: (kind, probe_no, probe, present).

    ``probes`` is ``(request_no, probe)``, a small list.  The table is
    semi-joined against the broadcast probe list, so only matching values
    travel, and equality is exact.
    """
    # the probe list is the caller's: one row per probe
    hits = (df.select(F.col(column).alias("probe"))
            .join(F.broadcast(probes.select("probe")), "probe", "left_semi")
            .distinct().withColumn("_hit", F.lit(True)))
    out = probes.join(hits, "probe", "left")
    return out.select(F.lit(kind).alias("kind"), F.col("request_no").cast("int").alias("probe_no"),
                      "probe", F.coalesce(F.col("_hit"), F.lit(False)).alias("present"))


def last_value_dictionary(df: DataFrame, key: str, value: str, order: str,
                          count_name: str | None = None) -> DataFrame:
    """Key-to-value dictionary where a repeated key keeps its last value in ``order``."""
    aggs = [F.max_by(F.col(value), F.col(order)).alias(value)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.groupBy(key).agg(*aggs)


def map_values(df: DataFrame, column: str, lookup: DataFrame, lookup_key: str, lookup_value: str,
               out: str, check_unique: bool = True) -> DataFrame:
    """Look each value up in another table; a miss gives NULL and keeps the row.

    With ``check_unique`` a repeated lookup key fails the job (it would
    multiply rows) instead of silently duplicating.
    """
    right = lookup.select(F.col(lookup_key).alias("_k"), F.col(lookup_value).alias(out))
    if check_unique:
        counted = right.groupBy("_k").agg(F.count(F.lit(1)).alias("_n"), F.first(out).alias(out))
        right = counted.select(
            "_k", F.when(F.col("_n") > 1, F.raise_error(
                F.concat(F.lit("lookup key repeats: "), F.col("_k").cast("string")))
            ).otherwise(F.col(out)).alias(out))
    j = df.join(right, df[column] == right["_k"], "left")
    return j.drop("_k")


def mapped_by_literal(c: Column, mapping: dict) -> Column:
    """Look a value up in a small literal dictionary; a miss gives NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)


__all__ = [
    "labelled_series", "at_positions", "take_positions", "slice_positions", "slice_from_end", "lookup_labels",
    "requests_frame",
    "slice_labels", "contains", "last_value_dictionary", "map_values", "mapped_by_literal",
]
