"""Running sums and maxima over time, for keys of any size.

A window over a key sends all rows of the key through one task.  Here rows are dealt by key
*and* time, so a key with very many rows is spread over several tasks in time order.  Each
task computes its own part, and what the parts before it add up to is carried into it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quern.functions.expressions import wall_micros
from quern.session import cut_lineage


def deal_by_time(df: DataFrame, key: str, at: str) -> DataFrame:
    """Rows in parts (``_part``) by ``key`` and the timestamp ``at`` (``_at``: its microseconds).

    Rows with equal key and time are in one part.  The parts are checkpointed, since Spark
    would choose their limits anew for each read.
    """
    return cut_lineage(df.withColumn("_at", wall_micros(at)).repartitionByRange(key, "_at")
                       .withColumn("_part", F.spark_partition_id()))


def running(series: DataFrame, key: str, sums: dict[str, Column] | None = None, maxima: dict[str, Column] | None = None,
            own: bool = True) -> DataFrame:
    """Add running aggregates of each key's rows up to the time of a row.

    ``series`` comes from ``deal_by_time`` with the same key.  With ``own``, rows of the same
    time count, the row itself included; otherwise only earlier ones do.  Aggregates over
    no value are NULL.
    """
    folds = {name: (F.sum, value) for name, value in (sums or {}).items()}
    folds |= {name: (F.max, value) for name, value in (maxima or {}).items()}
    here = Window.partitionBy("_part", key).orderBy("_at").rangeBetween(Window.unboundedPreceding, 0 if own else -1)
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (series.groupBy(key, "_part").agg(*[fold(value).alias(name) for name, (fold, value) in folds.items()])
               .select(F.col(key).alias("_key"), F.col("_part").alias("_of"),
                       *[fold(name).over(before).alias(f"_{name}") for name, (fold, _) in folds.items()])
               .where(reduce(Column.__or__, [F.col(f"_{name}").isNotNull() for name in folds])))
    # A part goes on with one key at most, so there are no more of these rows than parts.
    joined = series.select("*", *[fold(value).over(here).alias(name) for name, (fold, value) in folds.items()]).join(
        F.broadcast(carried), (F.col("_part") == F.col("_of")) & F.col(key).eqNullSafe(F.col("_key")), "left")
    both = {name: F.greatest(name, f"_{name}") if fold is F.max else
            F.coalesce(F.col(name) + F.col(f"_{name}"), name, f"_{name}") for name, (fold, _) in folds.items()}
    return joined.withColumns(both).select(*series.columns, *folds)
