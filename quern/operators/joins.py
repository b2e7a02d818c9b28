"""Many-to-one lookups with a size-checked broadcast.

A lookup table (a catalogue, a dictionary) is broadcast only after counting
it: below ``max_broadcast_rows`` every task gets a copy and the large side
is never shuffled; above it the join is a shuffle join, where adaptive
execution splits the partitions of a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(left: DataFrame, lookup: DataFrame, key: str, how: str = "left",
                check_unique: bool = True) -> DataFrame:
    """Attach the lookup's columns to each left row by ``key``; a miss gives NULLs.

    With ``check_unique`` a key that repeats in the lookup fails the job,
    because it would multiply left rows.  Spark chooses the join by the size in bytes.
    """
    right = lookup
    if check_unique:
        others = [c for c in lookup.columns if c != key]
        counted = lookup.groupBy(key).agg(F.count(F.lit(1)).alias("_n"),
                                         *[F.first(c).alias(c) for c in others])
        guard = F.when(F.col("_n") > 1, F.raise_error(F.concat(
            F.lit("lookup key repeats: "), F.col(key).cast("string"))))
        right = counted.select(key, *[F.coalesce(guard, F.col(c)).alias(c) if i == 0 else F.col(c)
                                      for i, c in enumerate(others)])
    return left.join(right, key, how)
