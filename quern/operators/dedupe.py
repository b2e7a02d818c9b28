"""Removing repeated rows.

Both forms are hash aggregations with a map-side partial step, so a row
that is repeated many times is collapsed before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats (equal in every column, NULLs equal) count once."""
    return df.dropDuplicates()


def first_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables where rows with an equal key are copies.

    When rows sharing a key are exact copies (a re-delivered event), keeping
    any one of them is keeping "the earlier one".
    """
    return df.dropDuplicates(list(keys))


def table_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows that two tables with the same columns hold unequally often, with both counts.

    NULL equals NULL and NaN equals NaN.  Each side is counted before it is shuffled.
    """
    both = before.select("*", F.lit(1).alias("n_before"), F.lit(0).alias("n_after")).unionByName(
        after.select("*", F.lit(0).alias("n_before"), F.lit(1).alias("n_after")))
    return (both.groupBy(*before.columns).agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"))
            .where("n_before != n_after"))
