"""Row order: dense positions, sorts, heads, tails and per-group top-n.

Spark rows have no order, so every ordered operator here takes an explicit,
total ordering.  Dense positions are computed without funnelling the table
through one task:

1. range-partition and sort by the ordering (Spark samples the keys, so even a
   key that holds a third of the rows is split over many tasks);
2. tag each row with ``monotonically_increasing_id``, whose low 33 bits are the
   row's index inside its sorted partition, and checkpoint the tagged rows into
   the shared checkpoint folder, so that every later branch sees exactly the
   same partitions (and a lost executor cannot reshuffle them);
3. count rows per partition (one small row per partition), turn the counts
   into offsets, and broadcast them back; the offset table is bounded by the
   number of partitions, not by the data.

Per-group positions subtract each group's first global position, found by a
partial aggregate.  Heads and top-n use ``row_number() <= n``, which Spark
plans as a window group limit that trims every group before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quern.functions.expressions import ColumnOrName, col_of
from quern.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def _sort_col(c: ColumnOrName) -> Column:
    return F.col(c).asc_nulls_last() if isinstance(c, str) else c


def _offsets(counts: DataFrame, order: Sequence[str], count_col: str) -> DataFrame:
    """Exclusive running sum of ``count_col`` in ``order``; the input is small."""
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_off", F.coalesce(F.sum(count_col).over(w), F.lit(0)))


def dense_positions(df: DataFrame, order: Sequence[ColumnOrName], within: Sequence[str] = (),
                    pos_col: str = "pos", size_col: str | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """Add a 0-based dense position in ``order`` (restarting in each ``within`` group).

    ``order`` must be total (unique per row within a group) for positions to
    be reproducible; columns given by name sort ascending with NULLs last.
    With ``size_col`` each row also gets its group's row count.

    The sorted rows are checkpointed: Spark samples the limits of range partitions
    anew for each read, so row counts and rows must come from one and the same sort.
    """
    sort = [F.col(k).asc_nulls_last() for k in within] + [_sort_col(c) for c in order]
    dealt = df.repartitionByRange(num_partitions, *sort) if num_partitions else df.repartitionByRange(*sort)
    tagged = cut_lineage(dealt.sortWithinPartitions(*sort)
                         .withColumn("_rid", F.monotonically_increasing_id())
                         .withColumn("_part", F.shiftright(F.col("_rid"), 33)))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = _offsets(counts, ["_part"], "_cnt").select("_part", "_off")
    # one row per shuffle partition: bounded by the partition count
    placed = (tagged.join(F.broadcast(offsets), "_part")
              .withColumn("_gpos", F.col("_off") + F.col("_rid").bitwiseAND(F.lit(_LOW_BITS)))
              .drop("_rid", "_part", "_off"))
    if not within:
        out = placed.withColumnRenamed("_gpos", pos_col)
        if size_col:
            total = df.agg(F.count(F.lit(1))).scalar()
            out = out.withColumn(size_col, total)
        return out
    starts = placed.groupBy(*within).agg(F.min("_gpos").alias("_start"), F.count(F.lit(1)).alias("_gn"))
    renamed = starts.select(*[F.col(k).alias(f"_w{i}") for i, k in enumerate(within)], "_start", "_gn")
    cond = [placed[k].eqNullSafe(renamed[f"_w{i}"]) for i, k in enumerate(within)]
    joined = placed.join(renamed, cond, "inner")
    out = joined.withColumn(pos_col, F.col("_gpos") - F.col("_start"))
    if size_col:
        out = out.withColumn(size_col, F.col("_gn"))
    return out.drop("_gpos", "_start", "_gn", *[f"_w{i}" for i in range(len(within))])


def file_order_positions(df: DataFrame, pos_col: str = "pos") -> DataFrame:
    """0-based position of each row in stored (file) order, for a file scan.

    Order is (file path, split start, row inside split).  The split of a row
    and its index inside the split come from the scan itself, so the data is
    never shuffled; only one small row per file split is aggregated and
    broadcast back.  The result does not depend on how files are split.
    """
    tagged = (df.withColumn("_file", F.col("_metadata.file_path"))
              .withColumn("_block", F.col("_metadata.file_block_start"))
              .withColumn("_rid", F.monotonically_increasing_id()))
    splits = tagged.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_rid").alias("_first"))
    offsets = _offsets(splits, ["_file", "_block"], "_cnt").select("_file", "_block", "_first", "_off")
    # one row per file split: bounded by input bytes / split size
    return (tagged.join(F.broadcast(offsets), ["_file", "_block"])
            .withColumn(pos_col, F.col("_off") + F.col("_rid") - F.col("_first"))
            .drop("_file", "_block", "_rid", "_first", "_off", "_cnt"))


def sort_rows(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Global sort (range exchange, then external sort per partition)."""
    return df.orderBy(*[_sort_col(c) for c in order])


def rank_rows(df: DataFrame, order: Sequence[ColumnOrName], rank_col: str = "rank") -> DataFrame:
    """1-based position in a total order, as a column (so results stay checkable
    without relying on row order)."""
    out = dense_positions(df, order, pos_col="_p")
    return out.withColumn(rank_col, F.col("_p") + 1).drop("_p")


def head_rows(df: DataFrame, order: Sequence[ColumnOrName], n: int = 5) -> DataFrame:
    """First n rows in ``order``; planned as a take-ordered, no full sort."""
    return df.orderBy(*[_sort_col(c) for c in order]).limit(n)


def tail_rows(df: DataFrame, order: Sequence[ColumnOrName], n: int = 5) -> DataFrame:
    """Last n rows in ``order``, returned in that order."""
    rev = [(_sort_col(c) if not isinstance(c, str) else F.col(c).desc_nulls_first()) for c in order]
    return df.orderBy(*rev).limit(n)


def top_n_per_group(df: DataFrame, by: Sequence[ColumnOrName], order: Sequence[ColumnOrName], n: int,
                    rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group in ``order`` (whole rows).

    ``row_number() <= n`` becomes a window group limit: each map task keeps
    at most ``n`` rows per group before the shuffle, so a huge group costs
    no more than a small one.
    """
    w = Window.partitionBy(*[col_of(b) for b in by]).orderBy(*[_sort_col(c) for c in order])
    name = rank_col or "_rn"
    out = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)
    if rank_col is None:
        out = out.drop(name)
    else:
        out = out.withColumn(rank_col, F.col(rank_col).cast("int"))
    return out


__all__ = [
    "dense_positions", "file_order_positions", "sort_rows", "rank_rows", "head_rows",
    "tail_rows", "top_n_per_group",
]


def _reverse(c: ColumnOrName) -> Column:
    if isinstance(c, str):
        return F.col(c).desc_nulls_first()
    raise TypeError("reverse ordering needs column names (ascending, NULLs last)")


def positions_per_group(df: DataFrame, by: Sequence[str], order: Sequence[str],
                        positions: Sequence[int] = (), slices: Sequence[tuple[int, int]] = (),
                        last: int = 0, pos_col: str = "pos") -> DataFrame:
    """Rows at chosen positions of each group's series, without ranking whole groups.

    ``positions`` and half-open ``slices`` count from the start; ``last``
    takes that many positions from the end.  Leading positions come from a
    window group limit (each task keeps only the first rows of each group);
    trailing ones from the reversed order plus each group's row count, which
    is a partial aggregate.  A position chosen twice appears once.
    """
    wanted = F.lit(False)
    head_limit = 0
    if positions:
        wanted = wanted | F.col(pos_col).isin([int(p) for p in positions])
        head_limit = max(head_limit, max(positions) + 1)
    for a, b in slices:
        wanted = wanted | ((F.col(pos_col) >= a) & (F.col(pos_col) < b))
        head_limit = max(head_limit, b)
    parts = []
    if head_limit:
        head = top_n_per_group(df, by, order, head_limit, rank_col="_rn")
        parts.append(head.withColumn(pos_col, (F.col("_rn") - 1).cast("long")).drop("_rn")
                     .filter(wanted))
    if last:
        parts.append(tail_per_group(df, by, order, last, pos_col))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates([*by, pos_col])


def tail_per_group(df: DataFrame, by: Sequence[str], order: Sequence[str], n: int,
                   pos_col: str = "pos") -> DataFrame:
    """The last ``n`` rows of each group in ``order``, with their positions."""
    w = Window.partitionBy(*by).orderBy(*[_reverse(c) for c in order])
    tail = df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    j = tail.join(sizes, [tail[b].eqNullSafe(sizes[b]) for b in by], "inner")
    j = j.select(*[tail[c] for c in tail.columns], sizes["_n"])
    return j.withColumn(pos_col, F.col("_n") - F.col("_rn")).drop("_rn", "_n")


__all__ += ["positions_per_group", "tail_per_group"]
