"""Mixing of sources to target weights, through a tree of domains, languages and sources.

A token budget flows from the root to the leaves by the weights of their branches.  A
branch that has too little text gives what it lacks to its siblings; only when they have
none left either does it go one level up.  Each leaf then takes the first tokens of its
documents in a seeded order, and starts over in a new order when one epoch is not enough.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quern.session import cut_lineage

LEVELS = ("domain", "lang", "source")
LONG_WORDS = 500
# Documents of a leaf are counted in ranges of the seeded order, so that no leaf is sorted as a whole.
RANGES = 4096


def count_tokens(text: Column) -> Column:
    """Number of words; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def length_domain(tokens: Column) -> Column:
    """Long or short form, by the number of tokens."""
    return F.when(tokens >= LONG_WORDS, "long").otherwise("short")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    """Weight of a branch among its siblings; 1 where none is given."""
    given = weights.get(level, {})
    value = F.lit(1.0)
    for name, weight in given.items():
        value = F.when(F.col(level) == name, F.lit(float(weight))).otherwise(value)
    return value


def _share_out(nodes: DataFrame, parents: Sequence[str]) -> DataFrame:
    """Split each parent's ``budget`` among its rows by ``weight``, none above its ``capacity``.

    Branches with the least capacity for their weight are filled first; what they
    cannot take raises the share of the others.
    """
    order = Window.partitionBy(*parents).orderBy(F.col("capacity") / F.col("weight"), *nodes.columns[:3])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0))) / F.sum("weight").over(after)
    # From the first branch that can take its whole share on, the level only falls: the highest one is right.
    return (nodes.withColumn("level", level)
            .withColumn("full", F.col("capacity") <= F.col("level") * F.col("weight"))
            .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(Window.partitionBy(*parents)))
            .withColumn("budget", F.when(F.col("full"), F.col("capacity")).otherwise(F.col("level") * F.col("weight")))
            .drop("level", "full"))


def budgets(leaves: DataFrame, total: float, weights: Mapping[str, Mapping[str, float]], max_epochs: int,
            levels: Sequence[str] = LEVELS) -> DataFrame:
    """Token budget of every leaf.  ``leaves`` has ``levels`` and ``tokens``."""
    leaves = leaves.withColumn("capacity", F.col("tokens") * F.lit(float(max_epochs)))
    above = None
    for depth in range(1, len(levels) + 1):
        path = list(levels[:depth])
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity")).withColumn(
            "weight", _weight(path[-1], weights)).where("weight > 0 and capacity > 0")
        nodes = (nodes.withColumn("budget", F.lit(float(total))) if above is None
                 else nodes.join(above, path[:-1]))
        above = _share_out(nodes, path[:-1]).select(*path, "budget")
    return above.withColumn("budget", F.floor(F.col("budget") + 1e-6).cast("long"))


def mix_sources(docs: DataFrame, share: float = 0.5, weights: Mapping[str, Mapping[str, float]] | None = None,
                max_epochs: int = 4, seed: int = 17) -> DataFrame:
    """Documents of the mixture: every column of ``docs`` with ``epoch`` (from 0) and ``tokens`` taken.

    The budget is ``share`` of all tokens.  ``weights`` gives a weight per level and branch,
    1 where it has none and 0 to leave a branch out.  No document is taken more than
    ``max_epochs`` times.  The document at which a leaf's budget ends gives only its first
    ``tokens`` words.  Missing and empty texts have no tokens and are not taken.  Missing
    levels form a branch of their own, named ``unknown``.  Rows that repeat a doc_id stand at
    the same place of the order and share what is left there.  Columns named ``epoch`` or
    ``tokens`` are replaced.
    """
    names = [c for c in docs.columns if c not in ("epoch", "tokens")]
    size = count_tokens(F.col("text"))
    leaf = [length_domain(size).alias("_domain"), F.coalesce("lang", F.lit("unknown")).alias("_lang"),
            F.coalesce("source", F.lit("unknown")).alias("_source")]
    path = ["_domain", "_lang", "_source"]
    place = F.xxhash64(F.lit(seed), F.col("epoch"), F.col("doc_id"))
    narrow = cut_lineage(docs.select("doc_id", size.alias("tokens"), *leaf).where("tokens > 0"))

    leaves = narrow.groupBy(*path).agg(F.sum("tokens").alias("tokens"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    named = {f"_{level}": given for level, given in (weights or {}).items()}
    plan = budgets(leaves, share * total, named, max_epochs, path).join(leaves, path).select(
        *path, F.expr("budget div tokens").cast("int").alias("epoch"), F.expr("budget % tokens").alias("rest"))
    plan = cut_lineage(plan)

    # The last epoch of each leaf ends at one place of its order: first the range, then the place in it.
    placed = narrow.join(plan, path).withColumn("place", place).withColumn("range", F.expr(f"pmod(place, {RANGES})"))
    in_order = Window.partitionBy(*path).orderBy("range")
    ranges = (placed.groupBy(*path, "range").agg(F.sum("tokens").alias("n"), F.first("rest").alias("rest"))
              .withColumn("past", F.sum("n").over(in_order) - F.col("n")).where("past <= rest and past + n > rest")
              .select(*path, F.col("range").alias("last"), "past"))
    ends = (placed.join(ranges, path).where("range = last").groupBy(*path, "place", "rest", "past", "last")
            .agg(F.sum("tokens").alias("n"), F.count("*").alias("rows"))
            .withColumn("past", F.col("past") + F.sum("n").over(Window.partitionBy(*path).orderBy("place")) - F.col("n"))
            .where("past <= rest and past + n > rest")
            .select(*path, "last", F.col("place").alias("end"), F.expr("(rest - past) div rows").alias("left")))
    plan = cut_lineage(plan.join(ends, path, "left"))

    taken = (docs.select(*names, size.alias("_size"), *leaf).where("_size > 0").join(plan.select(
        *path, *[F.col(name).alias(f"_{new}") for name, new in (("epoch", "whole"), ("last", "last"), ("end", "end"), ("left", "left"))]), path)
             .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_whole"))))
             .withColumn("_place", place).withColumn("_range", F.expr(f"pmod(_place, {RANGES})"))
             .withColumn("tokens", F.expr("""
                 case when epoch < _whole or _range < _last or _range = _last and _place < _end then _size
                      when _place = _end then least(_size, _left) else 0 end""")))
    return taken.where("tokens > 0").select(*names, "epoch", "tokens")
