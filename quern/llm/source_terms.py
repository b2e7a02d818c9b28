"""How the sources of each language differ in their use of words.

Texts are split by translating bytes: one pass lowers letters and blanks whatever
separates terms, and a split on blanks does the rest.  Terms are runs of letters,
where every character outside ASCII counts as a letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quern.session import cut_lineage

# Blank for every ASCII character that is no letter, a small letter for a capital one.
TERM_BYTES = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256))

# Terms that a task gathers before it passes their counts on.
HELD_TERMS = 300_000


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and occurrences of each term by language and source, added up while memory allows."""
    documents: dict[tuple[str, str], Counter] = {}
    uses: dict[tuple[str, str], Counter] = {}

    def gathered() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in uses.items():
            held = documents[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array([source] * len(found), pa.string()),
                 pa.array(found.keys(), pa.binary()), pa.array([held[t] for t in found], pa.int64()),
                 pa.array(found.values(), pa.int64())], ["lang", "source", "term", "documents", "uses"])
        documents.clear()
        uses.clear()

    for batch in batches:
        for text, lang, source in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found = Counter(text.translate(TERM_BYTES).split())
            documents.setdefault((lang, source), Counter()).update(found.keys())
            uses.setdefault((lang, source), Counter()).update(found)
            if sum(map(len, uses.values())) > HELD_TERMS:
                yield from gathered()
    yield from gathered()


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Divergence of every two sources of a language, added up over the terms of a batch."""
    for batch in batches:
        langs, shares = batch.column("lang").to_pylist(), batch.column("share")
        starts = np.flatnonzero([a != b for a, b in zip(langs, [None, *langs], strict=False)])
        for start, end in zip(starts, [*starts[1:], len(langs)], strict=True):
            table = shares.slice(start, end - start).flatten().to_numpy().reshape(end - start, -1)
            for i in range(table.shape[1]):
                sums = _divergence(table[:, i:i + 1], table).sum(axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([langs[start]] * len(sums)), pa.array([i] * len(sums), pa.int32()),
                     pa.array(range(len(sums)), pa.int32()), pa.array(sums)], ["lang", "a", "b", "value"])


# Share of a term in billionths, smoothed.  Decimals keep it exact for counts of any size.
SHARE = "1 + (cast({uses} as decimal(20,0)) + 2) * 1000000000 div (cast({total} as decimal(20,0)) + 2 * terms)"


def compare_sources(docs: DataFrame, min_documents: int = 10, top: int = 10) -> DataFrame:
    """Compare the word use of the sources in each language.

    A language keeps the terms that at least ``min_documents`` of its documents hold.
    In each (language, source) group and each language, a kept term has the share
    ``p = 1 + floor(10^9 * (uses + 2) / (N + 2 V))``, for N uses of V kept terms.  Two
    shares differ by ``floor((p - q)^2 / (p + q))``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Rows of part
    ``pair`` give for each other source of the language (``item``) the differences added up
    over all kept terms.  Rows of part ``term`` give the ``top`` terms that the source uses
    more than its language, by that difference.  Ranks start from 1 in each group and part;
    ties go by ``item``.

    A missing text, language or source counts as ''.  Documents without terms still make
    a group; without kept terms all sources are alike.  Repeated rows count as often as they
    stand there, and other columns are ignored.  The result has a row for every two sources
    of a language, and a row of the work holds one number per source.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counted = docs.select(F.col("text").cast("binary"), "lang", "source").mapInArrow(
        _count_terms, "lang string, source string, term binary, documents long, uses long")
    kept = cut_lineage(
        counted.withColumn("term", F.col("term").cast("string")).repartition("lang", "term")
        .groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("uses").alias("uses"))
        .groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("uses").alias("uses"),
                                     F.map_from_entries(F.collect_list(F.struct("source", "uses"))).alias("by_source"))
        .where(F.col("documents") >= min_documents).drop("documents"))

    # Each language with its groups in the order of their names, and the sizes that shares need.
    found = kept.select("lang", F.explode("by_source").alias("source", "uses")).groupBy("lang", "source").agg(
        F.sum("uses").alias("total"))
    langs = cut_lineage(
        docs.select("lang", "source").distinct().join(found, ["lang", "source"], "left").na.fill(0, ["total"])
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"), F.sum("total").alias("lang_total"))
        .join(kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").na.fill(0, ["terms"]))
    # One row per language with its sources.  The result has the square of their number in rows.
    terms = kept.join(F.broadcast(langs), "lang").select(
        "lang", "term", F.expr(SHARE.format(uses="uses", total="lang_total")).alias("usual"),
        F.expr("transform(sources, s -> named_struct('source', s.source, 'uses', by_source[s.source], 'share', "
               + SHARE.format(uses="coalesce(by_source[s.source], 0)", total="s.total") + "))").alias("shares"))

    sums = (terms.select("lang", "shares.share").mapInArrow(_compare_sources, "lang string, a int, b int, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    numbered = langs.select("lang", F.posexplode("sources.source").alias("a", "source"))
    pairs = (numbered.join(numbered.selectExpr("lang", "a as b", "source as item"), "lang").where("a != b")
             .join(sums, ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    typical = (terms.select("lang", "term", "usual", F.explode("shares").alias("of"))
               .where("of.uses > 0 and of.share > usual")
               .selectExpr("lang", "of.source", "'term' as part", "term as item",
                           "(of.share - usual) * (of.share - usual) div (of.share + usual) as value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .union(typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)))
