"""SimHash fingerprints of documents, and the search for near fingerprints.

Every term of a text (a word) votes with its weight for or against each bit of the
fingerprint, so texts with many terms in common get fingerprints that differ in few
bits.  Near fingerprints are found through tables keyed by their blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quern.llm.hashing import blocks, mix64, seed, word_hashes

BITS = 128
# Nearly all copies with one word in twenty replaced differ in at most this many bits; unrelated texts differ in 64 on average.
RADIUS = 23
# Blocks of a fingerprint, each the key of a table.
TABLES = 8


def fingerprints(texts: Sequence[str | None]) -> np.ndarray:
    """One row of ``BITS / 8`` bytes per text; all zero for a text without words."""
    out = np.zeros((len(texts), BITS // 8), np.uint8)
    for start, raws in blocks(texts):
        words, firsts = word_hashes(raws)
        for i in range(len(raws)):
            own = words[firsts[i]:firsts[i + 1]]
            if not len(own):
                continue
            terms, counts = np.unique(own, return_counts=True)
            votes = np.zeros(BITS)
            for a in range(0, len(terms), 8192):
                part = terms[a:a + 8192]
                codes = np.stack([mix64(part ^ seed(40 + k)) for k in range(BITS // 64)], axis=1)
                signs = np.unpackbits(codes.view(np.uint8).reshape(len(part), -1), axis=1).astype(np.float32)
                weights = 1 + np.log(counts[a:a + 8192]).astype(np.float32)
                votes += weights @ signs - weights.sum() / 2
            out[start + i] = np.packbits(votes > 0)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bits, row by row."""
    return 1 - np.unpackbits(a ^ b, axis=1).sum(axis=1) / BITS


def _pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fingerprints of each text and of its edited text, from rows in order."""
    last = None
    for batch in batches:
        done = []
        for row in batch.itertuples(index=False):
            text = row.text if isinstance(row.text, str) else ""
            if last is not None and last[1] == row.block:
                done.append((last[0], last[2], text))
            last = None if row.extra else (row.doc_id, row.block, text)
        if not done:
            continue
        ids, texts, following = zip(*done, strict=True)
        edited = [a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in zip(texts, following, strict=True)]
        own, other, after = fingerprints(texts), fingerprints(edited), fingerprints(following)
        yield pd.DataFrame({
            "doc_id": pd.array(list(ids), "Int64"), "n_chars": [len(t) for t in texts],
            "edited_sha256": [hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in edited],
            "fingerprint": [f.tobytes().hex() for f in own], "edited_fingerprint": [f.tobytes().hex() for f in other],
            "near_edited": likeness(own, other), "near_next": likeness(own, after)})


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint of every text and of an edited copy of it, for every row of ``docs``.

    In the edited copy the last half of the characters is replaced by the first as
    many of the next document, in descending order of doc_id; the highest id follows
    the lowest.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint`` (hexadecimal), ``near_edited`` and ``near_next`` (share of
    bits in common with the edited copy and with the next document).

    A missing text counts as empty; texts without words have a fingerprint of zeros.
    Rows that repeat a doc_id are ordered by their text.  Rows without a doc_id come last.

    Texts are shuffled once.  They are dealt into blocks of neighbouring ids, and the
    first row of each block is also sent to the end of the block before it.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    count = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = docs.approxQuantile("doc_id", [k / count for k in range(1, count)], 0.1 / count)
    cuts = F.array(*[F.lit(int(c)) for c in sorted(set(cuts), reverse=True)] or [F.lit(0)])
    block = F.coalesce(F.size(F.filter(cuts, lambda c: F.col("doc_id") < c)), F.lit(count))
    placed = docs.withColumn("block", block)
    heads = [(b, top) for b, top in sorted(placed.groupBy("block").agg(F.max("doc_id")).collect())]
    before = [b for b, _ in heads[-1:] + heads[:-1]]
    firsts = spark.createDataFrame([(top, b) for (_, top), b in zip(heads, before, strict=True)], "doc_id long, block int")
    extra = docs.join(F.broadcast(firsts), F.coalesce(docs.doc_id, F.lit(-1)) == F.coalesce(firsts.doc_id, F.lit(-1)))
    return (placed.withColumn("extra", F.lit(False))
            .union(extra.select(docs.doc_id, docs.text, "block", F.lit(True)))
            .repartitionById(count, F.col("block"))
            .sortWithinPartitions("block", "extra", F.desc_nulls_last("doc_id"), "text")
            .mapInPandas(_pairs, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                 "edited_fingerprint string, near_edited double, near_next double"))


def _differing(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _blocks(fingerprint: str = "fingerprint") -> list[Column]:
    """The fingerprint cut into ``TABLES`` whole numbers."""
    digits = BITS // TABLES // 4
    return [F.conv(F.substring(fingerprint, 1 + k * digits, digits), 16, 10).cast("int").alias(f"b{k}") for k in range(TABLES)]


def count_near(fingerprint: DataFrame, queries: DataFrame) -> DataFrame:
    """Number of rows whose fingerprint lies within ``RADIUS`` bits, for each fingerprint in ``queries``
    (``fingerprint``, ``n_near``).  Rows without a fingerprint count nowhere.

    There is a table for each block of the fingerprint, keyed by that block.  Two fingerprints
    within the radius have a block with at most ``RADIUS // TABLES`` different bits, so looking up
    all keys that near in every table misses none.  A pair counts in the first such table only.
    Fingerprints are first made distinct, so copies are looked up once and add to a count.
    """
    flips = RADIUS // TABLES
    width = BITS // TABLES
    masks = [sum(1 << bit for bit in bits) for k in range(flips + 1) for bits in combinations(range(width), k)]
    names = [f"b{k}" for k in range(TABLES)]

    held = fingerprint.where("fingerprint is not null").groupBy("fingerprint").agg(F.count("*").alias("n")).select("n", *_blocks())
    tables = held.select("*", F.posexplode(F.array(*names)).alias("table", "key"))
    asked = (queries.where("fingerprint is not null").select("fingerprint").distinct()
             .select("fingerprint", *[c.alias(f"q{k}") for k, c in enumerate(_blocks())]))
    probes = (asked.select("*", F.posexplode(F.array(*[f"q{k}" for k in range(TABLES)])).alias("table", "own"))
              .select("*", F.explode(F.lit(masks)).alias("mask"))
              .withColumn("key", F.col("own").bitwiseXOR(F.col("mask"))).drop("own", "mask"))
    apart = [_differing(F.col(f"b{k}"), F.col(f"q{k}")) for k in range(TABLES)]
    first = F.coalesce(*[F.when(bits <= flips, F.lit(k)) for k, bits in enumerate(apart)])
    # Look-ups compress well, so Spark would take them for small and broadcast them.
    return (tables.join(probes.hint("merge"), ["table", "key"]).where((sum(apart[1:], apart[0]) <= RADIUS) & (first == F.col("table")))
            .groupBy("fingerprint").agg(F.sum("n").alias("n_near")))
