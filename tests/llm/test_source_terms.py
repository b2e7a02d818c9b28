"""Source comparison against a plain Python version of its definition."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from quern.llm.source_terms import compare_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "text string, lang string, source string, rank int, share long"


def expected(rows, least, top):
    uses, documents = defaultdict(Counter), defaultdict(Counter)
    groups = defaultdict(set)
    for text, lang, source, *_ in rows:
        text, lang, source = text or "", lang or "", source or ""
        groups[lang].add(source)
        terms = TERM.findall("".join(c.lower() if c < "\x80" else c for c in text))
        uses[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        whole = sum((uses[lang, s] for s in sources), Counter())

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p, usual = {s: shares(uses[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o.encode()) for o in sources - {s}]
            terms = [(-((p[s][t] - usual[t]) ** 2 // (p[s][t] + usual[t])), t.encode())
                     for t in kept if uses[lang, s][t] and p[s][t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


# Texts made up for the test.
ROWS = [
    ("Apple apple pear", "en", "a", 1, 1), ("apple, Plum! plum", "en", "a", 2, 2), ("pear pear_pear", "en", "b", 3, 3),
    ("plum É é apple", "en", "b", 4, 4), ("plum É", "en", None, 5, 5), (None, "en", "empty", 6, 6), ("123 ...", "en", "c", 7, 7),
    ("seul", "fr", "a", 8, 8), ("seul\x00mot", None, "a", 9, 9), ("seul", None, "b", 9, 9), ("Apple apple pear", "en", "a", 1, 1),
]


def test_equals_plain_version(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    for least, top in ((2, 10), (1, 1)):
        found = compare_sources(docs.repartition(3), least, top)
        assert sorted(map(tuple, found.collect())) == expected(ROWS, least, top)


def test_no_rows(spark):
    assert compare_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    rows = [tuple(r) for r in docs.select("text", "lang", "source").collect()]
    assert sorted(map(tuple, compare_sources(docs).collect())) == expected(rows, 10, 10)
