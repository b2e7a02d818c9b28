"""A large group of edited copies: components equal brute force, and few pairs are left to compare."""

from __future__ import annotations

import random

from quern.llm import jaccard_join


def test_pairs_do_not_grow_with_the_square(spark, monkeypatch):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(400):
        own = list(words)
        for k in range(rng.randrange(9)):
            own[rng.randrange(150)] = f"e{i}x{k}"
        texts.append(own)
    sets = [{tuple(t[k:k + 4]) for k in range(147)} for t in texts]
    roots = list(range(400))
    for a in range(400):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((roots[a], roots[b]))
                roots = [low if r == high else r for r in roots]
    pairs, original = [], jaccard_join._candidates

    def counted(nodes, percent):
        found = original(nodes, percent)
        pairs.append(found.count())
        return found

    monkeypatch.setattr(jaccard_join, "_candidates", counted)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(8)
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_documents(docs, 4, 85).collect()}
    assert [found[i] for i in range(400)] == roots
    assert pairs[0] < 4000
