"""Near duplicates among rows without ids or with the same one, and in groups larger than a task."""

from __future__ import annotations

import random

from quern.llm import jaccard_join
from quern.llm.jobs import drop_near_duplicates


def test_rows_are_judged_by_their_texts(spark):
    pick = random.Random(6)
    a, b, c, d, e = (" ".join(f"w{pick.randrange(10_000)}" for _ in range(100)) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (3, a), (2, a + " end"), (7, c), (7, d), (8, e), (8, e), (8, e + " end"),
            (None, None), (None, None), (9, ""), (10, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((tuple(r) for r in drop_near_duplicates(spark, docs, "").collect()), key=repr)
    assert [r for r in kept if r[0] != 8] == sorted(
        [(2, a + " end"), (None, b), (7, c), (7, d), (None, None), (None, None), (9, ""), (10, "")], key=repr)
    assert len([r for r in kept if r[0] == 8]) == 1


def test_a_group_spread_over_many_tasks_stays_together(spark, monkeypatch):
    # Copies of one text, each with another last word.  Parts that are left apart have to be compared pair by pair.
    pick = random.Random(4)
    words = " ".join(f"w{pick.randrange(10_000)}" for _ in range(1000))
    rows = [(i, f"{words} x{i}") for i in range(100)]
    parts, candidates = [], jaccard_join._candidates

    def count_parts(nodes, percent):
        parts.append(nodes.select("part").distinct().count())
        return candidates(nodes, percent)

    monkeypatch.setattr(jaccard_join, "_candidates", count_parts)
    settings = {"spark.sql.shuffle.partitions": "8", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {r.component_id for r in found} == {0} and len(found) == 100
    assert parts == [1]
