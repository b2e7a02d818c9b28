"""Benchmark items with some of their words replaced, and odd rows beside them."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

from quern.llm.decontaminate import _number_words, _runs, common_subsequence, find_benchmark_items


def test_a_fifth_of_the_words_may_be_replaced(spark):
    # Words and texts made up for the test; a few words are frequent, as in prose.
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(2_000)]
    text = lambda n: pick.choices(words, [1 / (k + 5) for k in range(len(words))], k=n)
    items = [text(pick.randint(25, 60)) for _ in range(60)]
    reworded = [[w if pick.random() > 0.2 else text(1)[0] for w in item] for item in items]
    docs = [" ".join(text(pick.randint(0, 200)) + item + text(80)) for item in reworded]
    docs += [" ".join(text(300)) for _ in range(300)] + ["", None]
    found = find_benchmark_items(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
        spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert pairs <= {(k, k) for k in range(60)}
    assert len(pairs) >= 54


def test_numbered_texts_come_back_whole():
    terms = np.arange(10, dtype=np.uint64)
    batch = pd.DataFrame({"doc_id": [1, None, 3], "text": ["one two three", None, "four " * 300_000]})
    numbered = next(_number_words(iter([batch]), terms))
    runs = list(_runs(numbered["words"], len(terms)))
    assert [start for start, _, _ in runs] == [0, 2]
    assert [np.diff(firsts).tolist() for _, _, firsts in runs] == [[3, 0], [300_000]]


def test_common_subsequence_equals_the_table_of_all_prefixes():
    pick = np.random.default_rng(4)
    for _ in range(50):
        a, b = pick.integers(0, 6, pick.integers(1, 90)), pick.integers(0, 6, pick.integers(0, 90))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert common_subsequence(a, b) == table[-1, -1]
