"""Spelling groups against a comparison of all words with all others."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quern.llm import spelling
from quern.llm.spelling import count_words, group_spellings


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words):
    forms, out = {}, []
    for word, n in words.items():
        found = sorted((-m, other) for other, m in words.items() if near(word, other))
        forms[word] = found[0][1] if found and -found[0][0] >= 5 * n else None, len(found)
    for word, (form, n_near) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        out.append((word, form, root, words[word], n_near, words[form] if form else None))
    return sorted(out, key=str)


@pytest.mark.parametrize("cell_words", [10_000, 40])
def test_equals_brute_force(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    rng = random.Random(3)
    words = {"".join(rng.choices("abé一", k=rng.randint(5, 9))): rng.choice([5, 6, 30, 40, 200, 2000]) for _ in range(900)}
    words |= {"alone" * 3: 7, "\U0001f600" * 6: 7}
    frame = spark.createDataFrame(list(words.items()), "word string, n long").repartition(3)
    assert sorted(map(tuple, group_spellings(frame).collect()), key=str) == expected(words)


def test_one_edit_at_each_place():
    rows = spelling.letters_of(np.array(["abcdef"] * 3))
    assert spelling.one_edit(rows, spelling.letters_of(np.array(["xabcdef", "abcxdef", "abcdefx"]))).all()
    assert not spelling.one_edit(rows, spelling.letters_of(np.array(["xbcdefa", "bacdefx", "fedcbaa"]))).any()


def test_count_words(spark):
    # Texts made up for the test.
    docs = spark.createDataFrame([("Straße straßEĀstraße STRASSE",), (None,), ("",), ("naïve-Naïve na_ïve",)], "text string")
    assert {r.word: r.n for r in count_words(docs, 2, 1).collect()} == {"straße": 3, "strasse": 1, "naïve": 2, "na": 1, "ïve": 1}


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([(None, 5)], "word string, n long")).count() == 0
