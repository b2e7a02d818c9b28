"""Edited copies take the start of the next document, whatever task holds it."""

from __future__ import annotations

import hashlib

from quern.llm.simhash import fingerprint_documents


def test_edited_texts_equal_brute_force(spark):
    texts = {i * 7: " ".join(f"word{(i * k) % 11}" for k in range(i % 9)) for i in range(60)} | {5: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    order = sorted(texts, reverse=True)
    assert len(got) == len(texts)
    for own, after in zip(order, order[1:] + order[:1], strict=True):
        a, b = texts[own] or "", texts[after] or ""
        half = len(a) // 2
        assert got[own].edited_sha256 == hashlib.sha256((a[:len(a) - half] + b[:half]).encode()).hexdigest()
        assert got[own].n_chars == len(a)
