"""Corpus operators against brute force and on rows made up for the tests."""

import json
import random

import pytest
from pyspark.sql import functions as F

from quern.llm import decontaminate, jobs, language_id, simhash, toxicity
from quern.llm.html_text import extract_text, layout, parse
from quern.llm.jaccard_join import similar_documents
from quern.llm.license_scan import scan_licenses
from quern.llm.mixing import budgets, mix_sources
from quern.llm.secret_scan import mask_secrets
from quern.llm.tool_calls import link_tool_calls

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd_docs(spark):
    return _docs(spark, [None, "", " \n", "one", "one", "word " * 30_000, "!!! 123"])


def _components(texts, size, percent):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        grams = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)}
        sets.append(grams - {()})
    low = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    low[i] = low[j] = min(low[i], low[j])
    return low


def test_similar_documents_match_brute_force(spark):
    pick = random.Random(5)
    texts = []
    for _ in range(12):  # chains of copies that drift away from the first text
        words = [f"w{pick.randrange(500)}" for _ in range(60)]
        for _ in range(8):
            texts.append(" ".join(words))
            words[pick.randrange(60)] = f"new{pick.random()}"
    texts += [None, "", "one two", "One  TWO", "three"]
    rows = similar_documents(_docs(spark, texts), 4, 85).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(_components(texts, 4, 85)))


def test_odd_texts_never_fail(spark, odd_docs):
    n = odd_docs.count()
    assert similar_documents(odd_docs).count() == n
    assert simhash.fingerprint_documents(odd_docs).count() == n
    assert language_id.identify_languages(odd_docs, odd_docs.limit(0)).where("lang_pred = 'und'").count() == n
    assert toxicity.score_toxicity(odd_docs, None).count() == n
    assert mask_secrets(odd_docs).count() == n
    assert scan_licenses(odd_docs).where("license is null").count() == n
    assert mix_sources(odd_docs, 1.0).select(F.sum("tokens")).first()[0] == 30_004


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    assert similar_documents(none).isEmpty()
    assert simhash.fingerprint_documents(none).isEmpty()
    assert mix_sources(none).isEmpty()
    assert mask_secrets(none).isEmpty()
    assert decontaminate.find_benchmark_items(odd_docs, none.selectExpr("doc_id as item_id", "text")).isEmpty()


def test_levenshtein_look_up():
    trie = toxicity.build_trie(["idiot", "moron", "morons"])
    assert toxicity.terms_within("idoit", trie) == []
    assert toxicity.terms_within("idiott", trie) == ["idiot"]
    assert toxicity.terms_within("moron", trie) == ["moron", "morons"]


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = jobs.document_toxicity(spark, folder).join(labels, "doc_id").where("held_out")
    assert judged.select(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.97
    langs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    judged = jobs.document_languages(spark, folder).join(langs, "doc_id").where("held_out")
    assert judged.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


def test_benchmark_items_are_found_copied_and_reworded(spark):
    pick = random.Random(2)
    text = lambda n: " ".join("".join(pick.choices("abcdefgh", k=6)) for _ in range(n))
    items = [text(40) for _ in range(10)]
    reworded = items[1].split()
    reworded[5:9] = ["other", "words"]
    docs = _docs(spark, [text(100) + " " + items[0] + " " + text(50), text(80) + " " + " ".join(reworded), text(200), None])
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_benchmark_items(docs, bench).collect()} == {(0, 0), (1, 1)}


def test_benchmark_axes_are_fitted_on_every_document(spark, monkeypatch):
    fitted, fit = [], decontaminate.latent_axes
    monkeypatch.setattr(decontaminate, "latent_axes", lambda texts, *rest: fitted.append(texts.count()) or fit(texts, *rest))
    docs = spark.range(5_000).selectExpr("id as doc_id", "concat('some words and ', repeat('x', int(id % 50))) as text")
    decontaminate.find_benchmark_items(docs, spark.createDataFrame([(1, "some other words")], "item_id long, text string"))
    assert fitted == [5_001]


def test_budgets_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", "1", 10), ("a", "x", "2", 1000), ("a", "y", "3", 1000), ("b", "z", "4", 1000)],
                                   "domain string, lang string, source string, tokens long")
    got = {r.source: r.budget for r in budgets(leaves, 800, {}, 1).collect()}
    assert got == {"1": 10, "2": 190, "3": 200, "4": 400}


def test_secrets_are_masked_and_others_stay(spark):
    # Keys and numbers made up for the test.
    pick = random.Random(1)
    keys = ["".join(pick.choices("0123456789abcdef", k=40)) for _ in range(20)]
    texts = [f'the token = "{k}" is here' for k in keys] + [f"order {pick.randrange(10**15, 10**16)} was sent" for _ in range(20)]
    masked = [r.text for r in mask_secrets(_docs(spark, texts)).orderBy("doc_id").collect()]
    assert masked == ['the token = "[SECRET]" is here'] * 20 + texts[20:]


def test_license_rules(spark):
    docs = _docs(spark, ["Text.\nLicensed under the Apache License, Version 2.0.", "Released under the MIT License.", "No rule. At all.",
                         "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0."])
    assert [r.license for r in scan_licenses(docs).orderBy("doc_id").collect()] == ["Apache-2.0", "MIT", None, "GPL-3.0", "CC-BY-NC-4.0"]


def test_page_layout(spark):
    page = ("<head><title>no</title><style>p{}</style></head><p>One <b>two</b><p>Three<ul><li>a<li>b</ul>"
            "<table><tr><td>x<td>long<tr><td>yyy<td>z</table><div hidden>no</div><span style='display: none'>no</span>&amp; end")
    assert layout(parse(page)) == "One two\n\nThree\n\n- a\n- b\n\nx    long\nyyy  z\n\n& end"
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<div>" * 3000 + "deep")], "page_id long, html string")
    assert [r.text for r in extract_text(pages).orderBy("page_id").collect()] == [None, "", "deep"]


def test_tool_calls_are_ordered_and_validated(spark):
    # Calls made up for the test: b needs a, c and d need each other.
    ref = lambda name: json.dumps({"q": {"$ref": name}})
    calls = spark.createDataFrame([(1, "b", 0, "f", ref("a")), (1, "a", 1, "f", '{"q": "x"}'), (1, "c", 2, "f", ref("d")),
                                   (1, "d", 3, "f", ref("c")), (1, "e", 4, "f", '{"q": 1}'), (1, "g", 5, "f", None)],
                                  "conv_id long, call_id string, turn long, name string, arguments string")
    results = spark.createDataFrame([(1, "a", "found")], "conv_id long, call_id string, content string")
    schema = {"f": {"type": "object", "properties": {"q": {"type": "string"}}}}
    got = {r.call_id: r for r in link_tool_calls(calls, results, schema).collect()}
    assert {k: r.step for k, r in got.items()} == {"a": 0, "b": 1, "c": None, "d": None, "e": 0, "g": 0}
    assert {k for k, r in got.items() if not r.valid} == {"e", "g"}
    assert got["a"].message == '{"arguments":{"q":"x"},"id":"a","name":"f","result":"found"}'
