"""Toxicity scores from a learned lexicon that also catches misspelled terms.

A trie holds the lexicon.  A Levenshtein automaton for each unusual word of a text
runs through the trie and finds the terms within one edit.  The words around a find
tell whether it is used or quoted, and a small logistic model weighs what was found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.llm.hashing import NON_LETTERS, SPACES, blocks, span_hashes, word_spans

TRAINING_ROWS = 20_000
LEXICON_TERMS = 2_000
FUZZY_LETTERS = 5
# Terms from this length on are found with a digit or sign in place of a letter.
DISGUISED_LETTERS = 4
# Bytes that can stand for a letter at the end of a word; other signs there are punctuation.
WORD_ENDS = ~NON_LETTERS
WORD_ENDS[list(b"0123456789$@")] = True
WINDOW = 6
QUOTES = "\"'“”„«»‘’"
# Words that report what somebody else said, in the languages of the corpus.
REPORTING = frozenset("said says called quoted wrote term word sagte nannte zitat wort dit appelle mot dijo llama palabra".split())


class Lexicon(NamedTuple):
    terms: dict[str, float]
    hashes: np.ndarray  # of the terms, sorted
    halves: dict[tuple[bool, int], np.ndarray]  # hashes of the first and last halves of terms, by length
    gaps: dict[str, str]  # strongest term for each term with one letter replaced by a zero character


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    weights: np.ndarray
    bias: float


def build_trie(terms: Sequence[str]) -> dict:
    """Nested dictionaries by letter; the empty key marks a whole term."""
    trie: dict = {}
    for term in terms:
        node = trie
        for letter in term:
            node = node.setdefault(letter, {})
        node[""] = term
    return trie


def terms_within(word: str, trie: dict, edits: int = 1) -> list[str]:
    """Terms of the trie within so many insertions, deletions or substitutions of ``word``.

    The automaton's state is a place in the word and the number of edits left.  Once none
    is left, only the rest of the word itself can lead to a term.
    """
    found, stack = set(), [(trie, 0, edits)]
    while stack:
        node, at, left = stack.pop()
        if not left:
            for letter in word[at:]:
                node = node.get(letter)
                if node is None:
                    break
            else:
                if "" in node:
                    found.add(node[""])
            continue
        own = word[at:at + 1]
        if own:
            stack.append((node, at + 1, left - 1))
        elif "" in node:
            found.add(node[""])
        for letter, child in node.items():
            if letter == "":
                continue
            stack.append((child, at, left - 1))
            if own:
                stack.append((child, at + 1, left - (letter != own)))
    return sorted(found)


def make_lexicon(terms: dict[str, float]) -> Lexicon:
    def codes(words: list[bytes]) -> np.ndarray:
        data = np.frombuffer(b"".join(words) or b" ", np.uint8)
        ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        return np.unique(span_hashes(data, ends - [len(w) for w in words], ends)) if words else np.empty(0, np.uint64)

    raw = [t.encode() for t in terms]
    halves: dict[tuple[bool, int], list[bytes]] = {}
    for term in raw:
        if len(term) >= FUZZY_LETTERS:
            half = len(term) // 2
            while term[half] & 0xC0 == 0x80:  # inside a letter of several bytes
                half -= 1
            halves.setdefault((True, half), []).append(term[:half])
            halves.setdefault((False, len(term) - half), []).append(term[half:])
    gaps = {f"{t[:i]}\0{t[i + 1:]}": t for t in sorted(terms, key=terms.get) if len(t) >= DISGUISED_LETTERS for i in range(len(t))}
    return Lexicon(terms, codes(raw), {k: codes(v) for k, v in halves.items()}, gaps)


def _among(codes: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(codes), bool)
    return known[np.minimum(np.searchsorted(known, codes), len(known) - 1)] == codes


def _disguised(raws: list[bytes], starts: np.ndarray, found: np.ndarray, lexicon: Lexicon) -> Iterator[tuple[int, str]]:
    """Place and term of each word that is one edit from a term because of a digit or sign in it.

    ``starts`` and ``found`` tell where the runs of letters start and which were found as
    terms.  As terms have only letters, the edit replaces or removes the one other character.
    """
    data, begins, stops, _ = word_spans(raws, SPACES)
    ends = np.flatnonzero(WORD_ENDS[data])
    a, b = np.searchsorted(ends, begins), np.searchsorted(ends, stops)
    begins, stops = ends[a[a < b]], ends[b[a < b] - 1] + 1
    signs = np.concatenate(([0], np.cumsum(NON_LETTERS[data])))
    known = np.concatenate(([0], np.cumsum(found)))
    first, last = np.searchsorted(starts, begins), np.searchsorted(starts, stops)
    wanted = (signs[stops] - signs[begins] == 1) & (stops - begins >= DISGUISED_LETTERS) & (known[first] == known[last])
    for k in np.flatnonzero(wanted):
        raw = bytes(data[begins[k]:stops[k]])
        at = int(np.argmax(NON_LETTERS[data[begins[k]:stops[k]]]))
        before, after = raw[:at].decode("utf-8", "replace"), raw[at + 1:].decode("utf-8", "replace")
        term = lexicon.gaps.get(f"{before}\0{after}")
        # Short words are not joined: "he'll" is no disguise.
        if term is None and len(before + after) >= FUZZY_LETTERS and before + after in lexicon.terms:
            term = before + after
        if term is not None:
            yield int(first[k]), term


def _findings(raws: list[bytes], lexicon: Lexicon, near) -> Iterator[tuple[int, int, str, bool, bool]]:
    """Text, place, term, whether it was exact and whether it was quoted, for each find."""
    data, starts, ends, firsts = word_spans(raws, NON_LETTERS)
    if not len(starts):
        return
    words, inverse = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)[1:]
    exact = _among(span_hashes(data, starts[words], ends[words]), lexicon.hashes)
    # One edit leaves the first or the last half of a term as it is.
    similar = np.zeros(len(words), bool)
    a, b = starts[words], ends[words]
    for (first, length), known in lexicon.halves.items():
        long = np.flatnonzero(b - a >= length)
        cut = (a[long], a[long] + length) if first else (b[long] - length, b[long])
        similar[long] |= _among(span_hashes(data, *cut), known)
    terms = np.full(len(words), None, object)
    for k in np.flatnonzero(exact | similar):
        word = bytes(data[a[k]:b[k]]).decode("utf-8", "replace")
        if word in lexicon.terms:
            terms[k] = (word, True)
        elif len(word) >= FUZZY_LETTERS and (close := near(word)):
            terms[k] = (max(close, key=lexicon.terms.get), False)
    found = np.array([t is not None for t in terms])[inverse]
    places = [(at, *terms[inverse[at]]) for at in np.flatnonzero(found)]
    places += [(at, term, False) for at, term in _disguised(raws, starts, found, lexicon)]
    for at, term, same in places:
        text = int(np.searchsorted(firsts, at, "right")) - 1
        left, right = max(firsts[text], at - WINDOW), min(firsts[text + 1], at + WINDOW + 1) - 1
        before = bytes(data[starts[left]:starts[at]]).decode("utf-8", "replace")
        after = bytes(data[ends[at]:ends[right]]).decode("utf-8", "replace")
        quoted = (bool(re.search(f"[{QUOTES}]", before)) and bool(re.search(f"[{QUOTES}]", after))
                  or not REPORTING.isdisjoint(re.findall(r"\w+", before)))
        yield text, int(at), term, same, quoted


FEATURES = 6


def text_features(texts: Sequence[str | None], lexicon: Lexicon, near) -> np.ndarray:
    """For exact, misspelled and quoted finds: their weight over the text, and that of the strongest."""
    out = np.zeros((len(texts), FEATURES))
    for start, raws in blocks([t.lower() if isinstance(t, str) else t for t in texts]):
        for text, _, term, exact, quoted in _findings(raws, lexicon, near):
            kind = 4 if quoted else 0 if exact else 2
            weight = lexicon.terms[term]
            out[start + text, kind] += weight
            out[start + text, kind + 1] = max(out[start + text, kind + 1], weight)
    out[:, ::2] = np.log1p(out[:, ::2])
    return out


def _matcher(lexicon: Lexicon):
    trie = build_trie([t for t in lexicon.terms if len(t) >= FUZZY_LETTERS])
    return lru_cache(200_000)(lambda word: tuple(terms_within(word, trie)))


def _term_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The first find of each word in each text, with a hash of its two neighbours."""
    for batch in batches:
        toxic = batch["toxic"].to_numpy()
        for start, raws in blocks([t.lower() if isinstance(t, str) else t for t in batch["text"]]):
            data, starts, ends, firsts = word_spans(raws, NON_LETTERS)
            codes = np.concatenate(([0], span_hashes(data, starts, ends), [0])).astype(np.uint64)
            own = [a + np.unique(codes[a + 1:b + 1], return_index=True)[1] for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
            at = np.concatenate(own)
            words = [bytes(data[x:y]).decode("utf-8", "replace") for x, y in zip(starts[at], ends[at], strict=True)]
            yield pd.DataFrame({
                "word": pd.Series(words, dtype=object), "context": (codes[at] * np.uint64(3) + codes[at + 2]).view(np.int64),
                "toxic": np.repeat(toxic[start:start + len(raws)], [len(o) for o in own])})


def learn_terms(labelled: DataFrame, limit: int = LEXICON_TERMS) -> dict[str, float]:
    """Words that mark toxic texts, with the logarithm of their odds.

    A word counts once for each pair of neighbours that it has, so copies of one text
    do not make its words look typical.
    """
    totals = {bool(toxic): n for toxic, n in labelled.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return {}
    counts = (labelled.mapInPandas(_term_contexts, "word string, context long, toxic int")
              .groupBy("word").agg(
                  F.sum("toxic").alias("texts"), F.sum(1 - F.col("toxic")).alias("clean"),
                  F.approx_count_distinct(F.when(F.col("toxic") == 1, F.col("context"))).alias("bad")))
    odds = F.log((F.least("texts", "bad") + 0.5) / F.lit(totals[True] + 1.0)) - F.log(
        (F.col("clean") + 0.5) / F.lit(totals[False] + 1.0))
    found = (counts.where("least(texts, bad) >= 3 and length(word) > 2").withColumn("odds", odds)
             .where("odds > 3").orderBy(F.desc("odds"), "word").limit(limit))
    return {word: odds for word, odds in found.select("word", "odds").collect()}


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel | None:
    """Fit lexicon and weights on about ``rows`` labelled texts at most, chosen by a hash of their id.

    Three quarters of them give the lexicon and the rest the weights, so that the weights
    tell what a find is worth in texts that the lexicon has not seen.  Returns None if
    there are no labels of both kinds.
    """
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = int(1_000_000 * min(1.0, rows / max(1, labels.count())))
    chosen = labels.where(f"pmod(xxhash64(doc_id, 1), 1000000) < {share}")
    # Bounded by ``rows``, so it can go to every task.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    terms = learn_terms(sample.where("pmod(xxhash64(doc_id, 2), 4) != 0").select("text", "toxic"))
    lexicon = make_lexicon(terms)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(text_features(texts.tolist(), lexicon, _matcher(lexicon))))

    rest = sample.where("pmod(xxhash64(doc_id, 2), 4) = 0").select(
        F.col("toxic").cast("double").alias("label"), array_to_vector(features("text")).alias("features"))
    if rest.select("label").distinct().count() < 2:
        return None
    fit = LogisticRegression(regParam=0.001, maxIter=50, standardization=False).fit(rest)
    return ToxicityModel(lexicon, fit.coefficients.toArray(), fit.intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) to every row, judged by ``text`` alone.

    Missing and empty texts get the score of a text without finds; without a model
    every score is 0.  A column named ``score`` is replaced.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.0))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon, weights, bias = sent.value
        near = _matcher(lexicon)
        for texts in batches:
            yield pd.Series(1 / (1 + np.exp(-(text_features(texts.tolist(), lexicon, near) @ weights + bias))))

    return docs.withColumn("score", score("text"))
