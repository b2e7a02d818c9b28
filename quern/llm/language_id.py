"""Language identification with one Bloom filter for all languages.

The filter is bit-sliced: each slot holds a bit per language, so one look-up tells
every language that knows an n-gram.  The languages' hits are counted over the whole
text, freed from the share that chance alone would give, and the largest wins.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.llm.hashing import NON_LETTERS, blocks, mix64, seed

GRAM_BYTES = 5
SLOTS = 1 << 19
HASHES = 2
MAX_LANGUAGES = 64
# Training texts per language, at most about; grams known to a language, at most.
TRAINING_TEXTS = 4000
GRAMS = 40_000
UNKNOWN = "und"


class LanguageFilter(NamedTuple):
    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray  # share of unknown grams that each language's bits accept


def _grams(raws: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte n-grams of the letters, with one blank between words, and the first gram of each text."""
    data = np.frombuffer(b" " + b"  ".join(raws).lower() + b" " * GRAM_BYTES, np.uint8)
    letters = np.where(NON_LETTERS[data], np.uint8(32), data)
    keep = np.ones(len(letters), bool)
    keep[1:] = (letters[1:] != 32) | (letters[:-1] != 32)
    ends = np.cumsum([1] + [len(r) + 2 for r in raws])
    firsts = np.concatenate(([0], np.cumsum(keep)))[np.minimum(ends, len(keep))]
    letters = letters[keep]
    grams = np.zeros(max(0, len(letters) - GRAM_BYTES + 1), np.uint64)
    for k in range(GRAM_BYTES):
        grams = grams << np.uint64(8) | letters[k:k + len(grams)].astype(np.uint64)
    return grams, np.minimum(firsts, len(grams))


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    code = mix64(grams ^ seed(5))
    return [(code >> np.uint64(24 * k)) % np.uint64(SLOTS) for k in range(HASHES)]


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many texts of a batch hold each gram, by language."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            for _, raws in blocks(texts.tolist()):
                grams, firsts = _grams(raws)
                own = [np.unique(grams[a:b]) for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
                found, counts = np.unique(np.concatenate(own), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": found.view(np.int64), "n": counts})


def learn_languages(labelled: DataFrame) -> LanguageFilter:
    """Fit the filter on rows of ``lang`` and ``text``; rows without either are ignored.

    About ``TRAINING_TEXTS`` texts per language are used, chosen by a hash of the
    text, and the ``GRAMS`` grams found in most of them.  The most frequent
    ``MAX_LANGUAGES`` languages are learned.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    sizes = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).collect()
    if not sizes:
        return LanguageFilter([], np.zeros(SLOTS, np.uint64), np.zeros(0))
    shares = labelled.sparkSession.createDataFrame(
        [(lang, int(1_000_000 * min(1.0, TRAINING_TEXTS / n))) for lang, n in sizes], "lang string, share int")
    sample = labelled.join(F.broadcast(shares), "lang").where("pmod(xxhash64(text), 1000000) < share").select("lang", "text")
    counts = sample.mapInPandas(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    languages = sorted(lang for lang, _ in sizes)
    slots = np.zeros(SLOTS, np.uint64)
    for k, lang in enumerate(languages):
        grams = counts.where(F.col("lang") == lang).orderBy(F.desc("n"), "gram").limit(GRAMS).toPandas()["gram"]
        for at in _slots(grams.to_numpy(np.int64).view(np.uint64)):
            slots[at] |= np.uint64(1 << k)
    filled = np.array([np.mean(slots >> np.uint64(k) & np.uint64(1)) for k in range(len(languages))])
    return LanguageFilter(languages, slots, filled ** HASHES)


def predict(texts: Sequence[str | None], known: LanguageFilter) -> tuple[list[str], list[float]]:
    """Language and score of each text."""
    langs, scores = [], []
    for _, raws in blocks(texts):
        grams, firsts = _grams(raws)
        masks = np.bitwise_and.reduce([known.slots[at] for at in _slots(grams)]) if len(grams) else grams
        bits = np.zeros((len(known.languages), len(raws)))
        for k in range(len(known.languages)):
            sums = np.concatenate(([0], np.cumsum(masks >> np.uint64(k) & np.uint64(1), dtype=np.int64)))
            bits[k] = sums[firsts[1:]] - sums[firsts[:-1]]
        total = np.maximum(firsts[1:] - firsts[:-1], 1)
        share = np.clip((bits / total - known.chance[:, None]) / np.maximum(1 - known.chance[:, None], 1e-9), 0, 1)
        for i, raw in enumerate(raws):
            text = raw.decode("utf-8")
            if not known.languages or not any(map(str.isalpha, text)):
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            best = int(np.argmax(share[:, i]))
            langs.append(known.languages[best])
            scores.append(float(share[best, i] / share[:, i].sum()) if share[best, i] else 1 / len(known.languages))
    return langs, scores


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``, judged by ``text`` alone.

    ``labelled`` has the rows to learn from (``lang``, ``text``).  A text that is missing
    or has no letter is ``und`` with score 0, and so is every text if nothing was learned.
    A tie goes to the first language in alphabetical order.  Columns of ``docs`` with the
    names of the result are replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(learn_languages(labelled))

    @F.pandas_udf("lang_pred string, score double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        langs, scores = predict(texts.tolist(), known.value)
        return pd.DataFrame({"lang_pred": langs, "score": scores})

    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*others, judge("text").alias("_judged")).select(*others, "_judged.lang_pred", "_judged.score")
