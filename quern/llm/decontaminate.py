"""Search for benchmark items in documents, also where they are reworded.

Texts are cut into overlapping passages.  A randomised singular value decomposition
of their TF-IDF matrix gives a small space in which every passage is compared with
every item.  Candidates are then read word by word: the longest common subsequence
with the item has to be long, and the item's rarest words, its answer, have to be there.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.llm.hashing import NON_LETTERS, blocks, word_hashes
from quern.session import cut_lineage

DIMENSIONS = 96
STEP = 12
ITEMS_PER_PASS = 20_000
# Words that a task works on at a time; a single text is never split.
RUN_WORDS = 1 << 18
# Passages that the decomposition multiplies at a time.
PASSAGES = 128
# Words of passages that are looked through for answers at a time.
WINDOW_CELLS = 1 << 22
COSINE = 0.45
# An item's rarest words are its answer.  Least share of them, and of all words in order, that a passage has to hold.
ANSWER_WORDS = 5
COMMON, ANSWER = 0.6, 0.4


class Items(NamedTuple):
    """Benchmark items; words are numbered, and one number past the last stands for all words that no item has."""

    ids: np.ndarray
    words: list[np.ndarray]
    axes: np.ndarray  # a weighted row of the latent space for each word, and zeros for the others
    vectors: np.ndarray
    rare: np.ndarray  # a row of answer words for each item: its rarest ones, filled up with -1


def _words(texts: Sequence[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    for start, raws in blocks([t.lower() if isinstance(t, str) else t for t in texts]):
        words, firsts = word_hashes(raws, NON_LETTERS)
        for i in range(len(raws)):
            yield start + i, words[firsts[i]:firsts[i + 1]]


def _columns(words: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Index of each word among the terms, or their number for other words."""
    if not len(terms):
        return np.zeros(len(words), np.int64)
    at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    return np.where(terms[at] == words, at, len(terms))


def _number_words(batches: Iterator[pd.DataFrame], terms: np.ndarray) -> Iterator[pd.DataFrame]:
    """Every text as the numbers of its words, in the smallest integers that hold them."""
    kind = np.min_scalar_type(len(terms))
    for batch in batches:
        words = []
        for _, raws in blocks([t.lower() if isinstance(t, str) else t for t in batch["text"]]):
            hashes, firsts = word_hashes(raws, NON_LETTERS)
            at = _columns(hashes, terms).astype(kind)
            words += [at[a:b].tobytes() for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
        yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "words": pd.Series(words, batch.index, dtype=object)})


def _runs(column: pd.Series, others: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Numbered texts in runs of about ``RUN_WORDS``: first text, all words, and where each text starts."""
    kind = np.min_scalar_type(others)
    raws = column.tolist()
    ends = np.cumsum([0] + [len(r) // kind.itemsize for r in raws])
    start = 0
    while start < len(raws):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + RUN_WORDS, "right")) - 1)
        yield start, np.frombuffer(b"".join(raws[start:stop]), kind).astype(np.int64), ends[start:stop + 1] - ends[start]
        start = stop


def _document_counts(batches: Iterator[pd.DataFrame], others: int) -> Iterator[pd.DataFrame]:
    """Number of texts that hold each word, added up over a task; the number of all texts stands at ``others``."""
    counts, texts = np.zeros(others + 1, np.int64), 0
    for batch in batches:
        texts += len(batch)
        for _, words, firsts in _runs(batch["words"], others):
            for a, b in zip(firsts[:-1], firsts[1:], strict=True):
                counts[np.unique(words[a:b])] += 1
    counts[others] = texts
    held = np.flatnonzero(counts)
    yield pd.DataFrame({"term": held, "n": counts[held]})


def _steps(words: np.ndarray, firsts: np.ndarray, axes: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Latent vector of every step of ``STEP`` words, and the first step of each text.

    ``gap`` empty steps follow each text, so that no passage reaches into the next.
    """
    counts = np.diff(firsts)
    starts = np.concatenate(([0], np.cumsum(-(-counts // STEP) + gap)))
    placed = np.full(starts[-1] * STEP, len(axes) - 1)
    placed[np.arange(len(words)) + np.repeat(starts[:-1] * STEP - firsts[:-1], counts)] = words
    sums = axes[placed[::STEP]]
    for k in range(1, STEP):
        sums += axes[placed[k::STEP]]
    return sums, starts


def _sketch_rows(batches: Iterator[pd.DataFrame], idf: np.ndarray, basis: np.ndarray) -> Iterator[pd.DataFrame]:
    """One task's share of A' A B for its TF-IDF matrix A of passages and the basis B."""
    total = np.zeros_like(basis)
    for batch in batches:
        for _, words, firsts in _runs(batch["words"], len(idf)):
            held = np.flatnonzero(words < len(idf))
            if not len(held):
                continue
            text = np.searchsorted(firsts, held, "right") - 1
            number = np.arange(len(held)) - np.searchsorted(held, firsts)[text]
            # A passage starts with each text and after every so many of its terms.
            starts = number % (4 * STEP) == 0
            passage, edges = np.cumsum(starts) - 1, np.append(np.flatnonzero(starts), len(held))
            for k in range(0, len(edges) - 1, PASSAGES):
                part = slice(edges[k], edges[min(k + PASSAGES, len(edges) - 1)])
                terms, column = np.unique(words[held[part]], return_inverse=True)
                cells = (passage[part] - k) * len(terms) + column
                rows = np.bincount(cells, idf[terms][column], PASSAGES * len(terms)).reshape(PASSAGES, -1).astype(np.float32)
                rows = _unit(rows)
                total[terms] += rows.T @ (rows @ basis[terms])
    used = np.flatnonzero(np.abs(total).sum(axis=1))
    yield pd.DataFrame({"term": used, "row": pd.Series(list(total[used]), dtype=object)})


def latent_axes(texts: DataFrame, idf: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Right singular vectors of the passages' TF-IDF matrix, each divided by its singular value.

    A randomised decomposition: a random basis is multiplied by the matrix and its
    transpose, in tasks that each send one row per term, and made orthogonal.  Dividing
    by the singular values keeps words that all texts share from ruling the comparison.
    """
    def multiplied(basis: np.ndarray) -> np.ndarray:
        parts = texts.mapInPandas(partial(_sketch_rows, idf=idf, basis=basis), "term long, row array<float>")
        sums = parts.groupBy("term").agg(
            F.array(*[F.sum(F.col("row")[k]).cast("float") for k in range(basis.shape[1])]).alias("row")).toPandas()
        out = np.zeros_like(basis)
        if len(sums):
            out[sums["term"].to_numpy(np.int64)] = np.array(sums["row"].tolist(), np.float32)
        return out

    basis = np.random.default_rng(11).standard_normal((len(idf), min(dimensions, len(idf)))).astype(np.float32)
    basis = np.linalg.qr(multiplied(basis) + 1e-3 * basis)[0].astype(np.float32)
    squares, turn = np.linalg.eigh(basis.T @ multiplied(basis))
    return (basis @ (turn / np.sqrt(np.maximum(squares, 1e-3 * squares.max() + 1e-12)))).astype(np.float32)


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per word of ``a``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        hit = row & places.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _answered(words: np.ndarray, firsts: np.ndarray, ends: np.ndarray, own: np.ndarray, rare: np.ndarray) -> np.ndarray:
    """Which of the passages from ``firsts`` to ``ends`` hold enough of their items' answer words."""
    width = int((ends - firsts).max(initial=1))
    enough = np.zeros(len(own), bool)
    for a in range(0, len(own), max(1, WINDOW_CELLS // width)):
        part = slice(a, a + max(1, WINDOW_CELLS // width))
        # Behind its end, a passage repeats its last word.
        window = words[np.minimum(firsts[part, None] + np.arange(width), ends[part, None] - 1)]
        wanted = rare[own[part]]
        held = sum((window == wanted[:, k, None]).any(axis=1).astype(int) for k in range(wanted.shape[1]))
        enough[part] = (held > 0) & (held >= ANSWER * (wanted >= 0).sum(axis=1))
    return enough


def _candidates(words: np.ndarray, firsts: np.ndarray, items: Items) -> Iterator[tuple[int, int, int, int, float]]:
    """Text, item, start and end of the passage and cosine, for passages close to an item that hold its answer.

    The rarest words stand for an item's answer.
    """
    sizes = np.array([len(w) for w in items.words])
    lengths = np.maximum(1, -(-sizes // STEP))
    sums, starts = _steps(words, firsts, items.axes, gap=int(lengths.max()))
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        count = len(sums) - int(length) + 1
        passages = sums[:count].copy()
        for k in range(1, length):
            passages += sums[k:k + count]
        passages = _unit(passages)
        for a in range(0, count, 8192):
            cosines = passages[a:a + 8192] @ items.vectors[own].T
            step, column = np.nonzero(cosines >= COSINE)
            cosine, step, item = cosines[step, column], step + a, own[column]
            text = np.searchsorted(starts, step, "right") - 1
            begin = firsts[text] + np.maximum(0, (step - starts[text] - 1) * STEP)
            end = np.minimum(firsts[text + 1], begin + sizes[item] + 3 * STEP)
            keep = np.flatnonzero(begin < end)
            keep = keep[_answered(words, begin[keep], end[keep], item[keep], items.rare)]
            yield from zip(*(x[keep].tolist() for x in (text, item, begin, end, cosine)), strict=True)


def _search(batches: Iterator[pd.DataFrame], items: Items) -> Iterator[pd.DataFrame]:
    """Candidates that hold the item's words in order; the best passage for each text and item."""
    for batch in batches:
        ids, best = batch["doc_id"].astype("Int64").tolist(), {}
        for start, words, firsts in _runs(batch["words"], len(items.axes) - 1) if len(items.ids) else ():
            for text, k, begin, end, cosine in _candidates(words, firsts, items):
                common = common_subsequence(items.words[k], words[begin:end]) / len(items.words[k])
                if common >= COMMON and common > best.get((start + text, k), (0,))[0]:
                    best[start + text, k] = (common, cosine, begin - int(firsts[text]))
        rows = [(ids[i], int(items.ids[k]), cosine, common, word) for (i, k), (common, cosine, word) in best.items()]
        yield pd.DataFrame({name: pd.array([r[n] for r in rows], kind) for n, (name, kind) in enumerate(
            [("doc_id", "Int64"), ("item_id", "Int64"), ("cosine", "float64"), ("common", "float64"), ("word", "Int64")])})


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns ``doc_id``, ``item_id``, ``cosine`` (of the best passage), ``common`` (share of
    the item's words in the longest common subsequence) and ``word`` (where the passage
    starts).  Missing and empty texts contain nothing, and items without text are in no
    document.  Rows that repeat a doc_id are searched each by themselves.

    Every document and item is compared.  Items are taken in passes of ``ITEMS_PER_PASS``,
    so that what each task holds stays bounded.  Document frequencies and the axes are taken
    from all documents.
    """
    docs = docs.select("doc_id", "text")
    items = benchmark.where("text is not null and item_id is not null").select("item_id", "text")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k)
        result = _one_pass(docs, part)
        found = result if found is None else found.union(result)
    return found


def _one_pass(docs: DataFrame, items: DataFrame) -> DataFrame:
    context = docs.sparkSession.sparkContext
    rows = items.orderBy("item_id", "text").toPandas()
    words = [w for _, w in _words(rows["text"].tolist())]
    keep = [i for i, w in enumerate(words) if len(w)]
    words, ids = [words[i] for i in keep], rows["item_id"].to_numpy(np.int64)[keep]
    terms = np.unique(np.concatenate(words)) if words else np.empty(0, np.uint64)
    words, others = [_columns(w, terms) for w in words], len(terms)
    # Texts are read and hashed once; all that follows works on the numbers of their words.
    number, schema = partial(_number_words, terms=terms), "doc_id long, words binary"
    numbered = cut_lineage(docs.mapInPandas(number, schema))
    known = items.withColumnRenamed("item_id", "doc_id").mapInPandas(number, schema)
    held = (numbered.mapInPandas(partial(_document_counts, others=others), "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(others + 1)
    counts[held["term"].to_numpy(np.int64)] = held["n"].to_numpy(np.float64)
    counts, total = counts[:-1], counts[-1]
    # Words that no document has must not rule an item's place; they are no help in telling it either.
    idf = np.where(counts > 0, np.log((total + 1) / (counts + 0.5)), 0).clip(0.01).astype(np.float32)
    axes = latent_axes(numbered.union(known), idf) * idf[:, None] if others else np.zeros((0, 1), np.float32)
    vectors = _unit(np.array([axes[w].sum(axis=0) for w in words], np.float32).reshape(len(words), axes.shape[1]))
    axes = np.vstack([axes, np.zeros((1, axes.shape[1]), np.float32)])
    seen = [np.unique(w[counts[w] > 0]) for w in words]
    rare = np.full((len(words), ANSWER_WORDS), -1)
    for k, own in enumerate(seen):
        best = own[np.argsort(-idf[own], kind="stable")[:ANSWER_WORDS]]
        rare[k, :len(best)] = best
    sent = context.broadcast(Items(ids, words, axes, vectors, rare))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _search(batches, sent.value)

    return numbered.mapInPandas(search, "doc_id long, item_id long, cosine double, common double, word long")
