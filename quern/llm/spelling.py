"""Grouping the spelling variants of a corpus' words.

Words are points in a space with a dimension for each letter, placed by how often they hold it.
A replaced letter moves a point by one step down in a dimension and one step up in another,
an inserted letter by one step up.  A k-d tree for each word length is searched for the
points within those steps; the order of the letters then decides.

The upper part of each tree is fitted on a bounded sample of words and cuts the space into
cells.  Every word lies in one cell and is looked up in all cells that it can reach, and each
cell is searched by one task with the lower part of the tree.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.session import cut_lineage

WORD = re.compile("[A-Za-zÀ-ÿ]+")
# Words that a task counts before it passes the counts on.
HELD_WORDS = 500_000
# Letters share this many dimensions.  That can only bring points closer, so no neighbour is missed.
DIMENSIONS = 32
# Words of a cell, and words of a length that its upper tree is fitted on.
CELL_WORDS, SAMPLE_WORDS = 10_000, 10_000
LEAF_WORDS = 64
COMPARED_AT_ONCE = 1 << 20


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def gathered() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column(0).to_pylist():
            # Lower-casing bytes changes ASCII letters only.
            counts.update(WORD.findall(text.lower().decode("utf-8", "replace")))
            if len(counts) > HELD_WORDS:
                yield gathered()
                counts.clear()
    yield gathered()


def count_words(docs: DataFrame, min_letters: int = 6, min_uses: int = 5) -> DataFrame:
    """Words of all texts with their number of uses (``word``, ``n``).

    A word is a longest run of Latin letters up to U+00FF; A to Z count as a to z.  Words of fewer
    letters or uses are left out.  A missing text has no words.
    """
    return (docs.where("text is not null").select(F.col("text").cast("binary")).mapInArrow(_count_words, "word string, n long")
            .where(F.char_length("word") >= min_letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_uses))


def letters_of(words: np.ndarray) -> np.ndarray:
    """Code points of words of one length, a row for each."""
    return words.astype(str).view(np.uint32).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How many letters each row has in every dimension."""
    rows, size = letters.shape
    at = np.arange(rows)[:, None] * DIMENSIONS + letters % DIMENSIONS
    return np.bincount(at.ravel(), minlength=rows * DIMENSIONS).reshape(rows, DIMENSIONS).astype(np.int16)


class Node(NamedTuple):
    """Points with at most ``most`` in ``dimension`` lie in ``low``, others in ``high``.  Leaves are numbers."""

    dimension: int
    most: int
    low: Node | int
    high: Node | int


def build_tree(points: np.ndarray, size: float) -> tuple[Node | int, list[np.ndarray]]:
    """K-d tree whose leaves hold ``size`` points at most, unless those are equal; and the points of each leaf."""
    leaves: list[np.ndarray] = []

    def grow(rows: np.ndarray) -> Node | int:
        own = points[rows]
        if len(rows) > size:
            middle = np.median(own, axis=0).astype(np.int64)
            # The most even cut there is, just at or just below the median of a dimension.
            shares = np.stack([(own <= middle).mean(axis=0), (own < middle).mean(axis=0)])
            below, dimension = np.unravel_index(np.abs(shares - 0.5).argmin(), shares.shape)
            if 0 < shares[below, dimension] < 1:
                most = int(middle[dimension] - below)
                low = own[:, dimension] <= most
                return Node(int(dimension), most, grow(rows[low]), grow(rows[~low]))
        leaves.append(rows)
        return len(leaves) - 1

    return grow(np.arange(len(points))), leaves


def reachable(tree: Node | int, points: np.ndarray, down: int) -> Iterator[tuple[int, np.ndarray]]:
    """Leaves that hold the points themselves or points one letter away, each with the rows of ``points`` that reach it.

    A letter away is one step up, and with ``down`` = 1 also one step down in another dimension.
    The steps that it takes to a node's box are added up on the way; rows that need more are pruned.
    """
    def visit(node: Node | int, rows: np.ndarray, up: np.ndarray, over: np.ndarray,
              box: dict[int, tuple[int, int]]) -> Iterator[tuple[int, np.ndarray]]:
        if not len(rows):
            return
        if not isinstance(node, Node):
            yield node, rows
            return
        own = points[rows, node.dimension].astype(np.int64)
        low, high = box.get(node.dimension, (0, 1 << 30))
        for child, least, most in ((node.low, low, node.most), (node.high, node.most + 1, high)):
            # Only the steps in the dimension of the cut change.
            ups = up + np.maximum(least - own, 0) - np.maximum(low - own, 0)
            overs = over + np.maximum(own - most, 0) - np.maximum(own - high, 0)
            near = (ups <= 1) & (overs <= down)
            yield from visit(child, rows[near], ups[near], overs[near], box | {node.dimension: (least, most)})

    none = np.zeros(len(points), np.int64)
    yield from visit(tree, np.arange(len(points)), none, none, {})


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by one edit: a replaced letter, or one more letter in ``b``."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    before = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    after = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + after >= a.shape[1]


def near_words(words: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``words``, row of ``others``) that are one edit apart.

    All ``words`` have one length, and all ``others`` that length or one letter more.
    """
    a, b = letters_of(words), letters_of(others)
    points, counts = letter_counts(b), letter_counts(a)
    tree, leaves = build_tree(points, LEAF_WORDS)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    down = int(a.shape[1] == b.shape[1])
    wide, targets = counts.astype(np.float32), points.astype(np.float32)
    lengths, target_lengths = (wide ** 2).sum(axis=1), (targets ** 2).sum(axis=1)
    for leaf, rows in reachable(tree, counts, down):
        held = leaves[leaf]
        step = max(1, COMPARED_AT_ONCE // len(held))
        for start in range(0, len(rows), step):
            part = rows[start:start + step]
            # Steps of one letter add up to as much as their squares, which a product of matrices gives.
            steps = lengths[part][:, None] + target_lengths[held][None] - 2 * wide[part] @ targets[held].T
            i, j = np.nonzero(steps <= 1 + down)
            i, j = part[i], held[j]
            right = one_edit(a[i], b[j])
            found.append((i[right], j[right]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _best(word: np.ndarray, near: np.ndarray, n: np.ndarray) -> pd.DataFrame:
    """Number of near words of each word, and the most used one."""
    pairs = pd.DataFrame({"word": word, "near": near, "near_n": n}).sort_values(["near_n", "near"], ascending=[False, True])
    groups = pairs.groupby("word", sort=False)
    return groups.first().assign(n_near=groups.size()).reset_index()[["word", "near", "near_n", "n_near"]]


def _search_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """Near words among those that lie in a cell and those that reach it."""
    home, found = cell[cell["home"]], []
    others, uses = home["word"].to_numpy(), home["n"].to_numpy()
    for letters, asking in cell.groupby(cell["word"].str.len()):
        if len(home):
            words, n = asking["word"].to_numpy(), asking["n"].to_numpy()
            i, j = near_words(words, others)
            found.append(_best(words[i], others[j], uses[j]))
            if letters < len(others[0]):
                found.append(_best(others[j], words[i], n[i]))
    return pd.concat(found) if found else pd.DataFrame({"word": [], "near": [], "near_n": [], "n_near": []})


def _upper_trees(words: DataFrame) -> dict[int, Node | int]:
    """For each word length a tree that cuts its words into cells, fitted on ``SAMPLE_WORDS`` of them at most."""
    size = F.char_length("word").alias("letters")
    totals = dict(words.groupBy(size).count().collect())
    trees = {}
    share = F.create_map(*[F.lit(x) for k, n in totals.items() for x in (k, SAMPLE_WORDS / n)]) if totals else None
    picked = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < (1 << 20) * share[F.char_length("word")]).select(
        "word", size).toPandas() if totals else pd.DataFrame({"word": [], "letters": []})
    for letters, total in totals.items():
        sample = picked.loc[picked["letters"] == letters, "word"].to_numpy()
        points = letter_counts(letters_of(sample)) if len(sample) else np.zeros((0, DIMENSIONS), np.int16)
        trees[letters] = build_tree(points, max(1, CELL_WORDS * len(sample) / total))[0]
    return trees


def near_word_table(words: DataFrame) -> DataFrame:
    """For every word of ``words`` (``word``, ``n``) that has near words: their number (``n_near``)
    and the most used one (``near``, ``near_n``); ties go to the first by code points."""
    trees = words.sparkSession.sparkContext.broadcast(_upper_trees(words))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for letters, own in batch.groupby(batch["word"].str.len()):
                counts = letter_counts(letters_of(own["word"].to_numpy()))
                for other in (letters, letters + 1):
                    if other in trees.value:
                        homes = _homes(trees.value[other], counts) if other == letters else None
                        for cell, rows in reachable(trees.value[other], counts, int(other == letters)):
                            yield own.iloc[rows].assign(letters=other, cell=cell, home=homes[rows] == cell if homes is not None else False)

    placed = words.select("word", "n").mapInPandas(place, "word string, n long, letters int, cell int, home boolean")
    found = placed.groupBy("letters", "cell").applyInPandas(_search_cell, "word string, near string, near_n long, n_near long")
    return (found.groupBy("word").agg(F.min(F.struct((-F.col("near_n")).alias("less"), "near", "near_n")).alias("best"),
                                      F.sum("n_near").alias("n_near"))
            .select("word", "best.near", "best.near_n", "n_near"))


def _homes(tree: Node | int, points: np.ndarray) -> np.ndarray:
    """The leaf in which each point lies."""
    out = np.zeros(len(points), np.int64)

    def visit(node: Node | int, rows: np.ndarray) -> None:
        if isinstance(node, Node):
            low = points[rows, node.dimension] <= node.most
            visit(node.low, rows[low])
            visit(node.high, rows[~low])
        else:
            out[rows] = node

    visit(tree, np.arange(len(points)))
    return out


def group_spellings(words: DataFrame, times: int = 5) -> DataFrame:
    """Trace every word of ``words`` (``word``, ``n``: its number of uses) to its usual spelling.

    Two words are near if they differ by one inserted, deleted or replaced character.  The ``form``
    of a word is its most used near word (ties: the first by code points), if that has at least
    ``times`` the uses of the word.  Returns ``word``, ``form``, ``root`` (the last word that forms
    lead to, or the word itself), ``n``, ``n_near`` (number of near words) and ``form_n``.

    Words must be distinct; rows without a word or a number are left out, and other columns are ignored.
    """
    words = cut_lineage(words.select("word", "n").where("word != '' and n is not null"))
    usual = (F.col("near_n") >= times * F.col("n")) & (F.col("near_n") > F.col("n"))
    formed = cut_lineage(words.join(near_word_table(words), "word", "left").select(
        "word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("near_n")).alias("form_n")))
    # Each round doubles the number of forms that a step leads over.
    steps = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = steps.selectExpr("word as root", "root as next")
        steps = cut_lineage(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if steps.where("next is not null").isEmpty():
            break
        steps = steps.drop("next")
    return formed.join(steps.drop("next"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
