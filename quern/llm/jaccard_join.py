"""Similarity join of documents by the Jaccard coefficient of their word shingles.

Two sets that are similar enough must share a token in their *prefixes*: the
first few tokens of each set under any fixed order of all tokens.  Candidates
have to pass that test under two different orders before the sets are compared.
The place of the first shared token also bounds what the sets can have in common,
and so does a comparison of small parity sketches.  No link is lost, since all of
these are necessary conditions.

Very large groups of near copies would still hold far too many pairs.  A linear
pass therefore goes first: it sorts the sets by their lowest tokens, compares
neighbours, and joins what is linked into components.  The prefix filters then
only look for links *between* components, which is all that is left to know.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.llm.graph import connected_components
from quern.llm.hashing import mix64, seed, shingle_sets
from quern.llm.membership import build_filter, may_contain
from quern.session import cut_lineage

# Longs of a parity sketch, and of the short form that the first filter uses.
SKETCH_LONGS, SHORT_LONGS = 32, 8
NEIGHBOURS = 100
# Size of the list of tokens that count as common.  It only sets the token order, never what is compared.
COMMON_TOKENS = 100_000


def _common_in_batches(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Tokens held by several sets of a batch, with their counts."""
    for batch in batches:
        sets = [tokens for _, tokens in shingle_sets(batch["text"].tolist(), size)]
        tokens, counts = np.unique(np.concatenate(sets) if sets else np.empty(0, np.uint64), return_counts=True)
        keep = counts > 1
        yield pd.DataFrame({"token": tokens[keep].view(np.int64), "n": counts[keep]})


def _order(tokens: np.ndarray, number: int, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Tokens sorted by the global order ``number``: rare ones by a seeded hash, then common ones by count."""
    known, counts = common
    rank = np.zeros(len(tokens), np.int64)
    if len(known):
        at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
        rank = np.where(known[at] == tokens, counts[at], 0)
    return tokens[np.lexsort((mix64(tokens ^ seed(number)), rank))]


def _prefix_length(n: int, percent: int) -> int:
    """Tokens to look at: sets that are similar enough share at least ceil(percent * n / 100)."""
    return n - (-(-percent * n // 100)) + 1


def _parity_sketch(tokens: np.ndarray) -> np.ndarray:
    """Bit b tells whether an odd number of tokens hash to b; two sketches differ in no more
    bits than the sets have tokens not in common."""
    bits = np.bincount((mix64(tokens ^ seed(77)) % np.uint64(64 * SKETCH_LONGS)).astype(np.int64),
                       minlength=64 * SKETCH_LONGS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


NAMED = {"doc_id": "long", "n_shingles": "long", "node": "long", "low1": "long", "low2": "long"}
PREFIXES = {"doc_id": "long", "node": "long", "n_shingles": "long",
            "prefix": "array<int>", "prefix2": "array<int>", "sketch": "array<long>"}
LINKS = {"a": "long", "b": "long", "border": "long", "node": "long", "tokens": "binary", "x": "long"}


def _schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def _frame(rows: list[tuple], kinds: dict[str, str]) -> pd.DataFrame:
    """Rows as a frame.  Its integers are nullable, since a plain column with gaps turns into floats
    and loses digits."""
    columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
    return pd.DataFrame({name: pd.array(list(values), "Int64") if kind == "long" else pd.Series(list(values), dtype=object)
                         for (name, kind), values in zip(kinds.items(), columns, strict=True)})


def _node(tokens: np.ndarray) -> int:
    """64-bit name of a set."""
    return int(mix64(tokens).sum().view(np.int64))


def _name_sets(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Size and name of each text's set, and its lowest token under two seeded hashes.

    Unlike the prefixes, this ignores how common tokens are: the rarest token of an edited
    copy is one that only the edit made.
    """
    for batch in batches:
        ids, rows = batch["doc_id"].astype("Int64").tolist(), []
        for i, tokens in shingle_sets(batch["text"].tolist(), size):
            lows = [int(mix64(tokens ^ seed(k)).min().view(np.int64)) for k in (1, 2)] if len(tokens) else [None, None]
            rows.append((ids[i], len(tokens), _node(tokens) if len(tokens) else None, *lows))
        yield _frame(rows, NAMED)


def _prefixes(batches: Iterator[pd.DataFrame], size: int, percent: int,
              common: tuple[np.ndarray, np.ndarray]) -> Iterator[pd.DataFrame]:
    """Prefixes under two token orders and a parity sketch for every text with words."""
    for batch in batches:
        ids, rows = batch["doc_id"].astype("Int64").tolist(), []
        for i, tokens in shingle_sets(batch["text"].tolist(), size):
            if len(tokens):
                length = _prefix_length(len(tokens), percent)
                first, second = (_order(tokens, k, common)[:length] for k in (1, 2))
                # 32 bits of a token are enough here: a collision only adds a pair to look at.
                rows.append((ids[i], _node(tokens), len(tokens), *(x.astype(np.uint32).view(np.int32) for x in (first, second)),
                             _parity_sketch(tokens)))
        yield _frame(rows, PREFIXES)


def _sets(batches: Iterator[pd.DataFrame], size: int, wanted: np.ndarray) -> Iterator[pd.DataFrame]:
    """Name and tokens of the sets of those documents that may be wanted."""
    for batch in batches:
        batch = batch[batch["doc_id"].notna()]
        texts = batch["text"][may_contain(wanted, batch["doc_id"].to_numpy(np.int64))].tolist()
        for start in range(0, len(texts), 256):
            sets = [tokens for _, tokens in shingle_sets(texts[start:start + 256], size) if len(tokens)]
            yield pd.DataFrame({"node": np.array([_node(tokens) for tokens in sets], np.int64),
                                "tokens": pd.Series([_pack(tokens) for tokens in sets], dtype=object)})


def _pack(tokens: np.ndarray) -> bytes:
    """The upper 48 bits of each token, for comparisons of two sets: a quarter less to shuffle."""
    return tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 6, 8), np.uint8)
    wide[:, 2:] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate((a, b))
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _link_neighbours(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """Compare each set with those before it that share its lowest token, ``NEIGHBOURS`` at most.

    Sets that already belong together are not compared, so a large group costs little
    more than a comparison for each of its sets.

    A large group may go on in the next task.  The first and last sets of each task are
    therefore returned too, with the number of the border between tasks that they lie at.
    """
    task = TaskContext.get().partitionId()
    begin: list[tuple[int, bytes, int]] = []
    recent: deque[tuple[int, np.ndarray]] = deque(maxlen=NEIGHBOURS)
    roots: dict[int, int] = {}
    shared = None

    def root(node: int) -> int:
        while roots[node] != node:
            roots[node] = node = roots[roots[node]]
        return node

    for batch in batches:
        links = []
        for node, packed, low in zip(batch["node"], batch["tokens"], batch["x"], strict=True):
            if low != shared:
                shared = low
                recent.clear()
                roots.clear()
            if not begin or (len(begin) < NEIGHBOURS // 2 and low == begin[0][2]):
                begin.append((node, packed, low))
            tokens = _unpack(packed)
            roots.setdefault(node, node)
            for other, theirs in reversed(recent):
                a, b = root(node), root(other)
                if a != b and _similar(tokens, theirs, percent):
                    links.append((node, b, None, None, None, None))
                    roots[a] = b
            recent.append((node, tokens))
        yield _frame(links, LINKS)
    end = [(node, _pack(tokens), shared) for node, tokens in list(recent)[-(NEIGHBOURS // 2):]]
    yield _frame([(None, None, task, *row) for row in begin] + [(None, None, task + 1, *row) for row in end], LINKS)


def _verify(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """Links between parts, from pairs of sets that are really similar."""
    for batch in batches:
        keep = [_similar(_unpack(a), _unpack(b), percent) for a, b in zip(batch["left"], batch["right"], strict=True)]
        yield batch.loc[np.array(keep, bool), ["part_a", "part_b"]].set_axis(["a", "b"], axis=1)


def common_shingles(docs: DataFrame, size: int, limit: int = COMMON_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles and their counts, sorted by shingle; at most ``limit`` of them."""
    found = (docs.select("text").mapInPandas(partial(_common_in_batches, size=size), "token long, n long")
             .groupBy("token").agg(F.sum("n").alias("n")).where("n >= 8")
             .orderBy(F.desc("n"), "token").limit(limit).toPandas())
    tokens = found["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], found["n"].to_numpy(np.int64)[order]


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Component of similar documents for every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked if ``100 * |A and B| >= percent * |A or B|`` for their
    sets of ``size``-word shingles.  Returns one row per input row: ``doc_id``,
    ``n_shingles`` (size of the set) and ``component_id`` (the smallest doc_id that
    can be reached by links, itself included).

    A missing text, or one without words, has an empty set and no link.  A text with
    fewer than ``size`` words is its own only shingle.  Rows that repeat a doc_id
    are compared by their own texts.  Rows without a doc_id are only linked with
    rows of an equal set.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, size))

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _prefixes(batches, size, percent, common.value)

    rows = cut_lineage(docs.mapInPandas(partial(_name_sets, size=size), _schema(NAMED)))

    # Equal sets form one class, named by a 64-bit hash; the filters see one document of each.
    classes = cut_lineage(rows.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min("low1").alias("low1"), F.min("low2").alias("low2")))
    known = classes.where("doc_id is not null")

    # Neighbours among the sets that share a lowest token with another class.
    # The second order only adds buckets that the first one does not bring together already.
    shared = [known.groupBy("low1").agg(F.count("*").alias("m")).where("m > 1").select("low1"),
              known.groupBy("low2").agg(F.min("low1").alias("x"), F.max("low1").alias("y")).where("x < y").select("low2")]
    lows = cut_lineage(
        known.join(shared[0], "low1").selectExpr("node", "doc_id", "1 as pass", "low1 as x", "low2 as y")
        .union(known.join(shared[1], "low2").selectExpr("node", "doc_id", "2 as pass", "low2 as x", "low1 as y")))
    near = cut_lineage(
        _sets_of(docs, lows, size).join(lows, "node")
        .repartitionByRange("pass", "x", "y", "node").sortWithinPartitions("pass", "x", "y", "node")
        .select("node", "tokens", "x").mapInPandas(partial(_link_neighbours, percent=percent), _schema(LINKS)))
    # The same at the borders between tasks, or a large group would fall apart into one component for each task.
    borders = (near.where("border is not null").repartition("border").sortWithinPartitions("border", "x", "node")
               .select("node", "tokens", "x").mapInPandas(partial(_link_neighbours, percent=percent), _schema(LINKS)))
    links = near.union(borders).where("a is not null").select("a", "b")

    # What is still unknown: links between the components found so far.
    parts = cut_lineage(known.join(connected_components(links).withColumnRenamed("id", "node"), "node", "left")
                        .select("node", "doc_id", F.coalesce("component", "node").alias("part")))
    nodes = cut_lineage(docs.mapInPandas(prefixes, _schema(PREFIXES)).join(parts, ["node", "doc_id"])
                        .dropDuplicates(["node", "doc_id"]))
    pairs = cut_lineage(_candidates(nodes, percent))
    wanted = pairs.selectExpr("explode(array(a, b)) as node").distinct().join(known, "node")
    sets = _sets_of(docs, wanted, size)
    far = (pairs.join(sets.selectExpr("node as a", "tokens as left"), "a")
           .join(sets.selectExpr("node as b", "tokens as right"), "b")
           .mapInPandas(partial(_verify, percent=percent), "a long, b long").distinct())

    joined = connected_components(far).withColumnRenamed("id", "part")
    named = classes.join(parts.select("node", "part"), "node", "left").join(joined, "part", "left").select(
        "node", "doc_id", F.coalesce("component", "part", "node").alias("group"))
    lowest = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return (rows.join(named.select("node", "group").join(lowest, "group"), "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _sets_of(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """Shingle sets (``node``, ``tokens``) of at least the documents named in ``wanted``."""
    bitmap = docs.sparkSession.sparkContext.broadcast(build_filter(wanted, "doc_id"))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _sets(batches, size, bitmap.value)

    return docs.mapInPandas(sets, "node long, tokens binary")


def _prefixes_across(batches: Iterator[pd.DataFrame], across: np.ndarray) -> Iterator[pd.DataFrame]:
    """One row for each prefix token that may occur in several parts, with its place in the set's order."""
    for batch in batches:
        sizes = [len(p) for p in batch["prefix"]]
        tokens = np.concatenate(batch["prefix"].tolist()) if len(batch) else np.empty(0, np.int32)
        places = np.concatenate([np.arange(n) for n in sizes]) if len(batch) else tokens
        keep = may_contain(across, tokens)
        rows = np.repeat(np.arange(len(batch)), sizes)[keep]
        yield batch.drop(columns="prefix").iloc[rows].assign(token=tokens[keep], place=places[keep])


def _candidates(nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes (``a`` < ``b``) from different parts that pass every filter."""
    # 32 bits of parts are enough here, as for tokens.
    tokens = nodes.select(F.expr("part & 4294967295").alias("part"), F.explode("prefix").alias("token"))
    across = build_filter(tokens.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high"))
                          .where("low < high"), "token")
    across = nodes.sparkSession.sparkContext.broadcast(across)

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _prefixes_across(batches, across.value)

    # Similar sets share at least percent / (100 + percent) of their added sizes, and all that they share lies from
    # the first shared token on.  Sets that start with many tokens of their own, like edited copies of one text, meet no other.
    held = (nodes.withColumn("sketch", F.expr(
        f"transform(sequence(0, {SHORT_LONGS - 1}), i -> " +
        " ^ ".join(f"sketch[i + {k}]" for k in range(0, SKETCH_LONGS, SHORT_LONGS)) + ")"))
        .select("node", "part", "n_shingles", "sketch", "prefix").mapInPandas(
            prefixes, "node long, part long, n_shingles long, sketch array<long>, token int, place int"))
    first = held.alias("l").join(held.alias("r"), F.expr(f"""
        l.token = r.token and l.node < r.node and l.part != r.part
        and {100 + percent} * least(l.n_shingles - l.place, r.n_shingles - r.place) >= {percent} * (l.n_shingles + r.n_shingles)
        and {_may_be_similar(SHORT_LONGS, percent)}
    """)).selectExpr("l.node as a", "r.node as b").distinct()
    whole = nodes.select("node", "part", "n_shingles", "sketch", "prefix2")
    return (first.join(whole.alias("l"), F.expr("a = l.node")).join(whole.alias("r"), F.expr("b = r.node"))
            .where(_may_be_similar(SKETCH_LONGS, percent)).where("arrays_overlap(l.prefix2, r.prefix2)")
            .selectExpr("a", "b", "l.part as part_a", "r.part as part_b"))


def _may_be_similar(longs: int, percent: int) -> str:
    """SQL condition on the parity sketches of rows l and r that all similar sets meet."""
    differ = " + ".join(f"bit_count(l.sketch[{i}] ^ r.sketch[{i}])" for i in range(longs))
    return f"{100 + percent} * ({differ}) <= {100 - percent} * (l.n_shingles + r.n_shingles)"
