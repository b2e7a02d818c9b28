"""Hashing the words and shingles of whole texts with NumPy.

The functions work on a block of texts at once, without a Python step per word.
Words are runs of bytes other than space and the control characters 9 to 13;
A to Z count as a to z.  Blocks are cut by size, so memory stays bounded
whatever number of rows a task gets; a text is never split.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BLOCK_BYTES = 1 << 20


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (a splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_GOLDEN = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93
_BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_GOLDEN))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def seed(number: int) -> np.uint64:
    """A scrambled 64-bit constant for a small whole number."""
    return mix64(np.array([number + 1], np.uint64) * np.uint64(_GOLDEN))[0]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + (1 << 16))
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def blocks(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Cut texts into runs of about ``BLOCK_BYTES``; yields the first index and the encoded texts.

    A missing text counts as an empty one.
    """
    start, size, run = 0, 0, []
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        if run and size + len(raw) > BLOCK_BYTES:
            yield start, run
            start, size, run = i, 0, []
        run.append(raw)
        size += len(raw) + 1
    if run:
        yield start, run


def _table(codes: list[int]) -> np.ndarray:
    table = np.zeros(256, bool)
    table[codes] = True
    return table


# Bytes that separate words: white space, or whatever is neither a letter nor part of one in UTF-8.
SPACES = _table([*range(9, 14), 32])
NON_LETTERS = _table([c for c in range(128) if not chr(c).isalpha()])


def word_spans(raws: list[bytes], separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the joined lower-case texts, start and end of each word, and for each text the
    index of its first word (with the number of words at the end)."""
    data = np.frombuffer(b"\n".join(raws).lower() + b"\n", np.uint8)
    word = ~separators[data]
    edges = np.flatnonzero(word[1:] != word[:-1]) + 1
    if word[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[0::2], edges[1::2]
    firsts = np.cumsum([0] + [len(r) + 1 for r in raws])
    return data, starts, ends, np.searchsorted(starts, firsts)


def word_hashes(raws: list[bytes], separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word, in order, and the first word's index for each text."""
    data, starts, ends, firsts = word_spans(raws, separators)
    return span_hashes(data, starts, ends), firsts


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes."""
    up, down = _power_tables(len(data))
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_BYTE_CODES[data] * up, out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * down[starts])


def shingle_sets(texts: Sequence[str | None], size: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each text its index and the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has its whole word sequence as its only shingle; one
    without words has none.
    """
    weights = [seed(100 + k) | np.uint64(1) for k in range(size)]
    for start, raws in blocks(texts):
        words, firsts = word_hashes(raws)
        count = max(0, len(words) - size + 1)
        rolled = np.zeros(count, np.uint64)
        for k, weight in enumerate(weights):
            rolled += words[k:k + count] * weight
        rolled = mix64(rolled)
        for i in range(len(raws)):
            a, b = firsts[i], firsts[i + 1]
            if b - a >= size:
                yield start + i, np.unique(rolled[a:b - size + 1])
            elif b > a:
                short = sum(int(w) * int(k) for w, k in zip(words[a:b], weights, strict=False)) + int(b - a)
                yield start + i, mix64(np.array([short % (1 << 64)], np.uint64))
            else:
                yield start + i, np.empty(0, np.uint64)
