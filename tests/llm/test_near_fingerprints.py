"""Edited copies are counted as near, and other texts are not."""

from __future__ import annotations

import random

from quern.llm.simhash import BITS, RADIUS, count_near, fingerprints


def test_copies_with_four_fifths_in_common_are_near(spark):
    pick = random.Random(7)
    codes = []
    for _ in range(200):
        words = [f"w{pick.randrange(5_000)}" for _ in range(180)]
        edited = list(words)
        for k in range(0, 180, 20):  # nine words, so 18 of 179 pairs change and 161 of 197 are common
            edited[k + 5] = f"new{k}"
        codes.append([f.tobytes().hex() for f in fingerprints([" ".join(words), " ".join(edited)])])
    rows = spark.createDataFrame([(f,) for pair in codes for f in pair], "fingerprint string")
    near = {r.fingerprint: r.n_near for r in count_near(rows, rows.limit(400)).collect()}
    assert len(near) == 400
    assert sum(n == 2 for n in near.values()) >= 390
    assert max(near.values()) == 2


def test_counts_equal_brute_force(spark):
    pick = random.Random(3)
    codes = [0, (1 << BITS) - 1]
    for _ in range(20):
        centre = pick.getrandbits(BITS)
        codes += [centre, centre]
        for flips in range(RADIUS - 4, RADIUS + 4):
            codes.append(centre ^ sum(1 << bit for bit in pick.sample(range(BITS), flips)))
    rows = spark.createDataFrame([(f"{c:032x}",) for c in codes] + [(None,)], "fingerprint string")
    got = {int(r.fingerprint, 16): r.n_near for r in count_near(rows, rows).collect()}
    assert got == {c: sum((c ^ other).bit_count() <= RADIUS for other in codes) for c in codes}
    assert count_near(rows.limit(0), rows.limit(0)).count() == 0
