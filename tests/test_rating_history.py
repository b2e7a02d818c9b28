"""Rules and retention against plain counting."""

from __future__ import annotations

from itertools import combinations

import pytest

from quern.plans.rating_history import movies_liked_together, rater_retention
from quern.plans.ratings import CURRENT_RATINGS_SQL
from tests.oracle import duck


def test_rules(spark, medium):
    base, support, confidence = medium, 0.02, 0.1
    likes = duck(base, f"SELECT user_id, movie_id FROM ({CURRENT_RATINGS_SQL}) WHERE rating >= 4 AND NOT isnan(rating)")
    users = [frozenset(m) for m in likes.groupby("user_id")["movie_id"].agg(set)]
    counts, sets = {}, [frozenset([m]) for m in set(likes["movie_id"])]
    while sets:
        found = {s: n for s in sets if (n := sum(s <= u for u in users)) >= support * len(users)}
        counts |= found
        sets = {a | b for a, b in combinations(found, 2) if len(a | b) == len(a) + 1}
    expected = {}
    for movies, n in counts.items():
        for one in movies if len(movies) > 1 else ():
            rest = movies - {one}
            if n / counts[rest] >= confidence:
                expected[tuple(sorted(rest)), one] = (n, n / counts[rest], n / counts[rest] / (counts[frozenset([one])] / len(users)))
    got = {(tuple(r.antecedent), r.consequent): (r.n_users, r.confidence, r.lift)
           for r in movies_liked_together(spark, base, support=support, confidence=confidence).collect()}
    assert got.keys() == expected.keys() and expected
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


@pytest.mark.parametrize("periods", [None, [("2024-01-05", "2024-02-03"), ("2024-02-01", "2024-02-09"), ("2030-01-01", "2030-01-02")]])
def test_retention(spark, small, out_dir, periods):
    days = duck(small, "SELECT DISTINCT user_id, CAST(CAST(rated_at AS DATE) AS VARCHAR) AS day FROM ratings")
    if periods is None:
        chosen = {d[:7] + "-01": set(days["user_id"][days["day"].str[:7] == d[:7]]) for d in days["day"]}
    else:
        chosen = {a: set(days["user_id"][days["day"].between(a, b)]) for a, b in periods}
    got = {(str(r.period_a), str(r.period_b)): r.n_both for r in rater_retention(spark, small, periods, out_dir).collect()}
    assert got == {(a, b): len(chosen[a] & chosen[b]) for a in chosen for b in chosen if a <= b}
