"""Spelling suggestions, titles in queries and frequent word sets against direct enumeration."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from quarry.plans.spelling import spelling_suggestions


def _log(spark, rows):
    return spark.createDataFrame(rows, "user_id long, query string")


def _titles(spark, titles):
    return spark.createDataFrame([(t,) for t in titles], "title string")


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_spelling_suggestions_equal_all_comparisons(spark):
    rng = random.Random(1)

    def word(longest):
        return "".join(rng.choices("abé", k=rng.randint(1, longest)))

    known = [word(9) for _ in range(120)] + ["abababababababababab", "b" * 30]
    asked = [word(9) for _ in range(250)] + ["ababababababababab", "b" * 15 + "x" + "b" * 15, "a" * 5000, "abababababaxbabababxb"]
    got = spelling_suggestions(_log(spark, [(1, w) for w in asked]), _titles(spark, known))
    in_titles, wanted = Counter(known), {}
    for w, n in Counter(asked).items():
        if w in in_titles or len(w) < 3:
            continue
        allowed = 2 if len(w) > 5 else 1
        near = [(_edits(w, t), -c, t.encode(), t) for t, c in in_titles.items() if abs(len(w) - len(t)) <= allowed]
        if near and min(near)[0] <= allowed:
            wanted[w] = (n, min(near)[3], min(near)[0])
    assert {r.word: (r.n, r.suggestion, r.distance) for r in got.collect()} == wanted
    assert len(wanted) > 50


def _best_split(words, titles):
    """By trying every way to cut the words."""
    best = None
    for cuts in itertools.product([False, True], repeat=len(words) - 1):
        ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [len(words)]
        pieces = [words[a:b] for a, b in zip([0, *ends], ends)]
        if all(len(p) == 1 or " ".join(p) in titles for p in pieces):
            key = (len(pieces), [-len(p) for p in pieces])
            if best is None or key < best[0]:
                best = key, [" ".join(p) for p in pieces]
    return best[1]
