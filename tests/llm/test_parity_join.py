"""Similar groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from quarry.llm import parity_join
from quarry.llm.parity_join import similar_groups
from quarry.session import checkpoint_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, length):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1)))


def expected(rows, length, percent):
    sets = {d: shingles(t, length) for d, t in rows}
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: (len(sets[d]), find(d)) for d in ids}


def corpus(rng):
    rows = [(0, None), (1, " \n"), (2, "one"), (3, "One"), (4, "a b c"), (5, "a b c d")]
    for size in (8, 12, 20, 45, 90, 200, 400):
        for _ in range(4):
            words = [f"w{rng.randrange(3000)}" for _ in range(size)]
            rows.append((len(rows), " ".join(words)))
            for _ in range(rng.randrange(9)):
                # A chain of edits: near copies of near copies.
                if rng.random() < 0.5:
                    words = list(words)
                for _ in range(rng.randrange(1 + size // 25)):
                    words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
                text = " ".join(words) + " tail" * rng.randrange(1 + size // 8)
                rows.append((len(rows), text.upper() if rng.random() < 0.1 else text))
    return rows


def test_matches_all_pairs(spark):
    for seed, length, percent in ((1, 4, 85), (2, 5, 80)):
        rows = corpus(random.Random(seed))
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, length, percent).collect()}
        assert got == expected(rows, length, percent)


def test_links_inside_a_crowd(spark, monkeypatch):
    # Texts around one common passage: most are not alike, some are in pairs far from the typical text.
    monkeypatch.setattr(parity_join, "CROWD", 2)
    monkeypatch.setattr(parity_join, "CENTRES", 1)
    rng = random.Random(11)
    passage = [f"p{i}" for i in range(150)]
    rows = []
    for _ in range(40):
        words = passage + [f"u{rng.randrange(10**6)}" for _ in range(rng.choice([20, 35, 60]))]
        rows.append((len(rows), " ".join(words)))
        for _ in range(rng.randrange(3)):
            edited = list(words)
            edited[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(edited)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, 4, 85).collect()}
    assert got == expected(rows, 4, 85)


def test_every_linked_pair_shares_a_symbol():
    from quarry.llm.parity_join import _bands, _symbols

    rng = np.random.default_rng(3)
    for _ in range(300):
        size = int(rng.integers(1, 300))
        a = rng.integers(1, 1 << 62, size).astype(np.uint64)
        b = a[: max(1, -(-size * 85 // 100))]
        keys = []
        floors = _bands(size + 1, 85)
        band = np.searchsorted(floors, len(b), "right") - 1
        for s in (np.unique(a), np.unique(b)):
            found, _ = _symbols(s, np.zeros(len(s), int), np.array([len(s)]), np.array([band]), floors, 85)
            keys.append(set(found.tolist()))
        assert keys[0] & keys[1] or len(a) == len(b)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text, 1), (5, text, 2), (5, text, 2), (9, text + " more", 3), (None, None, None), (7, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node int")
    got = sorted(((r.doc_id or 0), r.n_shingles, r.component_id or 0) for r in similar_groups(docs).collect())
    assert got == [(0, 0, 0), (0, 26, 0), (5, 26, 5), (5, 26, 5), (7, 0, 7), (9, 27, 5)]
    assert similar_groups(docs.where("doc_id > 100")).collect() == []


def test_linked_sets_share_one_of_their_first_shingles():
    rng = np.random.default_rng(5)
    for _ in range(2000):
        percent = int(rng.integers(60, 100))
        common, a, b = (int(n) for n in rng.integers(0, [60, 12, 12]))
        if not common or 100 * common < percent * (common + a + b):
            continue
        places = rng.permutation(common + a + b)
        first, second = places[: common + a], np.r_[places[:common], places[common + a :]]
        small, large = sorted((np.sort(first), np.sort(second)), key=len)
        smaller, larger = parity_join._prefixes(np.array([len(small), len(large)]), percent)
        assert set(small[: smaller[0]].tolist()) & set(large[: larger[1]].tolist())


def test_repeated_ids_keep_their_links(spark):
    first, second = ([f"{c}{i}" for i in range(100)] for c in "ab")
    # Both rows of id 5 have a near copy, and only the one of the second is linked to id 1.
    rows = [(5, " ".join(first)), (5, " ".join(second)), (7, " ".join([*first[:-1], "x"])), (1, " ".join([*second[:-1], "x"]))]
    for order in (rows, rows[::-1]):
        docs = spark.createDataFrame(order, "doc_id long, text string")
        found = sorted((r.doc_id, r.component_id) for r in similar_groups(docs).collect())
        assert found == [(1, 1), (5, 1), (5, 5), (7, 5)]


def test_only_texts_that_may_be_linked_are_compared(spark):
    # Long texts that share half of their words, and near copies around a doubled sketch length.
    half = [f"p{i}" for i in range(3000)]
    texts = {1: [*half, *(f"a{i}" for i in range(3000))], 2: [*half, *(f"b{i}" for i in range(3000))]}
    texts |= {3: [f"c{i}" for i in range(1000)], 4: [f"c{i}" for i in range(1100)]}
    docs = spark.createDataFrame([(d, " ".join(words)) for d, words in texts.items()], "doc_id long, text string")
    checkpoint_root(spark)
    found = docs.mapInArrow(parity_join._emit_sets(5), "doc_id long, n_shingles long, node long").checkpoint()
    node = {r.doc_id: r.node for r in found.collect()}
    pairs = spark.createDataFrame([(node[1], node[2]), (node[3], node[4]), (node[1], node[3])], "a long, b long")
    close = parity_join._close(pairs, found.select("node", "doc_id"), docs, 5, 80)
    assert [(r.a, r.b) for r in close.collect()] == [(node[3], node[4])]
