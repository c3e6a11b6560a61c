"""Passage removal against a direct comparison of every window."""

from __future__ import annotations

import random
import re

from quarry.llm.substring_dedup import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, length=13):
    windows = {}
    texts = {}
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        texts[doc_id] = words
        for i in range(len(words) - length + 1):
            key = tuple(words[i : i + length])
            windows[key] = min(windows.get(key, doc_id), doc_id)
    out = {}
    for doc_id, words in texts.items():
        gone = set()
        for i in range(len(words) - length + 1):
            if windows[tuple(words[i : i + length])] < doc_id:
                gone.update(range(i, i + length))
        out[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def test_matches_direct_comparison(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(40)] + ["é", "x y", "Ab", "ab"]
    passages = [[rng.choice(vocabulary) for _ in range(n)] for n in (12, 13, 14, 30, 80)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "one")]
    for doc_id in range(4, 80):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(passages)
        rows.append((doc_id, "".join(w + rng.choice([" ", "\n", "  ", "\x0b"]) for w in words)))
    rows += [(200, rows[20][1]), (201, rows[20][1]), (202, "same " * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(docs).collect()}
    assert got == expected(rows)


def test_spans_and_odd_rows(spark):
    shared = " ".join(f"s{i}" for i in range(20))
    rows = [(1, f"a b {shared} c", "x"), (2, f"{shared} d", "y"), (None, shared, "z"), (3, shared, None), (3, shared, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, anchors string")
    got = sorted(((r.doc_id or 0), [tuple(s) for s in r.repeats], r.kept_text) for r in remove_repeats(docs).collect())
    assert got == [(0, [], shared), (1, [], rows[0][1]), (2, [(0, 20)], "d"), (3, [(0, 20)], ""), (3, [(0, 20)], "")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(docs).collect() == []


def test_repeated_ids_lose_only_what_their_own_text_repeats(spark):
    shared = " ".join(f"s{i}" for i in range(20))
    other = " ".join(f"o{i}" for i in range(60))
    rows = [(1, shared), (2, f"{shared} end"), (2, other), (2, "three words only"), (2, f"{other} {shared}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.kept_text) for r in remove_repeats(docs).collect())
    assert got == sorted([(1, shared), (2, "end"), (2, other), (2, "three words only"), (2, other)])
