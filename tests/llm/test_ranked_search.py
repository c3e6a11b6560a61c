"""Ranked search against scores of every document, computed one by one."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest

from quarry.llm.queries import documents_for_benchmark_items
from quarry.llm.ranked_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _ranked(docs, items, k):
    """``{item_id: [(doc_id, score), ...]}`` by the definition."""
    counted = [(i, Counter(terms)) for i, text in docs if (terms := _terms(text))]
    total = sum(c.total() for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    n = len(counted)
    out = {}
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 50 + 50 * c.total() * n // total
            parts = [(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))), c[t]) for t in set(_terms(text)) if t in c]
            score = sum(w * (10**9 * tf // (1000 * tf + 20 * m)) for w, tf in parts)
            if score > 0:
                scores.append((i, score))
        scores.sort(key=lambda x: (-x[1], x[0] is None, x[0]))
        if scores:
            out[item] = scores[:k]
    return out


def _found(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (str(r.item_id), r.rank)):
        out.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r.rank == len(out[r.item_id])
    return out


@pytest.mark.parametrize("cells", [400, 6_000_000])
def test_equals_scores_of_all_documents(spark, cells):
    """Small pieces, so that lists and blocks are skipped, and one large piece."""
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 30, 200])))) for i in range(1500)]
    docs += [(2000 + i, docs[7][1]) for i in range(40)]
    items = [(i, ", ".join(rng.choices(words, k=12)).upper()) for i in range(25)]
    got = search(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"),
        k=10,
        queries=9,
        cells=cells,
    )
    assert _found(got) == _ranked(docs, items, 10)


def test_odd_rows(spark):
    docs = [(1, "Éa b-b"), (1, "Éa b-b"), (None, "éa éa B"), (None, "Éa b-b"), (2, None), (3, ""), (4, "--"), (5, "\x7fb\x00" * 50000), (6, "other words")]
    items = [(1, "b"), (1, "Éa"), (2, None), (3, "!"), (4, "absent"), (None, "other")]
    rows = [(*d, "x") for d in docs]
    found = _found(search(spark.createDataFrame(rows, "doc_id long, text string, terms string"), spark.createDataFrame(items, "item_id long, text string")))
    assert found == _ranked(docs, [(1, "b Éa"), (None, "other")], 50)
    none = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert search(none, asked).count() == 0
    assert search(spark.createDataFrame(docs, "doc_id long, text string"), asked.limit(0)).count() == 0


def test_documents_for_benchmark_items(spark, sf0001):
    tables = [spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")) for t in ("documents", "benchmark")]
    docs, items = ([tuple(r) for r in t.select(t.columns[0], "text").collect()] for t in tables)
    assert _found(documents_for_benchmark_items(spark, sf0001)) == _ranked(docs, items, 50)
