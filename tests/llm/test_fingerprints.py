"""Fingerprints: agreement with exact similarity, neighbours, odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quarry.llm.fingerprints import BINS, fingerprint, likeness, with_next


def test_likeness_follows_the_exact_similarity(spark):
    rng = random.Random(2)
    rows = []
    for i in range(60):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([30, 120, 700]))]
        keep = int(len(words) * rng.random())
        other = words[:keep] + [f"v{rng.randrange(10**6)}" for _ in range(len(words) - keep)]
        a, b = ({tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in (words, other))
        rows.append((" ".join(words), "\n".join(other).upper(), len(a & b) / len(a | b)))
    pairs = spark.createDataFrame(rows, "a string, b string, exact double")
    marks = pairs.select("exact", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    found = marks.select("exact", likeness(F.col("a"), F.col("b")).alias("got"), "a").collect()
    errors = [r.got - r.exact for r in found]
    assert all(len(r.a) == BINS for r in found)
    assert abs(sum(errors) / len(errors)) < 0.02 and max(map(abs, errors)) < 0.25


def test_odd_texts(spark):
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "ONE "), (5, "two words"), (6, "a " * 30000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = {r.doc_id: r.f for r in docs.select("doc_id", fingerprint(F.col("text")).alias("f")).collect()}
    assert marks[0] == marks[1] == marks[2] == "" and marks[3] == marks[4] != marks[5]
    assert len(marks[3]) == len(marks[6]) == BINS
    alike = spark.range(1).select(likeness(F.lit(""), F.lit("")), likeness(F.lit(""), F.lit(marks[3]))).first()
    assert tuple(alike) == (1.0, 0.0)


def test_next_document(spark):
    ids = [-5000, -1, 0, 3, 1023, 1024, 5000, 5001, 10**12]
    docs = spark.createDataFrame([(i, str(i)) for i in ids] + [(None, "x")], "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.next_text for r in with_next(docs, ["text"]).collect()}
    assert got == {None: None, **{i: str(n) for i, n in zip(ids, ids[1:] + ids[:1], strict=True)}}
    one = with_next(docs.where("doc_id = 3"), ["text"]).collect()
    assert [(r.doc_id, r.next_text) for r in one] == [(3, "3")]
    assert with_next(docs.where("doc_id = 4"), ["text"]).collect() == []


def test_short_texts_differ(spark):
    marks = spark.range(3000).select(fingerprint(F.concat(F.lit("word"), "id")).alias("f"))
    assert marks.distinct().count() == 3000


def test_repeated_ids_have_one_order(spark):
    rows = [(1, "b"), (1, "a"), (2, "d"), (2, "c"), (None, "x"), (None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.text: r.next_text for r in with_next(docs, ["text"]).collect()}
    assert got == {"a": "b", "b": "c", "c": "d", "d": "a", "x": None, "y": None}
