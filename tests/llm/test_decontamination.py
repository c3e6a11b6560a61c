"""Benchmark passages: verbatim, with other values, and near misses. The questions are made up for the test."""

from __future__ import annotations

import random

from quarry.llm.decontamination import benchmark_passages

ITEM = (
    "A train leaves the station with 120 passengers and Maria counts 45 more at the next stop, "
    "so how many passengers does Maria see after 3 hours?"
)
CHANGED = ITEM.replace("120", "77").replace("45", "12").replace("Maria", "Peter").replace("3", "9")
MIXED_UP = ITEM.replace("Maria counts", "Peter counts").replace("120", "45")


def test_passages(spark):
    rng = random.Random(6)

    def filler():
        return " ".join(f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(40))

    texts = [f"{filler()} {x} {filler()}" for x in (ITEM, ITEM.lower().upper().lower(), CHANGED, MIXED_UP, "", ITEM[:40])]
    texts += [None, "", ITEM, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    items = [(7, ITEM), (8, "too short"), (9, None), (None, ITEM), (10, "1 2 3 4 5 6 7 8 9 10 11 12 13 14")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.verbatim) for r in found if r.doc_id in (0, 2, 8)} == {(0, 7, True), (2, 7, False), (8, 7, True)}
    assert {r.doc_id for r in found} <= {0, 1, 2, 3, 8, 9}
    unchanged = len(ITEM[ITEM.index("counts") :].split())
    assert [r.n_words for r in found if r.doc_id == 3 and r.verbatim] == [unchanged]
    assert [tuple(r)[1:] for r in found if r.doc_id == 9] == [(10, 0, 14, True)]
    assert [(r.first_word, r.n_words) for r in found if r.doc_id == 8] == [(0, len(ITEM.split()))]
    in_blocks = benchmark_passages(docs, benchmark, block=1).collect()
    assert sorted(map(tuple, in_blocks)) == sorted(map(tuple, found))
    assert benchmark_passages(docs, benchmark.where("item_id < 0")).collect() == []
    assert benchmark_passages(docs.where("doc_id < 0"), benchmark).collect() == []


def test_short_items(spark):
    items = [(1, "Which river runs through Paris?"), (2, "Each box holds 12 red pens and 7 caps"), (3, "Only three words"), (4, "")]
    texts = [
        "He asked: which river runs through Paris and why",
        "Which river runs through Rome?",
        "Exercises\nEach box holds 12 red pens and 7 caps",
        "Exercises\nEach box holds 30 red pens and 5 caps",
        "Exercises - Each box holds 30 red pens and 5 caps",
        "Each box holds 12 red pens and",
        "only three",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 2, 5, True), (2, 2, 1, 9, True), (3, 2, 1, 9, False), (4, 2, 2, 9, False)]


def test_one_edited_value(spark):
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(60)]
    words[10] = words[20] = words[30] = "250"
    edited = [*words[:20], "900", *words[21:]]
    docs = spark.createDataFrame([(1, " ".join(edited))], "doc_id long, text string")
    found = benchmark_passages(docs, spark.createDataFrame([(5, " ".join(words))], "item_id long, text string")).collect()
    assert (1, 5, 21, 39, True) in set(map(tuple, found))


def test_documents_without_an_id_are_searched(spark):
    docs = spark.createDataFrame([(None, "so " + ITEM), (None, "clean"), (1, ITEM)], "doc_id long, text string")
    items = spark.createDataFrame([(7, ITEM)], "item_id long, text string")
    assert {r.doc_id for r in benchmark_passages(docs, items).collect()} == {None, 1}
