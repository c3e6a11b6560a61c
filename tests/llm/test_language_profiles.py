"""Language identification: held-out accuracy and odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from quarry.llm.language_profiles import identify_language, learn_profiles
from quarry.llm.queries import language_of_documents


def test_held_out_accuracy(spark, data_root):
    found = language_of_documents(spark, f"{data_root}/sf0.01")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = found.join(docs, "doc_id").where("held_out and lang is not null").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, None, "fr"), (4, "1234 !?", "en"),
            (5, "", None), (None, "THE DOG", None), (6, "der Hund " * 5000, None), (6, "und", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_language(docs, learn_profiles(docs)).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in found) == [
        (0, "en"), (1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "de"), (6, "de")
    ]
    nothing = learn_profiles(docs.where("doc_id > 100"))
    assert {r.lang_pred for r in identify_language(docs, nothing).collect()} == {"und"}
    assert identify_language(docs.where("doc_id > 100"), nothing).collect() == []


def _ranked(texts: list[str], size: int) -> list[tuple[int, ...]]:
    """The most frequent n-grams of the texts; on a tie, shorter ones and then smaller letters first."""
    counts: Counter = Counter()
    for text in texts:
        words = "".join(c.lower() if c.isalpha() else " " for c in text).split()
        padded = [ord(c) for c in f" {' '.join(words)} "] if words else []
        for n in (1, 2, 3):
            for i in range(len(padded) - n + 1):
                gram = padded[i : i + n]
                if gram[n // 2] != 32 or n == 2 and gram[0] != 32:
                    counts[(0,) * (3 - n) + tuple(gram)] += 1
    return sorted(counts, key=lambda gram: (-counts[gram], gram))[:size]


def test_equal_to_plain_out_of_place_distance(spark):
    rng = random.Random(7)
    letters = {"a": "aabcdeé", "b": "aabbxyzñ", "c": "абвгaд"}
    # Words of random letters, made up for the test.
    rows = [
        (i, "".join(rng.choice(letters[lang] + "  -7") for _ in range(rng.choice([0, 1, 5, 60, 400]))), lang)
        for i, lang in enumerate(rng.choices("abc", k=90))
    ]
    size = 25
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_language(docs, learn_profiles(docs, size), size).collect()}
    profiles = {lang: _ranked([text for _, text, of in rows if of == lang], size) for lang in "abc"}
    for doc_id, text, _ in rows:
        own = _ranked([text], size)
        if not own:
            assert (found[doc_id].lang_pred, found[doc_id].score) == ("und", 0)
            continue
        apart = {
            lang: sum(abs(profile.index(gram) - i) if gram in profile else size for i, gram in enumerate(own))
            for lang, profile in profiles.items()
        }
        best = min(apart, key=lambda lang: (apart[lang], lang))
        assert found[doc_id].lang_pred == best
        assert found[doc_id].score == pytest.approx(1 - apart[best] / (size * len(own)))
