"""Quality scores: held-out accuracy, the densities' formula, and odd rows."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from quarry.llm.quality import Discriminant, _discriminant, learn_quality, measure_texts, score_quality
from quarry.llm.queries import quality_of_documents
from quarry.llm.text_statistics import NAMES, text_statistics


def _of(text: str) -> dict[str, float]:
    data = np.frombuffer(text.encode(), np.uint8)
    return dict(zip(NAMES, text_statistics(data, np.array([0, len(data)]))[0]))


def _odds(part, whole):
    return math.log((part + 0.5) / (whole - part + 9.5))


def test_statistics_of_a_text():
    found = _of("The the CAT sat.\nÉté 12 | the CAT sat. ok")
    wanted = {
        "characters": math.log(1 + 41),
        "upper_case": _odds(7, 33),
        "digits": _odds(2, 33),
        "sentence_marks": _odds(2, 33),
        "other_marks": _odds(1, 33),
        "line_breaks": _odds(1, 11),
        "words_said_twice": _odds(1, 11),
        "repeated_words": _odds(4, 11),
        "most_repeated_word": _odds(2, 11),
        "repeated_pairs": _odds(2, 10),
        "repeated_triples": _odds(1, 9),
        "word_length": math.log((33 + 25) / (11 + 5)),
    }
    assert set(found) == set(wanted)
    for name, value in wanted.items():
        assert math.isclose(found[name], value), name


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    found = quality_of_documents(spark, folder).where("held_out").join(labels, "doc_id")
    right = {r.quality: r.share for r in found.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("share")).collect()}
    assert right[0] > 0.97 and right[1] > 0.97


def test_probability_follows_both_normal_densities():
    rng = np.random.default_rng(5)
    size = len(NAMES)
    groups = [rng.normal(0, 1, (4000, size)), rng.normal(0.3, 1.5, (12000, size))]
    rows = [np.hstack([np.ones((len(g), 1)), g]) for g in groups]
    model = _discriminant(np.stack([r.T @ r for r in rows]))
    asked = rng.normal(0.1, 1.2, (200, size))
    # Odds of the true densities; what is learned from 16,000 rows comes near them.
    bad = -0.5 * (asked**2).sum(1) + math.log(1 / 4)
    good = -0.5 * (((asked - 0.3) / 1.5) ** 2).sum(1) - size * math.log(1.5) + math.log(3 / 4)
    assert np.abs(model.probability(asked) - 1 / (1 + np.exp(bad - good))).max() < 0.15


def test_odd_rows(spark):
    rows = [(1, "plain words here"), (1, "plain words here"), (None, None), (2, ""), (3, "no no no no " * 20000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")
    measured = measure_texts(docs).cache()
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert learn_quality(measured, none) == Discriminant(0.5)
    one = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id long, quality int")
    assert learn_quality(measured, one) == Discriminant(1.0)
    both = spark.createDataFrame([(1, 1), (1, 1), (3, 0), (9, 0)], "doc_id long, quality int")
    scores = score_quality(measured, learn_quality(measured, both)).collect()
    assert len(scores) == 5 and all(0 <= r.score <= 1 for r in scores)
    by_id = {r.doc_id: r.score for r in scores}
    assert by_id[1] > 0.5 > by_id[3]
    empty = measure_texts(docs.limit(0))
    assert score_quality(empty, learn_quality(empty, both)).count() == 0
