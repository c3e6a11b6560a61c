"""Corrections for query words that no title holds.

Comparing every missing word with every title word would take their product. Two
words within ``d`` edits have a common shortened form instead: at most ``d``
characters deleted from each. That still holds for their first ``PREFIX``
characters alone, so every word has a bounded number of forms however long it is,
and an equi-join on the forms finds all candidates. The edit distance then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import vocab_words
from quarry.plans.words import word_counts, word_occurrences

PREFIX = 12
SHORTEST = 3
LONG_WORD = 6


def _shorter_by_one(text: Column) -> Column:
    """All strings left when one character is deleted."""
    places = F.sequence(F.lit(1), F.length(text))
    shorter = F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.when(F.length(text) > 0, shorter).otherwise(F.array().cast("array<string>"))


def _with_forms(words: DataFrame, word: str, most_deleted: int | Column) -> DataFrame:
    """``words`` once per shortened form of ``word``: its hash ``form`` and the characters ``deleted``."""
    start = words.withColumn("_start", F.substring(word, 1, PREFIX))
    once = start.withColumn("_once", F.array_distinct(_shorter_by_one(F.col("_start"))))
    twice = F.array_distinct(F.flatten(F.transform("_once", _shorter_by_one)))
    levels = F.array(F.array("_start"), F.col("_once"), F.when(F.lit(most_deleted) > 1, twice))
    by_level = once.select(*words.columns, F.posexplode(levels).alias("deleted", "_forms"))
    return by_level.select(*words.columns, "deleted", F.explode("_forms").alias("_form")).select(
        *words.columns, "deleted", F.xxhash64("_form").alias("form")
    )


def spelling_suggestions(log: DataFrame, titles: DataFrame) -> DataFrame:
    """The nearest title word for every query word that no title holds: ``word, n, suggestion, distance``.

    One edit is allowed, two from ``LONG_WORD`` characters on; words under
    ``SHORTEST`` characters get no suggestion. Of equally near title words the more
    frequent one is taken, then the first in byte order.
    """
    known = word_counts(titles.select(F.explode(vocab_words("title")).alias("word")))
    missing = word_counts(word_occurrences(log)).join(known, "word", "left_anti").where(F.length("word") >= SHORTEST)
    missing = missing.withColumn("allowed", F.when(F.length("word") >= LONG_WORD, 2).otherwise(1))
    near = _with_forms(known.select(F.col("word").alias("suggestion"), F.col("n").alias("in_titles")), "suggestion", 2)
    pairs = _with_forms(missing, "word", F.col("allowed")).join(near.withColumnRenamed("deleted", "cut"), "form")
    pairs = pairs.where((F.col("cut") <= F.col("allowed")) & (F.abs(F.length("word") - F.length("suggestion")) <= F.col("allowed")))
    compared = pairs.withColumn("distance", F.levenshtein("word", "suggestion")).where("distance <= allowed")
    best = F.min(F.struct("distance", -F.col("in_titles"), "suggestion")).alias("best")
    return compared.groupBy("word", "n").agg(best).select("word", "n", "best.suggestion", "best.distance")
