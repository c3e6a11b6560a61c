"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams (one to three characters,
word edges marked by a space) in order of frequency. A text is compared with
every language's profile by the out-of-place distance: for each n-gram of the
text's own profile, how far its rank is from its rank in the language's
profile, or the full profile length where the language lacks it. The nearest
language wins; on a tie, the first by name.

Profiles are learned by Spark from labelled documents, from about
``sample_per_language`` of each language (chosen by a hash of the id), which
fixes the cost of learning while every document is classified whole.

Results for odd rows: a text that is null or has no letter is ``und`` with
score 0, and so is every text when nothing was learned. Rows without a text
or a language teach nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.arrow import Tally
from quarry.llm.words import text_chunks

PROFILE_SIZE = 300
SAMPLE_PER_LANGUAGE = 10_000
UNDETERMINED = "und"
_SPACE = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case letter of every code point, and a space for all that is no letter."""
    table = np.full(0x110000, _SPACE, np.int64)
    for point in range(0x110000):
        character = chr(point)
        if character.isalpha():
            lower = character.lower()
            table[point] = ord(lower) if len(lower) == 1 else point
    return table


def _ngrams(data: np.ndarray, bounds: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For n of 1 to 3, the n-grams of all documents in order and each document's offsets."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
    # One space ends each document, so that no n-gram with letters crosses it.
    codes = np.insert(_letters()[points], starts[1:], _SPACE)
    ends = starts[1:] + np.arange(1, len(bounds))
    keep = codes != _SPACE
    keep[1:] |= keep[:-1].copy()
    position = np.concatenate([[0], np.cumsum(keep)])
    codes = np.concatenate([[_SPACE], codes[keep]])
    closes = np.concatenate([[0], position[ends]]) + 1
    letter = codes != _SPACE
    found, offsets = [], []
    for n in (1, 2, 3):
        last = np.arange(n - 1, len(codes))
        if n == 1:
            grams, inner = codes, letter
        elif n == 2:
            grams, inner = codes[:-1] << 21 | codes[1:], letter[:-1] | letter[1:]
        else:
            grams, inner = codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:], letter[1:-1]
        found.append(grams[inner])
        offsets.append(np.searchsorted(last[inner], closes))
    return found, offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tallies: dict[str, Tally] = {}
    for rows, data, bounds in text_chunks(batches):
        found, offsets = _ngrams(data, bounds)
        labels = np.array(rows.column("lang").to_pylist(), object)
        for label in set(labels):
            tally = tallies.setdefault(label, Tally())
            for grams, at in zip(found, offsets, strict=True):
                chosen = np.repeat(labels == label, np.diff(at))
                tally.add(grams[at[0] : at[-1]][chosen])
    for label, tally in tallies.items():
        for grams, counts in tally.take():
            names = pa.array([label] * len(grams), pa.string())
            yield pa.RecordBatch.from_arrays([names, pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])


def learn_profiles(
    labelled: DataFrame, size: int = PROFILE_SIZE, sample_per_language: int = SAMPLE_PER_LANGUAGE
) -> DataFrame:
    """``lang, gram, rank``: the ``size`` most frequent n-grams of every language.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``, with as many different
    languages as profiles can be sent to every task.
    """
    usable = labelled.where("text is not null and lang is not null").select("doc_id", "text", F.col("lang").cast("string"))
    share = usable.groupBy("lang").agg((F.lit(float(sample_per_language)) / F.count(F.lit(1))).alias("share"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = usable.join(F.broadcast(share), "lang").where(draw < F.col("share")).select("lang", "text")
    counts = sample.mapInArrow(_count_ngrams, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return counts.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < size).select("lang", "gram", "rank")


def _classify(languages: list[str], known: np.ndarray, ranks: np.ndarray, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.arange(size)
        for rows, data, bounds in text_chunks(batches):
            found, offsets = _ngrams(data, bounds)
            names, scores = [], np.zeros(rows.num_rows)
            for d in range(rows.num_rows):
                grams, counts = np.unique(
                    np.concatenate([g[at[d] : at[d + 1]] for g, at in zip(found, offsets, strict=True)]), return_counts=True
                )
                if not len(grams) or not languages:
                    names.append(UNDETERMINED)
                    continue
                top = grams[np.argsort(-counts, kind="stable")[:size]]
                at = np.minimum(np.searchsorted(known, top), len(known) - 1)
                theirs = np.where(known[at] == top, ranks[:, at], -1)
                apart = np.where(theirs < 0, size, np.abs(theirs - places[: len(top)])).sum(1)
                best = int(apart.argmin())
                names.append(languages[best])
                scores[d] = 1 - apart[best] / (size * len(top))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
            )

    return run


def identify_language(docs: DataFrame, profiles: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row; a score of 1 is a profile in the same order.

    ``profiles`` comes from :func:`learn_profiles` with the same ``size``; it
    has ``size`` rows per language and is sent to every task.
    """
    rows = profiles.collect()
    languages = sorted({r.lang for r in rows})
    known = np.unique(np.array([r.gram for r in rows], np.int64))
    ranks = np.full((len(languages), len(known)), -1)
    for r in rows:
        ranks[languages.index(r.lang), np.searchsorted(known, r.gram)] = r["rank"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _classify(languages, known, ranks, size), f"doc_id {kind}, lang_pred string, score double"
    )
