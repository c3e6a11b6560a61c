"""Text quality by a regularised quadratic discriminant.

Every text becomes a few numbers (:mod:`quarry.llm.text_statistics`). Both classes
of labelled texts are described by a normal distribution of these numbers: a mean
and a covariance, which is drawn towards the covariance of both classes together
and a little towards a round one, so that few labels are enough. A text's score is
the probability of the good class, from the difference of both log densities. The
Cholesky factor of each covariance is computed once and then gives the Mahalanobis
distance of any text by one matrix product.

The distributions need counts, sums and sums of products only. Spark adds them up
over all labelled texts, so nothing is sampled and the driver sees a few hundred
numbers.

Results for odd rows: a null text counts as empty and is scored like any other.
Rows that repeat a document id, or have none, each get their own score. A label row
that repeats counts again; one without an id or value does not count. Where a class
has no labels at all, the score of every text is the share of good labels, or one
half without any.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow import list_column, lists
from quarry.llm.text_statistics import NAMES, text_statistics
from quarry.llm.words import text_chunks

# A class covariance weighs as if this many texts of both classes were added to its own.
POOLED_TEXTS = 200
ROUND_SHARE = 1e-3


@dataclass
class Class:
    """A normal distribution: ``factor`` maps centred numbers to independent ones of variance 1."""

    log_share: float
    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        """Up to a constant that all classes share."""
        distance = (((rows - self.mean) @ self.factor.T) ** 2).sum(axis=1)
        return self.log_share + np.log(np.diag(self.factor)).sum() - distance / 2


@dataclass
class Discriminant:
    """The two classes, or the share of good labels where a class is missing."""

    good_share: float
    classes: tuple[Class, Class] | None = None

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The probability of the good class for every row of statistics."""
        if not self.classes:
            return np.full(len(rows), self.good_share)
        bad, good = (one.log_density(rows) for one in self.classes)
        return 1 / (1 + np.exp(np.clip(bad - good, -700, 700)))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, bounds in text_chunks(batches):
        found = text_statistics(data, bounds)
        column = list_column(found.ravel(), np.full(len(found), len(NAMES)), pa.float64())
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), column], ["doc_id", "statistics"])


def measure_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, statistics`` for every row of ``docs``."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_measure, f"doc_id {kind}, statistics array<double>")


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return lists(batch.column("statistics"))[0].reshape(-1, len(NAMES))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted sums of 1, of every number and of every product of two, for both classes."""
    size = len(NAMES) + 1
    sums = np.zeros((2, size, size))
    for batch in batches:
        rows = np.hstack([np.ones((batch.num_rows, 1)), _rows(batch)])
        for label, name in enumerate(("bad", "good")):
            sums[label] += (rows * batch.column(name).to_numpy()[:, None]).T @ rows
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "total"])


def learn_quality(measured: DataFrame, labels: DataFrame) -> Discriminant:
    """A discriminant from ``measured`` texts and ``labels`` (``doc_id, quality``, 1 for good and 0 for bad)."""
    votes = labels.groupBy("doc_id").agg(
        F.count_if(F.col("quality") == 0).alias("bad"), F.count_if(F.col("quality") == 1).alias("good")
    )
    known = measured.join(votes, "doc_id").select("statistics", "bad", "good")
    totals = known.mapInArrow(_moments, "place bigint, total double").groupBy("place").agg(F.sum("total").alias("total"))
    size = len(NAMES) + 1
    sums = np.zeros(2 * size * size)
    for row in totals.collect():
        sums[row["place"]] = row["total"]
    return _discriminant(sums.reshape(2, size, size))


def _discriminant(sums: np.ndarray) -> Discriminant:
    n = sums[:, 0, 0]
    if not n.all():
        return Discriminant(float(n[1] / n.sum()) if n.any() else 0.5)
    means = sums[:, 0, 1:] / n[:, None]
    scatters = sums[:, 1:, 1:] - n[:, None, None] * means[:, :, None] * means[:, None, :]
    pooled = scatters.sum(axis=0) / n.sum()
    scale = np.sqrt(np.maximum(np.diag(pooled), 1e-6))
    classes = []
    for count, mean, scatter in zip(n, means, scatters):
        covariance = (scatter + POOLED_TEXTS * pooled) / (count + POOLED_TEXTS) / np.outer(scale, scale)
        spread = max(np.trace(covariance) / len(scale), 1e-3)
        covariance = (1 - ROUND_SHARE) * covariance + ROUND_SHARE * spread * np.eye(len(scale))
        factor = np.linalg.inv(np.linalg.cholesky(covariance)) / scale
        classes.append(Class(float(np.log(count / n.sum())), mean, factor))
    return Discriminant(float(n[1] / n.sum()), (classes[0], classes[1]))


def score_quality(measured: DataFrame, model: Discriminant) -> DataFrame:
    """``doc_id, score``: the probability that a text is good, for every row of ``measured``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.probability(_rows(batch)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    return measured.mapInArrow(run, f"doc_id {measured.schema['doc_id'].dataType.simpleString()}, score double")
