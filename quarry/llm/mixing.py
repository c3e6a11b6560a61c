"""How often to repeat documents so that domains reach target weights.

Documents belong to domains softly. A classifier learned from a labelled
table gives every document a probability for each domain. The expected tokens
of a domain are then the sum over documents of rate x tokens x probability,
and non-negative rates are fitted by projected-gradient least squares so that
these sums match the targets. Rates start at 1 and change only as far as the
targets ask for.

* The classifier is a multinomial logistic regression on which words a text
  has, out of those that a chi-squared test ties to a domain. It is fitted on
  at most about ``SAMPLE_ROWS`` labelled documents and applied to all.
* Probabilities are rounded to hundredths, so documents with equal ones have
  equal rates, and Spark sums their tokens once. Each gradient step is one
  aggregate over these sums; a document's rate follows from the few numbers
  of each step, so no state is kept per document.
* Steps are scaled by how much the tokens of all domains move together, which
  a few numbers per pair of domains tell. Targets within reach are met after
  about five steps. Where no rates meet them, the fit ends when a step no
  longer brings it nearer, and logs what is missing.

Results for odd rows: a text that is null or has no word has no tokens and
the probabilities of the labelled sample at large. Repeated rows count each.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow import list_column, signed
from quarry.llm.words import find_words, text_chunks

SAMPLE_ROWS = 10_000
LEAST_DOCUMENTS = 5
STEPS = 60
TOLERANCE = 1e-4
# A step that lowers the squared error by a smaller share is the last.
LEAST_GAIN = 0.01

log = logging.getLogger(__name__)


def _features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of every document, their offsets, and the number of words."""
    words = find_words(data, bounds, fold_case=True, plain=True)
    document = words.documents()
    order = np.lexsort((words.hashes, document))
    hashes, document = words.hashes[order], document[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
    return signed(hashes[new]), np.searchsorted(document[new], np.arange(len(bounds))), np.diff(words.offsets)


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros((1, values.shape[1])), np.cumsum(values, 0, dtype=float)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(1, keepdims=True))
    return odds / odds.sum(1, keepdims=True)


class NothingLabelled(ValueError):
    """No labelled document has a text to learn from."""


def _least_chi_squared(words: int, domains: int) -> float:
    """What under one of so many words exceeds by chance, if none is tied to a domain."""
    free, rarity = domains - 1, math.log(max(words, 1))
    return free + 2 * math.sqrt(free * rarity) + 2 * rarity


@dataclass
class DomainModel:
    """A weight of every known word and a constant, per domain. ``known`` is sorted."""

    domains: list[str]
    known: np.ndarray
    weights: np.ndarray
    constant: np.ndarray

    def probabilities(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Of documents with these distinct words; the last row of ``weights`` is for unknown ones."""
        at = np.searchsorted(self.known, words)
        at[np.append(self.known, 0)[at] != words] = len(self.known)
        return _softmax(_sums(self.weights[at], offsets) + self.constant)


def without_labels(domains: list[str]) -> DomainModel:
    """A model that holds all ``domains`` equally likely, for a corpus that nobody has labelled."""
    size = len(domains)
    return DomainModel(domains, np.zeros(0, np.int64), np.zeros((1, size)), np.zeros(size))


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, bounds in text_chunks(batches):
        words, offsets, _ = _features(data, bounds)
        yield pa.RecordBatch.from_arrays(
            [rows.column("domain"), list_column(words, np.diff(offsets), pa.int64())], ["domain", "words"]
        )


def domains_of_labels(labels: DataFrame) -> DataFrame:
    """``doc_id, domain`` from the quality and toxicity labels."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "high").when(F.col("quality") == 0, "low")
    return labels.select("doc_id", domain.alias("domain"))


def learn_domains(docs: DataFrame, labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DomainModel:
    """A classifier from ``labelled`` (``doc_id``, ``domain``) and the texts in ``docs``."""
    usable = labelled.where("doc_id is not null and domain is not null").select("doc_id", "domain").distinct()
    share = sample_rows / max(1, usable.count())
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 24)) < F.lit(share * (1 << 24)))
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("domain", "text")
    sample = texts.mapInArrow(_sample_features, "domain string, words array<bigint>").toArrow()
    names = np.array(sample["domain"].to_pylist(), object)
    domains = sorted(set(names))
    if not domains:
        raise NothingLabelled("no labelled document has a text in docs")
    truth = (names[:, None] == np.array(domains, object)).astype(float)
    lists = sample["words"].combine_chunks()
    row = np.repeat(np.arange(len(names)), np.diff(lists.offsets.to_numpy()))
    known, word = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    seen = np.stack([np.bincount(word, y[row], len(known)) for y in truth.T], 1)
    documents = seen.sum(1)
    expected = documents[:, None] * truth.mean(0)
    least = _least_chi_squared(len(known), len(domains))
    telling = (documents >= LEAST_DOCUMENTS) & (((seen - expected) ** 2 / expected).sum(1) >= least)
    chosen = telling[word]
    words, row, known = known[word[chosen]], row[chosen], known[telling]
    at = np.searchsorted(known, words)
    offsets = np.searchsorted(row, np.arange(len(names) + 1))
    # Gradient steps scaled by each weight's own past gradients.
    model = DomainModel(domains, known, np.zeros((len(known) + 1, len(domains))), np.log(truth.mean(0)))
    past = np.full((len(known), len(domains)), 10.0)
    for _ in range(STEPS):
        error = model.probabilities(words, offsets) - truth
        slope = np.stack([np.bincount(at, e[row], len(known)) for e in error.T], 1) + 0.3 * model.weights[:-1]
        past += slope**2
        model.weights[:-1] -= 0.5 * slope / np.sqrt(past)
    return model


def _predict(model: DomainModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_chunks(batches):
            words, offsets, tokens = _features(data, bounds)
            shares = np.round(model.probabilities(words, offsets), 2)
            sizes = np.full(len(shares), shares.shape[1])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(tokens), list_column(shares.ravel(), sizes, pa.float64())],
                ["doc_id", "n_tokens", "domains"],
            )

    return run


def domain_shares(docs: DataFrame, model: DomainModel) -> DataFrame:
    """``doc_id, n_tokens, domains``: probabilities in the order of ``model.domains``."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_predict(model), f"doc_id {kind}, n_tokens bigint, domains array<double>")


def _rate(steps: list[list[float]]) -> Column:
    """The rate after these gradient steps, each given as a change per domain."""
    rate = F.lit(1.0)
    if not steps:
        return rate
    flat = ";".join(",".join(map(repr, step)) for step in steps)
    changes = F.transform(F.split(F.lit(flat), ";"), lambda s: F.split(s, ",").cast("array<double>"))

    def move(now: Column, change: Column) -> Column:
        slope = F.aggregate(F.zip_with("domains", change, lambda p, c: p * c), F.lit(0.0), lambda a, x: a + x)
        return F.greatest(F.lit(0.0), now - slope)

    return F.aggregate(changes, rate, move)


def expected_tokens(shares: DataFrame, domains: int) -> list[float]:
    """The expected tokens of each of so many domains in rows of :func:`domain_shares`."""
    row = shares.agg(*[F.sum(F.get("domains", F.lit(d)) * F.col("n_tokens")) for d in range(domains)]).first()
    return [total or 0.0 for total in row]


def fit_rates(shares: DataFrame, targets: list[float], tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``rate`` to the rows of :func:`domain_shares`.

    ``targets`` holds the wanted tokens of every domain. Errors are measured
    against a domain's present tokens; a domain without any cannot grow. The
    fit ends when the errors add up to ``tolerance`` of all tokens, or when no
    step lowers them any more.
    """
    alike = shares.groupBy("domains").agg(F.sum("n_tokens").alias("n")).checkpoint()
    size = len(targets)
    share = [F.get("domains", F.lit(d)) for d in range(size)]

    def measured(path: list[list[float]]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of every domain after these steps, and how they respond to a change of each domain's rate."""
        rated = alike.where("n > 0").select("domains", "n", _rate(path).alias("rate")).where("rate > 0")
        together = [F.sum(F.col("n") * a * b) for a in share for b in share]
        row = rated.agg(*[F.sum(F.col("n") * F.col("rate") * a) for a in share], *together).first()
        sums = np.array([x or 0.0 for x in row])
        return sums[:size], sums[size:].reshape(size, size)

    path: list[list[float]] = []
    present, response = measured(path)
    weight = np.where(present > 0, 1 / np.maximum(present, 1e-9), 0.0)
    missing, damping, gain = present - np.array(targets), 1e-3, 1.0
    while np.abs(missing).sum() > tolerance * present.sum() and gain >= LEAST_GAIN and damping < 10:
        step = np.linalg.pinv(response + damping * np.diag(present), hermitian=True) @ missing
        totals, then = measured([*path, step.tolist()])
        left = totals - np.array(targets)
        error = weight @ missing**2
        nearer = 1 - weight @ left**2 / error if error > 0 else 0.0
        if nearer > 0:
            path.append(step.tolist())
            missing, response, damping, gain = left, then, damping / 4, nearer
        else:
            damping *= 4
    if np.abs(missing).sum() > tolerance * present.sum():
        log.warning("No rates meet the targets; tokens above them by domain: %s", missing.round().tolist())
    return shares.withColumn("rate", _rate(path))
