"""Scores of texts under a byte-level context-tree weighting model.

A byte is coded as eight binary decisions. Every decision has a
Krichevsky-Trofimov estimate in each context of 0 to ``depth`` preceding
bytes, and context-tree weighting mixes the estimates of all depths: at every
context the weight of stopping there, against splitting further, follows from
how well either codes the training data. A text ends with a mark that no
UTF-8 text contains, so the probabilities of all texts sum to one.

The model has no size limit: Spark counts every byte string of the training
texts, and the counts stay a table. Strings with the same two last context
bytes lie together, since all their longer contexts do, and each such group is
weighed in one piece. Only the contexts of no or one byte, at most 65,535
decisions, pass through the driver. The result is one probability for every
distinct string of the texts to score. Each task looks up the most frequent
strings itself; all others are joined.

Beside the model's score, every text gets a unigram word score with add-one
smoothing from the counts of all training words. They are looked up in the
same way.

Results for odd rows: a null text is scored as an empty one. With no training
rows every decision has probability one half.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow import Tally, signed
from quarry.llm.words import find_words, text_chunks
from quarry.session import checkpoint_root

DEPTH = 5
COMMON_STRINGS = 1 << 20
COMMON_WORDS = 1 << 16
_END = 0xFF
_GROUP_BYTES = 2
_WORD, _STRING = 0, 1

Level = tuple[np.ndarray, np.ndarray, np.ndarray]


def _strings(data: np.ndarray, bounds: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with its ``depth`` predecessors, packed with the byte lowest; offsets by document.

    Zeros stand before a text and the end mark after it.
    """
    sizes = np.diff(bounds)
    offsets = bounds + np.arange(len(bounds))
    at = np.arange(len(data)) + np.repeat(np.arange(len(sizes)) * (depth + 1) + depth, sizes)
    padded = np.zeros(len(data) + len(sizes) * (depth + 1), np.int64)
    padded[at] = data
    ends = bounds[1:] + np.arange(1, len(bounds)) * (depth + 1) - 1
    padded[ends] = _END
    strings = padded.copy()
    for k in range(1, depth + 1):
        strings[k:] |= padded[:-k] << (8 * k)
    real = np.zeros(len(padded), bool)
    real[at] = True
    real[ends] = True
    return strings[real], offsets


def _count(of_chunk, names: list[str]):
    """Counts of the 64-bit keys that ``of_chunk`` finds, merged over a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()

        def rows() -> Iterator[pa.RecordBatch]:
            for keys, counts in tally.take():
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names)

        for _, data, bounds in text_chunks(batches):
            tally.add(of_chunk(data, bounds))
            if tally.full():
                yield from rows()
        yield from rows()

    return run


def count_words(docs: DataFrame) -> DataFrame:
    """``word, c``: hash and count of every word of all texts, A to Z lower-cased."""
    counts = docs.select("text").mapInArrow(
        _count(lambda data, bounds: signed(find_words(data, bounds, fold_case=True).hashes), ["word", "c"]),
        "word bigint, c bigint",
    )
    return counts.groupBy("word").agg(F.sum("c").alias("c"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    y = x + 8
    below = np.ones_like(x)
    for k in range(8):
        below *= x + k
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(below)


def _decisions(strings: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes of ``strings``, a context and the leading bits of a byte each, with their zeros and ones."""
    order = np.argsort(strings)
    strings, counts = strings[order], counts[order].astype(float)
    byte, context = strings & 255, strings >> 8
    found = []
    for k in range(8):
        # In the order of the strings, equal nodes are neighbours.
        nodes = context << 8 | (256 | byte) >> (8 - k)
        first = np.flatnonzero(np.diff(nodes, prepend=-1))
        totals, ones = (np.add.reduceat(c, first) if len(first) else c for c in (counts, counts * (byte >> (7 - k) & 1)))
        found.append((nodes[first], totals - ones, ones))
    nodes, zeros, ones = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.argsort(nodes)
    return nodes[order], zeros[order], ones[order]


def _short(nodes: np.ndarray, depth: int) -> np.ndarray:
    return (nodes >> 8 & ((1 << 8 * depth) - 1)) << 8 | nodes & 255


def _shorten(nodes: np.ndarray, sums: list[np.ndarray], depth: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The nodes with only ``depth`` context bytes, and their sums."""
    short, at = np.unique(_short(nodes, depth), return_inverse=True)
    return short, [np.bincount(at, s, len(short)) for s in sums]


def _weigh(
    nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, split: np.ndarray | None, depth: int, least: int
) -> tuple[list[Level], np.ndarray, list[np.ndarray]]:
    """Levels of ``depth`` down to ``least`` context bytes: nodes, estimates of a one, weights of stopping.

    ``split`` is the log probability of the data of each node under its longer
    contexts, None where there are none. The last level's nodes come again with
    their zeros, ones and log probability, from which shorter contexts follow.
    """
    levels = []
    for d in range(depth, least - 1, -1):
        total = zeros + ones
        coded = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(total + 1) - math.log(math.pi)
        weight = np.ones(len(nodes))
        if split is not None:
            weight = 1 / (1 + np.exp(np.clip(split - coded, -500, 500)))
            coded = np.logaddexp(coded, split) - math.log(2)
        levels.append((nodes, (ones + 0.5) / (total + 1), weight))
        sums = [zeros, ones, coded]
        if d > least:
            nodes, (zeros, ones, split) = _shorten(nodes, sums, d - 1)
    return levels, nodes, sums


def _mix(levels: list[Level]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Nodes of every level and the probability of a one where no longer context is known."""
    mixed = []
    shorter, sums, rest = None, np.zeros(1), np.ones(1)
    for d, (nodes, estimate, weight) in enumerate(reversed(levels)):
        at = np.searchsorted(shorter, _short(nodes, d - 1)) if d else np.zeros(len(nodes), np.int64)
        before, left = sums[at], rest[at]
        mixed.append((nodes, before + left * estimate))
        shorter, sums, rest = nodes, before + left * weight * estimate, left * (1 - weight)
    return mixed[::-1]


def log_probability(strings: np.ndarray, levels: list[Level]) -> np.ndarray:
    """log10 of the probability of each string's last byte after the bytes before it.

    ``levels`` go from the longest contexts to the empty one. Contexts without data leave it to the shorter ones.
    """
    mixed = _mix(levels)
    total = np.zeros(len(strings))
    byte = strings & 255
    for k in range(8):
        decisions = strings >> 8 << 8 | (256 | byte) >> (8 - k)
        one = np.full(len(strings), 0.5)
        unknown = np.arange(len(strings))
        for d, (nodes, probability) in zip(range(len(mixed) - 1, -1, -1), mixed, strict=True):
            if len(nodes):
                wanted = _short(decisions[unknown], d)
                at = np.minimum(np.searchsorted(nodes, wanted), len(nodes) - 1)
                known = nodes[at] == wanted
                one[unknown[known]] = probability[at[known]]
                unknown = unknown[~known]
        total += np.log10(np.where(byte >> (7 - k) & 1, one, 1 - one))
    return total


def _whole_groups(batches: Iterator[pa.RecordBatch], least: int = 1 << 18) -> Iterator[list[np.ndarray]]:
    """Columns ``string, n, asked`` in pieces of whole groups, which lie together in the input."""
    held: list[list[np.ndarray]] = []
    size, last = 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        near = batch.column("near").to_numpy()
        columns = [batch.column(c).to_numpy() for c in ("string", "n", "asked")]
        others = np.flatnonzero(near != last) if size >= least else near[:0]
        if len(others):
            held.append([c[: others[0]] for c in columns])
            yield [np.concatenate(c) for c in zip(*held, strict=True)]
            held, size, columns = [], 0, [c[others[0] :] for c in columns]
        held.append(columns)
        size, last = size + len(columns[0]), near[-1]
    if held:
        yield [np.concatenate(c) for c in zip(*held, strict=True)]


def _long_contexts(strings: np.ndarray, counts: np.ndarray, depth: int, least: int):
    seen = counts > 0
    return _weigh(*_decisions(strings[seen], counts[seen]), None, depth, least)


def string_scores(docs: DataFrame, training: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``string, asked, log``: each distinct string of ``docs``, its occurrences there and its log10 probability.

    A string is a byte with the ``depth`` (1 to 6) bytes before it; the model is learned from ``training``.
    """
    if not 1 <= depth <= 6:
        raise ValueError("depth must be 1 to 6")
    checkpoint_root(docs.sparkSession)
    group = min(_GROUP_BYTES, depth)

    def strings(texts: DataFrame) -> DataFrame:
        return texts.select("text").mapInArrow(
            _count(lambda data, bounds: _strings(data, bounds, depth)[0], ["string", "n"]), "string bigint, n bigint"
        )

    none = F.lit(0).cast("bigint")
    both = strings(training).withColumn("asked", none).unionByName(
        strings(docs).select("string", none.alias("n"), F.col("n").alias("asked"))
    )
    near = F.shiftright("string", 8).bitwiseAND(F.lit((1 << 8 * group) - 1))
    # Partitions keep their rows and order when they are read again, so one shuffle serves both passes.
    counts = (
        both.withColumn("near", near)
        .repartition("near")
        .groupBy("near", "string")
        .agg(F.sum("n").alias("n"), F.sum("asked").alias("asked"))
        .sortWithinPartitions("near")
        .checkpoint()
    )

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, n, _ in _whole_groups(batches):
            _, nodes, sums = _long_contexts(found, n, depth, group)
            short, sums = _shorten(nodes, sums, group - 1)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (short, *sums)], ["node", "zeros", "ones", "split"])

    sums = [F.sum(c).alias(c) for c in ("zeros", "ones", "split")]
    short = counts.mapInArrow(summaries, "node bigint, zeros double, ones double, split double")
    short = short.groupBy("node").agg(*sums).orderBy("node").toArrow()
    short_levels, _, _ = _weigh(*[short[c].to_numpy() for c in ("node", "zeros", "ones", "split")], group - 1, 0)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, n, asked in _whole_groups(batches):
            levels, _, _ = _long_contexts(found, n, depth, group)
            # Sorted strings are looked up faster.
            order = np.argsort(found)
            order = order[asked[order] > 0]
            found, asked = found[order], asked[order]
            logs = log_probability(found, levels + short_levels)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(asked), pa.array(logs)], ["string", "asked", "log"])

    return counts.mapInArrow(scores, "string bigint, asked bigint, log double")


def _lookup(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys a sorted table holds, and their values (0 for others)."""
    known_keys, values = table
    if not len(known_keys):
        return np.zeros(len(keys), bool), np.zeros(len(keys))
    at = np.minimum(np.searchsorted(known_keys, keys), len(known_keys) - 1)
    known = known_keys[at] == keys
    return known, np.where(known, values[at], 0)


def _times(keys: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys of each document, the documents and how often each key occurs there."""
    order = np.lexsort((keys, documents))
    keys, documents = keys[order], documents[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (documents[1:] != documents[:-1])
    first = np.flatnonzero(new)
    return keys[first], documents[first], np.diff(np.r_[first, len(keys)])


def _score(depth: int, strings_table, words_table, end_score: float, end_known: bool):
    """Scores by the frequent strings and words of each text, and one row for every other one of a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_chunks(batches):
            size = rows.num_rows
            strings, offsets = _strings(data, bounds, depth)
            unique, inverse = np.unique(strings, return_inverse=True)
            known, logs = _lookup(strings_table, unique)
            score = np.add.reduceat(logs[inverse], offsets[:-1])
            rare = np.flatnonzero(~known[inverse])
            rare_strings = _times(strings[rare], np.searchsorted(offsets, rare, "right") - 1)

            words = find_words(data, bounds, fold_case=True)
            hashes, documents = signed(words.hashes), words.documents()
            known, logs = _lookup(words_table, hashes)
            base = end_score + np.bincount(documents, logs, size)
            n_known = np.bincount(documents[known], minlength=size) + end_known
            rare_words = _times(hashes[~known], documents[~known])

            keys, of, times = (np.concatenate(c) for c in zip(rare_words, rare_strings, strict=True))
            kinds = np.repeat(np.array([_WORD, _WORD, _STRING], np.int8), [size, len(rare_words[0]), len(rare_strings[0])])
            # A document's own row meets no word: it only has to go somewhere.
            own = strings[offsets[:-1]] * 0x9E3779B1 + np.arange(size)
            zeros = np.zeros(len(keys), np.int64)
            columns = {
                "row": rows.column("row").take(pa.array(np.r_[np.arange(size), of])),
                "doc_id": pa.concat_arrays([rows.column("doc_id"), pa.nulls(len(keys), rows.column("doc_id").type)]),
                "kind": pa.array(kinds),
                "key": pa.array(np.r_[own, keys]),
                "times": pa.array(np.r_[np.zeros(size, np.int64), times]),
                "n_tokens": pa.array(np.r_[np.diff(words.offsets) + 1, zeros]),
                "n_known": pa.array(np.r_[n_known, zeros]),
                "base_score": pa.array(np.r_[base, zeros]),
                "score": pa.array(np.r_[score, zeros]),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


def _frequent(table: DataFrame, count: str, most: int) -> Column:
    """Condition for about the ``most`` most frequent rows of ``table``; ties at the limit are left out."""
    rows = table.count()
    if rows <= most:
        return F.lit(True)
    limit = table.agg(F.percentile_approx(count, F.lit(1 - most / rows), F.lit(10_000))).first()[0]
    return F.col(count) > limit


def _sorted_table(table: DataFrame, key: str, value: Column) -> tuple[np.ndarray, np.ndarray]:
    found = table.select(F.col(key).alias("key"), value.alias("value")).toArrow()
    keys, values = found["key"].to_numpy(), found["value"].to_numpy()
    order = np.argsort(keys)
    return keys[order], values[order]


def score_texts(
    docs: DataFrame,
    training: DataFrame,
    depth: int = DEPTH,
    common_strings: int = COMMON_STRINGS,
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """Scores of every text in ``docs`` by what ``training`` holds; both have ``doc_id`` and ``text``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``;
    scores are log10 probabilities. Every row of ``docs`` gets its own, also where ids repeat or are null.
    ``common_strings`` and ``common_words`` set how many are looked up inside tasks; the result does not depend on them.
    """
    checkpoint_root(docs.sparkSession)
    counts = count_words(training).checkpoint()
    ends = training.count()
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    tokens, scale = total + ends, float(total + ends + distinct + (ends > 0) + 1)
    word_score = F.log10((F.col("c") + 1) / F.lit(scale))
    words_table = _sorted_table(counts.where(_frequent(counts, "c", common_words)), "word", word_score)
    strings = string_scores(docs, training, depth).checkpoint()
    frequent = _frequent(strings, "asked", common_strings)
    strings_table = _sorted_table(strings.where(frequent), "string", F.col("log"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    # Written first, so that a recomputed task finds the same numbers.
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").checkpoint()
    parts = numbered.mapInArrow(
        _score(depth, strings_table, words_table, math.log10((ends + 1) / scale), ends > 0),
        f"row bigint, doc_id {kind}, kind tinyint, key bigint, times bigint, "
        "n_tokens bigint, n_known bigint, base_score double, score double",
    )
    values = counts.select(F.lit(_WORD).cast("tinyint").alias("kind"), F.col("word").alias("key"), word_score.alias("value"))
    values = values.unionByName(
        strings.where(~frequent).select(F.lit(_STRING).cast("tinyint").alias("kind"), F.col("string").alias("key"), F.col("log").alias("value"))
    )
    is_word, times = F.col("kind") == _WORD, F.col("times")
    unknown = F.lit(-math.log10(scale))
    joined = parts.join(values, ["kind", "key"], "left").select(
        "row",
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.when(is_word & F.col("value").isNotNull(), times).otherwise(0)).alias("n_known"),
        (F.col("base_score") + F.when(is_word, times * F.coalesce("value", unknown)).otherwise(0.0)).alias("base_score"),
        (F.col("score") + F.when(is_word, 0.0).otherwise(times * F.col("value"))).alias("score"),
    )
    sums = joined.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *[F.sum(x).alias(x) for x in ("n_tokens", "n_known", "base_score", "score")])
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(tokens).alias("train_tokens"), "base_score", "score")
