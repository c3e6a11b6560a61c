"""Removal of passages that an earlier document already holds.

Seed and extend, in three distributed steps:

1. *Seeds.* Every window of ``length`` words is represented by its smallest
   five-word hash (winnowing). Equal windows have equal anchors, and adjacent
   windows mostly share one, so about one word in five yields a row. Anchors
   found in a single document cannot start a repeat and are dropped.
2. *Extension.* Around each remaining seed, every window over it is compared
   by its own hash with the documents that hold the same window; the smallest
   document id keeps it.
3. *Maximal repeats.* Overlapping repeated windows of a document merge into
   spans, which are cut from its text.

Texts that repeat an earlier one word for word are known by their digest and
skip the first two steps.

Rows meet only through aggregates with a map-side combine and equi-joins with
one row per window, so a common passage is never expanded into pairs. All
places of one window are joined in one task, as rows of three numbers.

Results for odd rows: a null text has no words. A document without an id is
returned whole and is compared with nothing. Rows that repeat a document id
never remove each other's words, and each loses only what is in its own text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow import lists, signed
from quarry.llm.words import Words, find_words, mix, text_chunks, window_hashes, word_ends

WINDOW_WORDS = 13
SEED_WORDS = 5
_LOW_BITS = (1 << 32) - 1


def _window_anchors(words: Words, length: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window: its hash, its anchor and its first word."""
    windows, starts = window_hashes(words, length)
    grams, gram_starts = window_hashes(words, seed)
    if not len(starts):
        return windows, windows, starts
    at = np.searchsorted(gram_starts, starts)
    anchors = grams[at]
    for k in range(1, length - seed + 1):
        np.minimum(anchors, grams[at + k], out=anchors)
    return windows, anchors, starts


def _per_document(anchors: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """One value for an anchor inside one document of a chunk."""
    return mix(anchors + documents.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _emit_anchors(length: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_chunks(batches):
            words = find_words(data, bounds)
            _, anchors, starts = _window_anchors(words, length, seed)
            documents = words.documents()[starts]
            _, one = np.unique(_per_document(anchors, documents), return_index=True)
            one.sort()
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(anchors[one])), rows.column("doc_id").take(pa.array(documents[one]))],
                ["anchor", "doc_id"],
            )

    return run


def _emit_windows(length: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_chunks(batches):
            words = find_words(data, bounds)
            windows, anchors, starts = _window_anchors(words, length, seed)
            documents = words.documents()[starts]
            seeds, sizes = lists(rows.column("anchors"))
            of = np.repeat(np.arange(len(sizes)), sizes)
            seeded = np.isin(_per_document(anchors, documents), _per_document(seeds.view(np.uint64), of))
            documents = documents[seeded]
            first = (starts[seeded] - words.offsets[documents]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(windows[seeded])), rows.column("doc_id").take(pa.array(documents)), pa.array(first)],
                ["window", "doc_id", "first"],
            )

    return run


def _by_id(docs: DataFrame) -> DataFrame:
    """Ids and texts, dealt by id; Spark shuffles them once for all joins of a query."""
    return docs.select("doc_id", "text").repartition("doc_id")


def _is_copy() -> Column:
    return F.coalesce(F.array_contains("copies", F.md5("text")), F.lit(False))


def copied_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, copies``: digests of the texts that a smaller document id has word for word."""
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", F.md5("text").alias("digest"))
    holder = texts.groupBy("digest").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("other"))
    copies = texts.join(holder.where("holder < other"), "digest").where("holder < doc_id")
    return copies.groupBy("doc_id").agg(F.collect_set("digest").alias("copies"))


def _place(first: Column, window: Column) -> Column:
    """The first word of a window with 32 bits of its hash, which tell it from another text's with the same id."""
    return F.shiftleft(first.cast("bigint"), 32).bitwiseOR(window.bitwiseAND(F.lit(_LOW_BITS)))


def repeated_windows(docs: DataFrame, length: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """``doc_id, starts``: places of the windows that a smaller document id also holds.

    Copies of whole texts take no part: the first of them has the same
    windows and a smaller id.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    first_texts = _by_id(docs).join(copied_texts(docs), "doc_id", "left").where(~_is_copy()).select("doc_id", "text")
    anchors = first_texts.mapInArrow(_emit_anchors(length, seed), f"anchor bigint, doc_id {kind}")
    shared = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    seeds = anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    # Left joins only: a filter on one use of the texts would make it a second shuffle.
    windows = _by_id(docs).join(seeds, "doc_id", "left").mapInArrow(
        _emit_windows(length, seed), f"window bigint, doc_id {kind}, first int"
    )
    holder = windows.groupBy("window").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("other"))
    repeated = windows.join(holder.where("holder < other"), "window").where("holder < doc_id")
    return repeated.groupBy("doc_id").agg(F.collect_set(_place(F.col("first"), F.col("window"))).alias("starts"))


def _spans(flags: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of true flags inside each document: document, first word, word after the last."""
    opens, closes = flags.copy(), flags.copy()
    opens[1:] &= ~flags[:-1]
    closes[:-1] &= ~flags[1:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(flags))]
    opens[edge] = flags[edge]
    closes[edge - 1] = flags[edge - 1]
    first, after = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    document = np.searchsorted(offsets, first, "right") - 1
    return document, first - offsets[document], after - offsets[document]


def _join_words(data: np.ndarray, first: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each document's words joined by one space; ``offsets`` counts words by document."""
    spaced = np.ones(len(first), np.int64)
    spaced[offsets[:-1][np.diff(offsets) > 0]] = 0
    sizes = ends - first + spaced
    at = np.concatenate([[0], np.cumsum(sizes)])
    out = data[np.repeat(first - spaced - at[:-1], sizes) + np.arange(at[-1])]
    out[at[:-1][spaced == 1]] = 0x20
    bounds = pa.py_buffer(at[offsets].astype(np.int32))
    return pa.StringArray.from_buffers(len(offsets) - 1, bounds, pa.py_buffer(out))


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_chunks(batches):
            words, ends = find_words(data, bounds), word_ends(data, bounds)
            starts, sizes = lists(rows.column("starts"))
            starts = starts.astype(np.int64)
            at = np.repeat(words.offsets[:-1], sizes) + (starts >> 32)
            windows, firsts = window_hashes(words, length)
            place = np.searchsorted(firsts, at)
            own = np.append(firsts, -1)[place] == at
            own &= np.append(signed(windows), 0)[place] & _LOW_BITS == starts & _LOW_BITS
            at = at[own]
            change = np.zeros(len(ends) + 1, np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, at + length, -1)
            copied = rows.column("copied").to_numpy(zero_copy_only=False) & (np.diff(words.offsets) >= length)
            removed = (np.cumsum(change)[:-1] > 0) | np.repeat(copied, np.diff(words.offsets))
            total = np.concatenate([[0], np.cumsum(removed)])
            document, first, after = _spans(removed, words.offsets)
            pairs = pa.StructArray.from_arrays(
                [pa.array(first.astype(np.int32)), pa.array((after - first).astype(np.int32))], ["first", "words"]
            )
            of = np.searchsorted(document, np.arange(rows.num_rows + 1)).astype(np.int32)
            kept = ~removed
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(np.diff(words.offsets)),
                    pa.array(np.diff(total[words.offsets])),
                    _join_words(data, words.first[kept], ends[kept], words.offsets - total[words.offsets]),
                    pa.ListArray.from_arrays(pa.array(of), pairs),
                ],
                ["doc_id", "n_words", "n_removed", "kept_text", "repeats"],
            )

    return run


def remove_repeats(docs: DataFrame, length: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """Every document without the passages that a smaller document id also holds.

    ``docs`` has ``doc_id`` and ``text``. Returns, for each row, ``doc_id``,
    ``n_words``, ``n_removed``, ``kept_text`` (the kept words joined by one
    space) and ``repeats`` (the maximal removed spans: first word and number
    of words).
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        _by_id(docs)
        .join(copied_texts(docs), "doc_id", "left")
        .join(repeated_windows(docs, length, seed), "doc_id", "left")
        .select("doc_id", "text", "starts", _is_copy().alias("copied"))
        .mapInArrow(
            _cut(length),
            f"doc_id {kind}, n_words bigint, n_removed bigint, kept_text string, "
            "repeats array<struct<first: int, words: int>>",
        )
    )
