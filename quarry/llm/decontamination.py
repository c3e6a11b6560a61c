"""Benchmark questions in documents, also with other numbers and names.

Words are compared without case and punctuation, and also as a template: a
word with a digit becomes a number, a capitalised word inside a sentence a
name, and a unit of measure a unit. Windows of ``WINDOW`` words are looked up
among those of the benchmark, both as they are and as templates; a template
needs ``LEAST_LITERAL`` words that are no slots. Where a window is found, the
document is laid over the item, and runs of matching windows are passages.

A passage counts if it covers ``LEAST_WORDS`` words (or the whole of a shorter
item) and its slots are consistent: the same value in the item is always the
same value in the document, and different ones stay different. So a question
asked again with other numbers is found, and a chance likeness of templates is
not. Where slots contradict each other, every longest consistent part is
looked at by itself; such parts can overlap. Verbatim text is always consistent.

Items of fewer than ``WINDOW`` words are found where all their words stand in a
row, unchanged; an item of one common word is therefore found in most texts.

The benchmark is a stated set of queries. It is sent to every task in blocks of
``BLOCK`` items, and each block is compared with all documents. A null text
holds nothing. Items without an id are left out; passages in documents without
one are reported with a null id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import Words, find_words, text_chunks, window_hashes, word_ends

WINDOW = 8
LEAST_WORDS = 13
LEAST_LITERAL = 4
BLOCK = 20_000
UNITS = (
    "mm cm m km g mg kg t l ml s ms min h inch inches foot feet yard yards mile miles ounce ounces pound pounds "
    "gram grams kilogram kilograms metre metres meter meters kilometre kilometres kilometer kilometers litre litres "
    "liter liters second seconds minute minutes hour hours day days week weeks month months year years percent cent "
    "cents dollar dollars euro euros degree degrees"
).split()

_NUMBER, _NAME, _UNIT = (np.uint64(n) for n in (1, 2, 3))
_IS_DIGIT = np.zeros(256, np.int64)
_IS_DIGIT[48:58] = 1
_IS_CAPITAL = np.zeros(256, bool)
_IS_CAPITAL[65:91] = True
_NEW_LINE = 10
_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[[ord(c) for c in ".!?:"]] = True


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    return np.sort(find_words(data, np.array([0, len(data)]), fold_case=True, plain=True).hashes)


def _templates(data: np.ndarray, bounds: np.ndarray) -> tuple[Words, np.ndarray]:
    """Words without case and punctuation, and the template word of each."""
    words = find_words(data, bounds, fold_case=True, plain=True)
    template = words.hashes.copy()
    if not len(template):
        return words, template
    last = data[word_ends(data, bounds) - 1]
    opens = np.ones(len(template), bool)
    lines = np.cumsum(data == _NEW_LINE)[words.first]
    opens[1:] = _ENDS_SENTENCE[last[:-1]] | (np.diff(lines) > 0)
    opens[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
    template[_IS_CAPITAL[data[words.first]] & ~opens] = _NAME
    template[np.isin(words.hashes, _unit_hashes())] = _UNIT
    template[np.add.reduceat(_IS_DIGIT[data], words.first) > 0] = _NUMBER
    return words, template


def _windows(words: Words, template: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of all windows as they are, and of the templates with enough literal words."""
    exact, exact_starts = window_hashes(words, WINDOW)
    hashes, starts = window_hashes(Words(template, words.first, words.offsets), WINDOW)
    # A capitalised first word can open a sentence in the item and not in the document.
    named = starts[template[starts] == _NAME]
    opened = template[named[:, None] + np.arange(WINDOW)]
    opened[:, 0] = words.hashes[named]
    flat = Words(opened.ravel(), np.zeros(opened.size, np.int64), np.arange(len(named) + 1) * WINDOW)
    hashes, starts = np.concatenate([hashes, window_hashes(flat, WINDOW)[0]]), np.concatenate([starts, named])
    literal = np.concatenate([[0], np.cumsum(template > _UNIT)])
    opening = (np.arange(len(starts)) >= len(starts) - len(named)).astype(np.int64)
    enough = literal[starts + WINDOW] - literal[starts] + opening >= LEAST_LITERAL
    return np.concatenate([exact, hashes[enough]]), np.concatenate([exact_starts, starts[enough]])


def _pairs(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every row number with each position from its ``low`` to before its ``high``."""
    times = high - low
    return np.repeat(np.arange(len(low)), times), np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())


def _runs(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False]))
    return zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)


def _consistent_parts(theirs: list[int], ours: list[int], places: list[int], size: int) -> Iterator[tuple[int, int]]:
    """The longest parts of a run of ``size`` words in which equal values stand for equal values, both ways.

    The slots at ``places`` hold the values ``theirs`` in the item and ``ours`` in the document.
    """
    start = 0
    last_theirs: dict[int, int] = {}
    last_ours: dict[int, int] = {}
    for k, (a, b) in enumerate(zip(theirs, ours, strict=True)):
        clashes = [j for j in (last_theirs.get(a), last_ours.get(b)) if j is not None and (theirs[j], ours[j]) != (a, b)]
        # An earlier slot with the same pair can hide a clash only if that clash has moved the start already.
        if clashes and places[max(clashes)] >= start:
            yield start, places[k]
            start = places[max(clashes)] + 1
        last_theirs[a] = last_ours[b] = k
    yield start, size


def _passages(same: np.ndarray, equal: np.ndarray, literal: np.ndarray, theirs: np.ndarray, ours: np.ndarray, least: int):
    """First word, size and whether it is verbatim, of every passage in a document laid over an item."""

    def full(flags: np.ndarray) -> np.ndarray:
        return np.convolve(flags, np.ones(WINDOW, np.int64), "valid")

    exact = full(equal) == WINDOW
    found = exact | ((full(same) == WINDOW) & (full(literal) >= LEAST_LITERAL))
    covered = np.convolve(found, np.ones(WINDOW, np.int64)) > 0
    for first, end in _runs(covered):
        if end - first < least:
            continue
        slots = first + np.flatnonzero(~(equal & literal)[first:end])
        for start, stop in _consistent_parts(theirs[slots].tolist(), ours[slots].tolist(), (slots - first).tolist(), end - first):
            if stop - start >= least:
                yield first + start, stop - start, bool(equal[first + start : first + stop].all())


def _search(items: pa.Table):
    batch = pa.RecordBatch.from_arrays([c.combine_chunks() for c in items.columns], items.column_names)
    _, data, bounds = next(text_chunks([batch], chunk_bytes=1 << 62))
    asked, asked_template = _templates(data, bounds)
    known, known_starts = _windows(asked, asked_template)
    order = np.argsort(known, kind="stable")
    known, known_starts = known[order], known_starts[order]
    item_of = asked.documents()
    sizes = np.diff(asked.offsets)
    item_ids = batch.column("item_id")
    short = {}
    for size in range(1, WINDOW):
        hashes, starts = window_hashes(asked, size)
        whole = sizes[item_of[starts]] == size
        if whole.any():
            order = np.argsort(hashes[whole], kind="stable")
            short[size] = hashes[whole][order], item_of[starts[whole]][order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_chunks(batches):
            words, template = _templates(data, bounds)
            document_of = words.documents()
            hashes, starts = _windows(words, template)
            row, place = _pairs(np.searchsorted(known, hashes, "left"), np.searchsorted(known, hashes, "right"))
            at, theirs = starts[row], known_starts[place]
            # One alignment: a document and an item with the same distance between a word and its counterpart.
            alignments = np.unique(np.stack([document_of[at], item_of[theirs], at - theirs], 1), axis=0)
            found = []
            for document, item, shift in alignments.tolist():
                first = max(words.offsets[document], asked.offsets[item] + shift)
                end = min(words.offsets[document + 1], asked.offsets[item + 1] + shift)
                ours, asked_words = slice(first, end), slice(first - shift, end - shift)
                a, b = asked.hashes[asked_words], words.hashes[ours]
                equal = a == b
                same = equal | (asked_template[asked_words] == template[ours])
                literal = equal & ((asked_template[asked_words] > _UNIT) | (template[ours] > _UNIT))
                for start, size, verbatim in _passages(same, equal, literal, a, b, min(LEAST_WORDS, sizes[item])):
                    found.append((document, item, first + start - words.offsets[document], size, verbatim))
            columns = [np.array(c, np.int64) for c in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 5
            for size, (wanted, of) in short.items():
                hashes, starts = window_hashes(words, size)
                row, place = _pairs(np.searchsorted(wanted, hashes, "left"), np.searchsorted(wanted, hashes, "right"))
                at = starts[row]
                more = [document_of[at], of[place], at - words.offsets[document_of[at]], np.full(len(at), size), np.ones(len(at))]
                columns = [np.concatenate([c, m.astype(np.int64)]) for c, m in zip(columns, more, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").take(pa.array(columns[0])),
                    item_ids.take(pa.array(columns[1])),
                    pa.array(columns[2]),
                    pa.array(columns[3]),
                    pa.array(columns[4] > 0),
                ],
                ["doc_id", "item_id", "first_word", "n_words", "verbatim"],
            )

    return run


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, block: int = BLOCK) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, verbatim``: benchmark passages in documents.

    ``benchmark`` has ``item_id`` and ``text``; ``verbatim`` is false where
    numbers, names or units were changed.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    blocks = max(1, -(-items.count() // block))
    kinds = {f.name: f.dataType.simpleString() for f in [docs.schema["doc_id"], items.schema["item_id"]]}
    schema = f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, first_word bigint, n_words bigint, verbatim boolean"
    texts = docs.select("doc_id", "text")
    found = []
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).toArrow()
        if part.num_rows:
            found.append(texts.mapInArrow(_search(part), schema))
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)
