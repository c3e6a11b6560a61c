"""Word positions and 64-bit word hashes of whole texts, over Arrow buffers.

A word is a run of characters other than the space and the controls from tab
to carriage return (U+0009 to U+000D). Hashing works on the UTF-8 bytes of
many documents at once, so no Python object is made per word. Batches are cut
into chunks of about ``CHUNK_BYTES`` (a longer document is a chunk of its
own), which bounds the memory of the intermediate arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD1B54A32D192ED03)

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_CODES[_IS_SPACE] = 0
_FOLDED_CODES = _CODES[_LOWER]
_IS_MARK = np.isin(_BYTES, list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))

_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for later chunks."""
    if len(_powers[base]) < n:
        grown = np.full(max(n, 2 * CHUNK_BYTES), base, np.uint64)
        grown[0] = 1
        _powers[base] = np.cumprod(grown)
    return _powers[base][:n]


@dataclass
class Words:
    """The words of several documents in order.

    ``hashes`` has one value per word and ``first`` its first byte;
    document ``d`` has words ``offsets[d]`` to ``offsets[d + 1] - 1``.
    """

    hashes: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    def documents(self) -> np.ndarray:
        """The document number of every word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def text_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with the UTF-8 bytes of their texts and each text's bounds in them.

    A null text has no bytes.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        _, offsets, values = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
        start = 0
        while start < len(texts):
            stop = int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1
            stop = min(max(stop, start + 1), len(texts))
            bounds = offsets[start : stop + 1]
            yield batch.slice(start, stop - start), data[bounds[0] : bounds[-1]], bounds - bounds[0]
            start = stop


def find_words(data: np.ndarray, bounds: np.ndarray, fold_case: bool = False, plain: bool = False) -> Words:
    """Words of the documents in ``data``; ``fold_case`` lower-cases A to Z.

    With ``plain``, ASCII punctuation before or after a word does not count.
    """
    letter = ~_IS_SPACE[data]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    opening = bounds[:-1][bounds[:-1] < len(data)]
    begins[opening] = letter[opening]
    first = np.flatnonzero(begins)
    offsets = np.searchsorted(first, bounds)
    if not len(first):
        return Words(np.zeros(0, np.uint64), first, offsets)
    # The sum of code * base**position over a word, moved back to position 0.
    terms = (_FOLDED_CODES if fold_case else _CODES)[data]
    origin = first
    if plain:
        terms[_IS_MARK[data]] = 0
        solid = np.append(np.flatnonzero(terms), len(data) - 1)
        origin = solid[np.searchsorted(solid[:-1], first)]
    terms *= _powers_of(_BASE, len(data))
    hashes = np.add.reduceat(terms, first)
    hashes *= _powers_of(_INVERSE, len(data))[origin]
    return Words(mix(hashes), first, offsets)


def word_ends(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The byte after every word, in the order of :func:`find_words`."""
    letter = ~_IS_SPACE[data]
    ends = letter.copy()
    ends[:-1] &= ~letter[1:]
    closing = bounds[1:][bounds[1:] > 0] - 1
    ends[closing] = letter[closing]
    return np.flatnonzero(ends) + 1


def window_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every run of ``length`` words inside one document."""
    count = len(words.hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = words.hashes[:count].copy()
    for k in range(1, length):
        hashes *= _STEP
        hashes += words.hashes[k : k + count]
    last = np.repeat(words.offsets[1:], np.diff(words.offsets))[:count]
    starts = np.flatnonzero(np.arange(length, length + count) <= last)
    return mix(hashes[starts]), starts


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every document: ``(hashes, offsets)``, sorted within one.

    A document with fewer than ``length`` words but at least one has its
    whole word sequence as its only shingle.
    """
    hashes, starts = window_hashes(words, length)
    documents = np.searchsorted(words.offsets, starts, "right") - 1
    counts = np.diff(words.offsets)
    short = np.flatnonzero((counts > 0) & (counts < length))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(length - 1):
            has = counts[short] > k
            whole[has] = whole[has] * _STEP + words.hashes[words.offsets[short[has]] + k]
        # The word count keeps a short sequence apart from any full shingle.
        hashes = np.concatenate([hashes, mix(whole + counts[short].astype(np.uint64))])
        documents = np.concatenate([documents, short])
    order = np.lexsort((hashes, documents))
    hashes, documents = hashes[order], documents[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (documents[1:] != documents[:-1])
    hashes, documents = hashes[new], documents[new]
    return hashes, np.searchsorted(documents, np.arange(len(counts) + 1))
