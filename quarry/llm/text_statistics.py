"""Numbers that describe how a text is written, whatever its language.

Shares enter as log odds and counts as logarithms, so that each number is
spread more like a normal distribution than the raw one. Every share counts
something that is rare in ordinary prose and starts from half a case in ten, so
that a text of a few words looks ordinary and not extreme.
"""

from __future__ import annotations

import numpy as np

from quarry.llm.words import Words, find_words, mix, window_hashes

NAMES = [
    "characters",
    "word_length",
    "upper_case",
    "digits",
    "sentence_marks",
    "other_marks",
    "line_breaks",
    "words_said_twice",
    "repeated_words",
    "repeated_pairs",
    "repeated_triples",
    "most_repeated_word",
]

_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_CLASSES = {
    "upper_case": np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
    "digits": np.isin(np.arange(256), list(b"0123456789")),
    "sentence_marks": np.isin(np.arange(256), list(b".,;:?'\"()-")),
    "other_marks": np.isin(np.arange(256), list(b"!#$%&*+/<=>@[\\]^_`{|}~")),
}


def _odds(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Log odds of a share, with half a case in ten added."""
    return np.log((part + 0.5) / (whole - part + 9.5))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeats(hashes: np.ndarray, documents: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Per document, the number of different hashes and how often the most frequent one occurs."""
    keys = np.sort(mix(hashes + mix(documents.astype(np.uint64) + np.uint64(1))) >> np.uint64(24) | documents.astype(np.uint64) << np.uint64(40))
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    owner = (keys[first] >> np.uint64(40)).astype(np.int64)
    most = np.zeros(count, np.int64)
    np.maximum.at(most, owner, np.diff(np.append(first, len(keys))))
    return np.bincount(owner, minlength=count), most


def text_statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of ``NAMES`` for each text; the texts are UTF-8 bytes that end at ``bounds``."""
    count = len(bounds) - 1
    words: Words = find_words(data, bounds, fold_case=True)
    documents = words.documents()
    n_words = np.diff(words.offsets)
    letters = _sums(~_SPACES[data], bounds)
    found = {name: _odds(_sums(chosen[data], bounds), letters) for name, chosen in _CLASSES.items()}
    found["characters"] = np.log1p(_sums((data & 0xC0) != 0x80, bounds))
    found["word_length"] = np.log((letters + 25) / (n_words + 5))
    found["line_breaks"] = _odds(np.minimum(_sums(data == 0x0A, bounds), n_words), n_words)

    twice = (words.hashes[1:] == words.hashes[:-1]) & (documents[1:] == documents[:-1])
    found["words_said_twice"] = _odds(np.bincount(documents[1:][twice], minlength=count), n_words)
    distinct, most = _repeats(words.hashes, documents, count)
    found["repeated_words"] = _odds(n_words - distinct, n_words)
    found["most_repeated_word"] = _odds(np.maximum(most - 1, 0), n_words)
    for length, name in ((2, "repeated_pairs"), (3, "repeated_triples")):
        hashes, starts = window_hashes(words, length)
        n_windows = np.bincount(documents[starts], minlength=count)
        found[name] = _odds(n_windows - _repeats(hashes, documents[starts], count)[0], n_windows)
    return np.stack([found[name] for name in NAMES], axis=1)
