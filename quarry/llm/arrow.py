"""Small helpers for functions that map Arrow record batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column and their number in each row (0 for a null list)."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), sizes.astype(np.int64)


def list_column(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column whose row ``i`` takes the next ``sizes[i]`` values."""
    offsets = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def slices(batches: Iterable[pa.RecordBatch], column: str, values: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Rows in pieces whose lists in ``column`` have about ``values`` values together; a longer list is a piece of its own."""
    for batch in batches:
        ends = np.cumsum(lists(batch.column(column))[1])
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + values, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def signed(hashes: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as the signed values that Spark's bigint holds."""
    return hashes.view(np.int64)


class Tally:
    """Counts of 64-bit keys, merged as they come so that memory holds distinct keys only."""

    def __init__(self, pending: int = 1 << 21):
        self._most = pending
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self._size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray | None = None) -> None:
        if counts is None:
            keys, counts = np.unique(keys, return_counts=True)
        self._waiting.append((keys, counts))
        self._size += len(keys)
        if self._size > self._most:
            self._merge()

    def _merge(self) -> None:
        keys = np.concatenate([k for k, _ in self._waiting])
        counts = np.concatenate([c for _, c in self._waiting])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else order
        self._waiting = [(keys[first], np.add.reduceat(counts, first) if len(first) else counts)]
        self._size = len(first)

    def full(self) -> bool:
        """Whether distinct keys alone fill half of the allowed memory."""
        return self._size > self._most // 2 and len(self._waiting) == 1

    def take(self, rows: int = 1 << 17):
        """The keys and counts so far, in pieces; the tally is empty afterwards."""
        if self._waiting:
            self._merge()
            (keys, counts), = self._waiting
            self._waiting, self._size = [], 0
            for start in range(0, len(keys), rows):
                yield keys[start : start + rows], counts[start : start + rows]
