"""Column expressions on whole texts that stay inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACES = "\x20\x09\x0a\x0b\x0c\x0d"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """Runs of characters other than spaces and the controls U+0009 to U+000D."""
    trimmed = F.trim(text, F.lit(_SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def fold_case(text: Column) -> Column:
    """A to Z in lower case, all else unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(word_list: Column, length: int) -> Column:
    """Hash of every run of ``length`` words; of the whole list where it is shorter."""

    def runs(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - length, F.lit(0)))
        return F.when(
            F.size(hashes) > 0, F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(length)]))
        ).otherwise(F.array().cast("array<bigint>"))

    return let(F.transform(word_list, lambda w: F.xxhash64(w)), runs)
