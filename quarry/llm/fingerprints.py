"""Compact document fingerprints by one-permutation MinHash.

Every five-word shingle of a text is hashed once. The top bits of the hash
choose one of ``BINS`` bins, and each bin keeps its smallest hash. An empty
bin copies the value of a non-empty one, picked by a hash of the two bin
numbers (optimal densification): texts that fill the same bins pick alike.
Each value is hashed with its bin's number, so that copies of one value differ,
and the four lowest bits are stored as one hexadecimal digit: a fingerprint is
a string of ``BINS`` digits. Two unrelated values agree
in four bits once in sixteen times; :func:`likeness` corrects for that.

All of it is built-in column functions on one row: no shuffle, no Python. A
text that is null or has no word has the empty fingerprint, which is like
another empty one and unlike any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.expressions import let, shingles, words
from quarry.operators.ranking import global_rank

BINS = 128
SHINGLE_WORDS = 5
_SHIFT = 64 - BINS.bit_length() + 1
_DIGITS = "0123456789abcdef"
_IDS_PER_GROUP = 1024
# Factor and offset of each try of an empty bin.
_TRIES = [(37, 11), (91, 54), (113, 29), (53, 101), (75, 7), (21, 83), (101, 62), (59, 120)]


def _bin(value: Column) -> Column:
    """Bins are numbered from -BINS / 2, in the order of the signed hashes."""
    return F.shiftright(value, _SHIFT)


def _minima(hashes: Column) -> Column:
    """The smallest hash of every non-empty bin, by bin."""

    def first_of_bin(ordered: Column) -> Column:
        return F.filter(ordered, lambda v, i: (i == 0) | (_bin(v) != _bin(F.get(ordered, i - 1))))

    return let(F.sort_array(hashes), first_of_bin)


def _densified(minima: Column) -> Column:
    """One value for every bin.

    An empty bin tries other bins in an order of its own: a few by
    multiplication, which mostly finds one, then all by a hash.
    """
    every = F.sequence(F.lit(-BINS // 2).cast("bigint"), F.lit(BINS // 2 - 1).cast("bigint"))

    def fill(bins: Column) -> Column:
        def value(own: Column, number: Column) -> Column:
            tries = [F.get(bins, (number * a + b) % BINS) for a, b in _TRIES]
            draws = F.transform(minima, lambda v: F.struct(F.xxhash64(number, _bin(v)).alias("draw"), v.alias("v")))
            return F.coalesce(own, *tries, F.array_min(draws)["v"])

        return F.transform(bins, value)

    def spread(filled: Column) -> Column:
        return F.transform(every, lambda number: F.get(minima, F.array_position(filled, number).cast("int") - 1))

    return F.when(F.size(minima) == BINS, minima).otherwise(let(let(F.transform(minima, _bin), spread), fill))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: ``BINS`` hexadecimal digits, or none without words."""

    def digits(minima: Column) -> Column:
        def digit(value: Column, number: Column) -> Column:
            low = F.xxhash64(value, number).bitwiseAND(F.lit(15)).cast("int")
            return F.substring(F.lit(_DIGITS), low + 1, F.lit(1))

        low = F.transform(_densified(minima), digit)
        return F.when(F.size(minima) > 0, F.array_join(low, "")).otherwise("")

    hashes = shingles(words(F.lower(F.coalesce(text, F.lit("")))), SHINGLE_WORDS)
    return let(_minima(hashes), digits)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the shingle sets behind two fingerprints."""
    same = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: F.when(x == y, 1).otherwise(0))
    agreeing = F.aggregate(same, F.lit(0), lambda total, x: total + x) / F.lit(float(BINS))
    corrected = F.greatest(F.lit(0.0), (agreeing - 1 / 16) / (1 - 1 / 16))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(corrected)


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the following document id; the first follows the last.

    Ids are grouped by value, at most ``_IDS_PER_GROUP`` different ones in a
    group, and each group also gets a copy of the first document of the group
    after it. So every document finds its neighbour within a small group.
    Of rows with one id, the order of ``columns`` decides. ``docs`` has an
    integer ``doc_id``; rows without one stay and have nothing next.
    """
    group = F.floor(F.col("doc_id") / _IDS_PER_GROUP).alias("_group")
    rows = docs.where("doc_id is not null").select(group, F.lit(0).alias("_guest"), "doc_id", *columns)
    firsts = global_rank(rows.groupBy("_group").agg(F.min("doc_id").alias("doc_id")), ["_group"], "_at")
    last = F.broadcast(firsts.agg(F.max("_at").alias("_last")))
    guests = (
        firsts.join(last, F.lit(True))
        .select("doc_id", F.when(F.col("_at") == 1, F.col("_last")).otherwise(F.col("_at") - 1).alias("_at"))
        .join(firsts.select("_at", "_group"), "_at")
        .select("_group", "doc_id")
    )
    copies = rows.drop("_group").join(guests, "doc_id").select("_group", F.lit(1).alias("_guest"), "doc_id", *columns)
    order = Window.partitionBy("_group").orderBy("_guest", "doc_id", *columns)
    found = rows.unionByName(copies).select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    nothing = [F.lit(None).cast(docs.schema[c].dataType).alias(f"next_{c}") for c in columns]
    unplaced = docs.where("doc_id is null").select("doc_id", *columns, *nothing)
    return found.where("_guest = 0").drop("_group", "_guest").unionByName(unplaced)
