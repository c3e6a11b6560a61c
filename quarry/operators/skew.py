"""Joins that stay parallel when a few keys hold a large share of the rows.

Looking up every query word in a vocabulary is an equi-join on the word, and
a handful of words ('the', 'of', a crawler's favourite query) can make up a
large share of all occurrences. Hash partitioning would send each such word
to a single task. Adaptive execution cannot split it either: the vocabulary
side is an aggregate (it must be deduplicated), and the run-time skew split
only applies when both sides are plain shuffles.

:func:`salted_join` therefore salts explicitly:

1. :func:`hot_keys` finds the ``top_n`` most frequent keys of the large side
   with their counts (a map-side combined aggregate and a bounded top-k, so
   the result has at most ``top_n`` rows and may be broadcast);
2. a hot key with ``c`` rows is given ``ceil(c / rows_per_task)`` salt
   buckets (at most ``max_buckets``); its rows on the large side get a bucket
   from a hash of other columns, and its single row on the lookup side is
   repeated once per bucket;
3. the join runs on ``(key, bucket)``; every other key has bucket 0.

Results are exactly those of the plain join: every large-side row meets the
lookup row of its key exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 1_000
ROWS_PER_TASK = 1_000_000
MAX_BUCKETS = 1_024


def hot_keys(df: DataFrame, key: str, top_n: int = HOT_KEYS) -> DataFrame:
    """``key, rows``: the ``top_n`` most frequent values of ``key`` in ``df``."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.desc("rows"), F.asc(key)).limit(top_n)


def salted_join(
    large: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    salt_from: Sequence[str],
    hot: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
    max_buckets: int = MAX_BUCKETS,
) -> DataFrame:
    """Join ``large`` to ``lookup`` (one row per key) with hot keys spread out.

    ``how`` is any join type that keeps ``large`` on the left ('left',
    'inner', 'left_semi', 'left_anti'). ``salt_from`` names columns of
    ``large`` whose hash picks a hot row's bucket.
    """
    if hot is None:
        hot = hot_keys(large, key)
    buckets = F.least(
        F.lit(max_buckets), F.greatest(F.lit(1), F.ceil(F.col("rows") / F.lit(rows_per_task)))
    ).cast("int")
    spread = F.broadcast(hot.select(key, buckets.alias("_buckets")))
    left = (
        large.join(spread, key, "left")
        .withColumn(
            "_salt",
            F.coalesce(F.pmod(F.xxhash64(*salt_from), F.col("_buckets")).cast("int"), F.lit(0)),
        )
        .drop("_buckets")
    )
    right = (
        lookup.join(spread, key, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_buckets"), F.lit(1)) - 1)))
        .drop("_buckets")
    )
    return left.join(right, [key, "_salt"], how).drop("_salt")
