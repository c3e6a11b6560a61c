"""Global ordinals, top-k and per-group top-k without single-task windows.

``row_number()`` over an unpartitioned window moves every row into one task.
For results that can be as large as the input (a full vocabulary, every
word occurrence), :func:`global_rank` instead range-partitions on the sort
key, numbers rows inside each partition, and adds each partition's offset,
computed from per-partition counts (one row per partition, so broadcasting
them is bounded by the partition count).

Top-k reports use ``orderBy().limit(k)``, which Spark plans as a
``TakeOrderedAndProject``: every task keeps its own k best rows. Per-group
top-k uses a ranking window whose ``rank <= k`` filter Spark turns into a
``WindowGroupLimit`` before the shuffle, so each group receives at most k
rows per map task however large it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

# Low bits of monotonically_increasing_id() hold the row's index in its partition.
_INDEX_BITS = 33


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_rank(df: DataFrame, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """Add a dense 1-based position in ``order`` to every row.

    ``order`` should be a total order (add tie breakers) so that the numbering
    is reproducible. The ordered rows are written once to the checkpoint
    folder; counts and positions are both read from that copy, so they agree
    whatever columns the rows have and however the plan is changed later.
    """
    checkpoint_root(df.sparkSession)
    keys = _cols(order)
    mid = F.monotonically_increasing_id()
    tagged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select(
            "*",
            F.shiftright(mid, _INDEX_BITS).alias("_part"),
            mid.bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)).alias("_idx"),
        )
        .checkpoint()
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_off") + F.col("_idx") + 1).cast("long"))
        .drop("_part", "_idx", "_off")
    )


def top_k(df: DataFrame, k: int, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position."""
    keys = _cols(order)
    best = df.orderBy(*keys).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*keys)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[Column | str], k: int, order: Sequence[Column | str], name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1."""
    w = Window.partitionBy(*_cols(group)).orderBy(*_cols(order))
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= k)


def head_per_group(df: DataFrame, n: int, by: Sequence[Column | str], order: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows of each group (such as each input file).

    Neither random nor a global limit: it reproduces "the first lines of
    every file" whatever the partitioning.
    """
    return top_k_per_group(df, by, n, order, name="_pos").drop("_pos")
