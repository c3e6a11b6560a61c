"""Shards of nearly equal size in which equal texts stay together.

Longest-processing-time scheduling: groups of equal texts are taken by size,
largest first, and each goes to the shard with the least bytes so far, found
through a heap. The heap runs on the driver, so it gets a bounded number of
items: a group that alone exceeds ``1 / BUNDLES`` of all bytes is an item (there
are at most ``BUNDLES`` of these), and all smaller groups are bundled by a hash
of their text. A bundle is a small part of a shard, which keeps sizes near
equal, and the table of items is small enough to broadcast.

A null text counts as an empty one. Repeated rows are rows of one group.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 24
BUNDLES = 1 << 14
ROW_BYTES = 8
_CELLS = 1024


def row_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus the fixed cost of a row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def longest_first(sizes: list[int], shards: int) -> list[int]:
    """The shard of every item, the largest items first, each to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    places = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, shard = loads[0]
        places[item] = shard
        heapq.heapreplace(loads, (load + sizes[item], shard))
    return places


def with_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with a column ``shard`` from 0 to ``shards - 1`` (one of that name is replaced)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    group = F.xxhash64(text, F.crc32(text), F.length(text))
    groups = docs.select(group.alias("_group"), row_size(F.col("text")).alias("_size")).groupBy("_group").agg(F.sum("_size").alias("_size"))
    groups = groups.checkpoint()
    total = groups.agg(F.sum("_size")).first()[0] or 0
    large = groups.where(F.col("_size") * BUNDLES > total)
    small = groups.where(F.col("_size") * BUNDLES <= total)
    items = (
        small.groupBy(F.pmod("_group", F.lit(BUNDLES)).alias("_item")).agg(F.sum("_size").alias("_size")).withColumn("_alone", F.lit(False))
        .unionByName(large.select(F.col("_group").alias("_item"), "_size", F.lit(True).alias("_alone")))
        .orderBy("_alone", "_item")
        .collect()
    )
    places = longest_first([r["_size"] for r in items], shards)
    rows = [(r["_item"], r["_alone"], shard) for r, shard in zip(items, places, strict=True)]
    placed = docs.sparkSession.createDataFrame(rows, "_item long, _alone boolean, _shard int")
    alone = placed.where("_alone").select(F.col("_item").alias("_group"), F.col("_shard").alias("_own"))
    bundled = placed.where("not _alone").select(F.col("_item").alias("_bundle"), "_shard")
    return (
        docs.withColumn("_group", group)
        .withColumn("_bundle", F.pmod("_group", F.lit(BUNDLES)))
        .join(F.broadcast(alone), "_group", "left")
        .join(F.broadcast(bundled), "_bundle", "left")
        .withColumn("shard", F.coalesce("_own", "_shard"))
        .drop("_group", "_bundle", "_own", "_shard")
    )


def with_slots(rows: DataFrame) -> DataFrame:
    """Add ``slot``, a gapless number from 0 inside every ``shard``.

    Rows of a shard are spread over cells by a hash of the document id and
    numbered there; a cell starts where the cells before it end.
    """
    spread = rows.withColumn("_cell", F.pmod(F.xxhash64("doc_id", F.lit("cell")), F.lit(_CELLS)))
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        spread.groupBy("shard", "_cell").count().select("shard", "_cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    inside = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy("doc_id"))
    numbered = spread.withColumn("_number", inside).join(F.broadcast(starts), ["shard", "_cell"])
    return numbered.withColumn("slot", (F.col("_start") + F.col("_number") - 1).cast("long")).drop("_cell", "_start", "_number")
