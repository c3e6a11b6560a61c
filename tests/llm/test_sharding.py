"""Shards: equal texts together, near-equal sizes, gapless slots."""

from __future__ import annotations

import random
from collections import defaultdict

from quarry.llm.queries import shards_of_documents
from quarry.llm.sharding import longest_first, with_shards


def test_longest_first():
    assert longest_first([5, 9, 5, 1], 2) == [1, 0, 1, 0]


def test_documents(spark, data_root):
    rows = shards_of_documents(spark, f"{data_root}/sf0.01").collect()
    sizes, slots, texts = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        texts[r.text_crc32, r["size"]].add(r.shard)
    assert len(rows) == 1000 and set(sizes) == set(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in texts.values())
    assert max(sizes.values()) < 1.02 * min(sizes.values())


def test_odd_rows(spark):
    rng = random.Random(1)
    rows = [(None, None, 3), (1, None, 4), (2, "", 5), (2, "", 5), (3, "x" * 100000, 6)] + [(i, "same", 0) for i in range(50)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    got = with_shards(docs, 4).collect()
    assert len(got) == len(rows) and all(0 <= r.shard < 4 for r in got)
    assert len({r.shard for r in got if r.text == "same"}) == len({r.shard for r in got if not r.text}) == 1
    assert with_shards(docs.where("doc_id > 100")).collect() == []
