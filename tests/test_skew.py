"""Salted joins give exactly the plain join's rows and spread hot keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators.skew import hot_keys, salted_join
from quarry.plans.coverage import mark_words


@pytest.fixture()
def skewed(spark):
    # Made-up occurrences: 'the' makes up 80% of the rows.
    occ = spark.range(20000).select(
        (F.col("id") % 97).alias("user_id"),
        F.col("id").cast("string").alias("query_time"),
        F.when(F.col("id") % 10 < 8, F.lit("the")).otherwise(F.concat(F.lit("w"), (F.col("id") % 300).cast("string"))).alias("word"),
    )
    vocab = spark.createDataFrame([("the",)] + [(f"w{i}",) for i in range(0, 300, 2)], "word string")
    return occ, vocab.withColumn("hit", F.lit(True))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_same_rows_as_plain_join(spark, skewed, how):
    occ, vocab = skewed
    cols = occ.columns
    plain = occ.join(vocab, "word", how)
    salted = salted_join(occ, vocab, "word", how, salt_from=cols, rows_per_task=500)
    key = sorted(plain.columns)
    assert sorted(map(tuple, plain.select(*key).collect()), key=str) == sorted(
        map(tuple, salted.select(*key).collect()), key=str
    )


def test_hot_key_is_spread(spark, skewed):
    occ, vocab = skewed
    hot = hot_keys(occ, "word", top_n=5)
    assert hot.count() == 5 and hot.first().word == "the"
    buckets = F.least(F.lit(1024), F.greatest(F.lit(1), F.ceil(F.col("rows") / F.lit(500)))).cast("int")
    assert hot.where(F.col("word") == "the").select(buckets.alias("b")).first().b == 32


def test_common_query_words_are_split_at_run_time(spark):
    # Made-up occurrences: 'the' makes up 80% of the rows.
    word = F.when(F.col("id") % 10 < 8, F.lit("the")).otherwise(F.concat(F.lit("w"), F.col("id") % 3000))
    occ = spark.range(0, 200_000, 1, 16).select(F.uuid().alias("user_id"), word.alias("word"))
    vocab = spark.range(1500).select(F.concat(F.lit("w"), F.col("id") * 2).alias("word")).union(spark.createDataFrame([("the",)], "word string"))
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    before = {name: spark.conf.get(name, None) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        marked = mark_words(occ, vocab)
        assert sum(r.found for r in marked.collect()) == 180_000
        assert "skew=true" in marked._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
