"""Stages of the corpus pipeline: what they keep and what they drop."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import mixed, with_known_language
from quarry.llm.mixing import domain_shares, domains_of_labels, expected_tokens, learn_domains


def test_mixing_drops_toxic_texts_only(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").join(docs.select("doc_id"), "doc_id")
    kept = mixed(spark, docs, folder).select("doc_id").distinct()
    assert labels.where("toxic = 0").join(kept, "doc_id", "left_anti").count() == 0
    assert labels.where("toxic = 1").join(kept, "doc_id").count() == 0
    assert kept.count() > 0.8 * docs.count()
    unlabelled = docs.join(labels, "doc_id", "left_anti")
    model = learn_domains(docs, domains_of_labels(spark.read.parquet(f"{folder}/labels.parquet")))
    shares = domain_shares(unlabelled, model).checkpoint()
    toxic = F.get("domains", F.lit(model.domains.index("toxic"))) > 0.5
    wanted = expected_tokens(shares.where(~toxic), 3)
    assert expected_tokens(shares.join(kept, "doc_id", "left_semi"), 3) == pytest.approx(wanted, rel=0.02)


def test_mixing_without_labels(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a text"), (None, None)], "doc_id long, text string")
    spark.createDataFrame([(9, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert mixed(spark, docs, str(tmp_path)).count() == 2
    assert mixed(spark, docs.where("doc_id > 1"), str(tmp_path)).count() == 0


def test_language_without_labels(spark):
    rows = [(1, "a text", None), (2, "1234 !?", None), (3, None, None), (4, "текст", None), (None, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in with_known_language(spark, docs, "").collect()} == {1, 4, None}


def test_language_rejects_noise_only(spark, data_root):
    rng = random.Random(3)
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    # Random letters, made up for the test.
    noise = [(-i, " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=6)) for _ in range(40)), None) for i in range(1, 21)]
    kept = with_known_language(spark, docs.union(spark.createDataFrame(noise, docs.schema)), "")
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() == docs.where(F.coalesce("text", F.lit("")).rlike(r"\p{L}")).count()
