"""Corpus operators applied to a folder of Parquet tables.

Every function takes ``(spark, data_dir)``, reads whole tables and returns a
compact result per document: ids, counts and digests of what the operator
itself returns in full.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    context_tree,
    decontamination,
    fingerprints,
    language_profiles,
    licenses,
    mixing,
    parity_join,
    quality,
    ranked_search,
    secrets,
    sharding,
    substring_dedup,
    token_alignment,
)
from quarry.session import checkpoint_root, scratch_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(divisor: int) -> Column:
    """The remainder that assigns a document to a fold."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def _held_out(fold: Column) -> Column:
    """Whether nothing was learned from a row, which includes rows without an id."""
    return F.coalesce(fold, F.lit(True)).alias("held_out")


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from profiles learned on three of four folds."""
    docs = _table(spark, data_dir, "documents")
    profiles = language_profiles.learn_profiles(docs.where(_fold(4) != 2))
    found = language_profiles.identify_language(docs, profiles)
    return found.select("doc_id", _held_out(_fold(4) == 2), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return parity_join.similar_groups(_table(spark, data_dir, "documents"), length=4, percent=85)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier documents."""
    cut = substring_dedup.remove_repeats(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def scores_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document, learned on six of seven folds."""
    docs = _table(spark, data_dir, "documents")
    scores = context_tree.score_texts(docs, docs.where(_fold(7) != 2))
    return scores.select(
        "doc_id", _held_out(_fold(7) == 2), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def fingerprints_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its text with the second half swapped for the next document's.

    A document without an id has no next one: its second half is cut off.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = docs.withColumn("fingerprint", fingerprints.fingerprint(F.col("text")))
    pairs = fingerprints.with_next(marked, ["text", "fingerprint"])
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    changed = pairs.select("doc_id", n_chars.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", edited.alias("edited"))
    both = changed.withColumn("edited_fingerprint", fingerprints.fingerprint(F.col("edited")))
    return both.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        F.coalesce(fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")), F.lit(0.0)).alias("near_next"),
    )


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = _table(spark, data_dir, "documents")
    found = secrets.find_secrets(docs, secrets.train_ratio(secrets.labelled_samples(docs)))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind, *_ in secrets.PATTERNS]
    every = F.array_sort(F.concat("secrets", "added"))
    return found.select("doc_id", *counts, F.sha2(listed(F.col("secrets")), 256).alias("base_sha256"), listed(every).alias("spans"))


def licenses_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices that documents hold."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))


def mixing_rates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to repeat every document for 80 % good, 20 % plain and no toxic text."""
    docs = _table(spark, data_dir, "documents")
    weights = {"high": 0.8, "low": 0.2, "toxic": 0.0}
    try:
        model = mixing.learn_domains(docs, mixing.domains_of_labels(_table(spark, data_dir, "labels")))
    except mixing.NothingLabelled:
        model = mixing.without_labels(list(weights))
    checkpoint_root(spark)
    shares = mixing.domain_shares(docs, model).checkpoint()
    tokens = shares.agg(F.sum("n_tokens")).first()[0] or 0
    return mixing.fit_rates(shares, [weights[name] * tokens for name in model.domains]).select(
        "doc_id", "n_tokens", *[F.get("domains", F.lit(d)).alias(name) for d, name in enumerate(model.domains)], "rate"
    )


def shards_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and place of every document, equal texts together."""
    placed = sharding.with_shards(_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        sharding.row_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
    )
    return sharding.with_slots(placed).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_passages_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of benchmark items in documents, verbatim or with other values."""
    return decontamination.benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def aligned_tokens_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a piece vocabulary cut every document, and how usual each pair of tokens is.

    ``TOKENIZER_DIR`` names the folder of the vocabulary files.
    """
    folder = os.environ["TOKENIZER_DIR"]
    vocabularies = [os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    aligned = token_alignment.align_tokens(_table(spark, data_dir, "documents"), *vocabularies)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    stored = scratch_dir(spark, "aligned-tokens")
    aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links").write.parquet(stored)
    kept = spark.read.parquet(stored)
    weighed = token_alignment.weigh_links(kept, token_alignment.count_links(kept).checkpoint())
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of four of five folds."""
    stored = scratch_dir(spark, "text-statistics")
    quality.measure_texts(_table(spark, data_dir, "documents")).write.parquet(stored)
    measured = spark.read.parquet(stored)
    model = quality.learn_quality(measured, _table(spark, data_dir, "labels").where(_fold(5) != 0))
    scores = quality.score_quality(measured, model)
    return scores.select(
        "doc_id", _held_out(_fold(5) == 0), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def documents_for_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
