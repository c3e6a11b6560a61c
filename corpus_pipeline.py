"""From raw documents to training shards, in five stages.

Every stage takes ``(spark, docs, data_dir)`` and returns what it keeps of
``docs`` with the same columns; the last adds the shard. :func:`run` writes
each stage's result as Parquet to the shared checkpoint folder and reads it
again as the next stage's input, so a lost executor costs one stage at most.

Documents without an id cannot be told apart and are kept by every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, language_profiles, mixing, parity_join, sharding
from quarry.llm.selection import without
from quarry.session import checkpoint_root, scratch_dir

# Random letters score about 0.2 from ten words on, prose in a learned language 0.38 or more.
LEAST_LIKENESS = 0.3
# Shorter benchmark items are everyday phrases, which clean documents hold as well.
LEAST_BENCHMARK_WORDS = 5


def with_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents near enough to the profile of a language; where no language was learned, all with letters."""
    checkpoint_root(spark)
    profiles = language_profiles.learn_profiles(docs).checkpoint()
    if profiles.isEmpty():
        return without(docs, docs.where(~F.coalesce(F.col("text"), F.lit("")).rlike(r"\p{L}")))
    found = language_profiles.identify_language(docs, profiles)
    return without(docs, found.where((F.col("lang_pred") == language_profiles.UNDETERMINED) | (F.col("score") < LEAST_LIKENESS)))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates."""
    return without(docs, parity_join.similar_groups(docs).where("doc_id != component_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark with ``LEAST_BENCHMARK_WORDS`` words or more."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    passages = decontamination.benchmark_passages(docs, benchmark)
    return without(docs, passages.where(F.col("n_words") >= LEAST_BENCHMARK_WORDS))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose fitted rate keeps them in a corpus without toxic text.

    The target of every domain is what the documents that are rather not toxic
    hold of it. A document stays or goes as a whole: it goes where its rate is
    nearer to 0 than to 1 and it is rather toxic than not. A label, where there
    is one, decides by itself.
    """
    checkpoint_root(spark)
    labels = mixing.domains_of_labels(spark.read.parquet(f"{data_dir}/labels.parquet")).where("domain is not null")
    toxic = labels.where("domain = 'toxic'").select("doc_id")
    try:
        model = mixing.learn_domains(docs, labels)
    except mixing.NothingLabelled:
        return without(docs, toxic)
    if "toxic" not in model.domains:
        return without(docs, toxic)
    shares = mixing.domain_shares(docs, model).checkpoint()
    likely = F.get("domains", F.lit(model.domains.index("toxic"))) > 0.5
    rated = mixing.fit_rates(shares, mixing.expected_tokens(shares.where(~likely), len(model.domains)))
    found = rated.where(likely & (F.col("rate") < 0.5)).select("doc_id")
    return without(docs, found.join(labels, "doc_id", "left_anti").union(toxic))


def in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their shard."""
    return sharding.with_shards(docs)


STAGES = [
    ("language", with_known_language),
    ("near duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("sharding", in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the documents in ``data_dir``."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
