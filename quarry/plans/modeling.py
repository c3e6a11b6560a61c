"""Learned models over the search log, trained and applied with Spark MLlib.

* Click prediction: a logistic regression learns, per search, whether it gets
  a click, from its hashed query words, its length and its hour and weekday,
  and scores the searches of a new raw batch. For evaluation, users are split
  by a hash of their id into training and held-out users, so no user's
  searches appear on both sides.
* Topic clusters: each normalised query becomes a TF-IDF vector of its
  words and of the URLs clicked for it, and k-means with cosine distance
  groups the vectors. With Euclidean distance, the short, nearly orthogonal
  query vectors mostly fall into one cluster.

Features are hashed (no vocabulary is collected), and both learners run as
distributed aggregations over the feature vectors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.classify import has_click
from quarry.functions.text import normalised_query, query_words
from quarry.functions.time import strict_timestamp
from quarry.operators.relational import count_by
from quarry.session import scratch_dir, stored

HASH_FEATURES = 1 << 16
HELD_OUT_BUCKETS = 5  # one user in five is held out


def searches(log: DataFrame) -> DataFrame:
    """One row per search with words: query, word list, time features, clicked."""
    grouped = log.groupBy("user_id", "query_time").agg(
        F.min("query").alias("query"), F.bool_or(has_click()).alias("clicked")
    )
    words = query_words("query")
    ts = strict_timestamp("query_time")
    return grouped.select(
        "user_id",
        "query_time",
        "query",
        words.alias("words"),
        F.size(words).cast("double").alias("n_words"),
        F.coalesce(F.hour(ts), F.lit(-1)).cast("double").alias("hour"),
        F.coalesce(F.dayofweek(ts), F.lit(0)).cast("double").alias("weekday"),
        F.col("clicked").cast("double").alias("label"),
    ).where(F.size("words") > 0)


def held_out(user_id) -> F.Column:
    """True for the users kept aside for evaluation (by a hash of the id)."""
    return F.pmod(F.xxhash64(user_id), F.lit(HELD_OUT_BUCKETS)) == 0


def click_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="word_vec", numFeatures=HASH_FEATURES),
            VectorAssembler(inputCols=["word_vec", "n_words", "hour", "weekday"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.05),
        ]
    )


def evaluate_click_model(log: DataFrame) -> tuple[PipelineModel, float]:
    """Fit on the training users only; return that model and its held-out ROC AUC.

    This measures how well the features generalise to unseen users; the model
    that scores new batches is fitted on every search (:func:`fit_click_model`).
    """
    data = searches(log)
    model = click_pipeline().fit(data.where(~held_out("user_id")))
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(
        model.transform(data.where(held_out("user_id")))
    )
    return model, auc


def fit_click_model(log: DataFrame) -> PipelineModel:
    """Fit the click model on every search of the log."""
    return click_pipeline().fit(searches(log))


def score_searches(model: PipelineModel, log: DataFrame) -> DataFrame:
    """Click probability of every search with words in ``log``."""
    scored = model.transform(searches(log))
    p_click = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "user_id",
        "query_time",
        "query",
        F.col("n_words").cast("int").alias("n_words"),
        p_click.alias("p_click"),
        (F.col("prediction") == 1.0).alias("predicted_click"),
        (F.col("label") == 1.0).alias("clicked"),
    )


def click_prediction(log: DataFrame, batch: DataFrame) -> DataFrame:
    """Train on the stored log and score the searches of a new batch."""
    return score_searches(fit_click_model(log), batch)


def query_topic_clusters(log: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """Topic of every normalised query: ``query, topic, n_rows, n_clicks``.

    A query's terms are its words and ``url:<clicked URL>`` for each clicked
    URL, so queries that share clicked URLs are pulled together even without
    common words.
    """
    def bucket(term):
        return F.pmod(F.xxhash64(term), F.lit(HASH_FEATURES)).cast("string")

    # URLs are hashed into HASH_FEATURES buckets and deduplicated per query
    # before they are gathered, so a query's list never exceeds that bound,
    # however often it is repeated or however many URLs it leads to.
    url = F.when(has_click(), bucket(F.concat(F.lit("url:"), "click_url"))).alias("url")
    per_url = count_by(log.select(normalised_query("query").alias("query"), url).where("query is not null"), "query", "url")
    queries = per_url.groupBy("query").agg(
        F.collect_list("url").alias("urls"),
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("url").isNotNull(), F.col("n"))), F.lit(0)).alias("n_clicks"),
    )
    terms = F.array_distinct(F.concat(F.transform(F.split("query", " "), bucket), "urls")).alias("terms")
    # Every learning step reads the queries again, so they are built once.
    folder = scratch_dir(log.sparkSession, "topics")
    docs = stored(queries.select("query", terms, "n_rows", "n_clicks"), folder)
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="terms", outputCol="tf", numFeatures=HASH_FEATURES, binary=True),
            IDF(inputCol="tf", outputCol="tfidf", minDocFreq=1),
            Normalizer(inputCol="tfidf", outputCol="features"),
            KMeans(
                featuresCol="features", predictionCol="topic", k=k, seed=seed, maxIter=20, distanceMeasure="cosine"
            ),
        ]
    )
    model = pipeline.fit(docs)
    return model.transform(docs).select("query", F.col("topic").cast("int").alias("topic"), "n_rows", "n_clicks")
