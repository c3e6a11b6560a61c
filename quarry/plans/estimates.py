"""Approximate answers with stated error bounds, for logs too large to count exactly.

* Distinct users use the DataSketches HLL sketch (``hll_sketch_agg``) with
  2^14 buckets: a relative standard error near 0.8%, so the 5% tolerance is
  about six standard errors. Small groups stay in the sketch's list and set
  modes, which keep the hashed values themselves and are practically exact;
  a plain HyperLogLog (``approx_count_distinct``) can merge two of four
  users into one register and report three.
* Heavy query words use the built-in frequent-items sketch with room for
  ``HEAVY_TRACKED`` words. Its counts are off by a few times ``T`` divided by
  that number at most, so every word of share 0.1% or more clears the 0.075%
  report line, and no word under 0.05% can reach it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.time import day_label
from quarry.plans.volume import clicks
from quarry.plans.words import word_occurrences

SKETCH_LG_K = 14
HEAVY_TRACKED = 1 << 16
HEAVY_REPORTED = 2_000
HEAVY_REPORT_SHARE = 0.00075


def _distinct_estimate(column: str):
    """Rounded sketch estimate of the distinct non-null values of ``column``."""
    sketch = F.hll_sketch_agg(F.col(column), SKETCH_LG_K)
    return F.coalesce(F.round(F.hll_sketch_estimate(sketch)).cast("long"), F.lit(0).cast("long"))


def approx_distinct_users_per_url(log: DataFrame) -> DataFrame:
    """Estimated distinct clicking users per URL."""
    return clicks(log).groupBy("click_url").agg(_distinct_estimate("user_id").alias("n_users_est"))


def approx_distinct_users_per_day(log: DataFrame) -> DataFrame:
    """Exact rows and estimated distinct users per day."""
    return log.groupBy(day_label("query_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        _distinct_estimate("user_id").alias("n_users_est"),
    )


def approx_heavy_words(log: DataFrame, share: float = HEAVY_REPORT_SHARE) -> DataFrame:
    """Frequent query words with estimated counts, from one bounded pass."""
    found = word_occurrences(log).agg(
        F.expr(f"approx_top_k(word, {HEAVY_REPORTED}, {HEAVY_TRACKED})").alias("top"), F.count("word").alias("total")
    )
    items = found.select("total", F.explode("top").alias("top"))
    return items.where(F.col("top.count") >= F.col("total") * share).select(
        F.col("top.item").alias("word"), F.col("top.count").alias("n_est")
    )
