"""Users active over the last days, from stored daily states that are merged and never recounted.

A day's state is a sketch of its users (HyperLogLog), a few kilobytes whatever their
number. Merging sketches counts a user of several days once, and merging the same
users again changes nothing, so a batch may be loaded twice. States lie in one folder
per day: a new batch rewrites the folders of its days only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quarry.functions.time import day_label, strict_day
from quarry.session import checkpoint_root

# 2**14 registers: a standard error of 0.8 percent.
REGISTERS_LOG2 = 14


def read_day_states(spark: SparkSession, path: str) -> DataFrame:
    """``day, users``: the stored sketch of every day; none before the first batch."""
    try:
        return spark.read.schema("users binary, day date").parquet(path).select("day", "users")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "day date, users binary")


def renew_day_states(spark: SparkSession, path: str, log: DataFrame) -> None:
    """Add the users of new ``log`` rows to the states at ``path``.

    Rows count for their own day, however late they come. Rows without a user or a
    real date do not count.
    """
    checkpoint_root(spark)
    dated = log.where("user_id is not null").select("user_id", strict_day(day_label("query_time")).alias("day"))
    new = dated.where("day is not null").groupBy("day").agg(F.hll_sketch_agg("user_id", REGISTERS_LOG2).alias("users")).checkpoint()
    touched = read_day_states(spark, path).join(F.broadcast(new.select("day")), "day", "left_semi")
    merged = new.unionByName(touched).groupBy("day").agg(F.hll_union_agg("users").alias("users"))
    # Written once before the old folders are replaced.
    merged.checkpoint().write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def active_users(states: DataFrame, short: int = 7, long: int = 28) -> DataFrame:
    """Distinct users of the last ``short`` and ``long`` days, for every day that has users."""
    ages = F.explode(F.sequence(F.lit(0), F.lit(long - 1))).alias("age")
    reached = states.select("day", "users", ages).select(F.date_add("day", F.col("age")).alias("day"), "age", "users")
    merged = reached.groupBy("day").agg(
        F.hll_union_agg(F.when(F.col("age") < short, F.col("users"))).alias("short"),
        F.hll_union_agg("users").alias("long"),
        F.bool_or(F.col("age") == 0).alias("has_users"),
    )
    return merged.where("has_users").select(
        "day",
        F.hll_sketch_estimate("short").alias(f"n_users_{short}"),
        F.hll_sketch_estimate("long").alias(f"n_users_{long}"),
    )
