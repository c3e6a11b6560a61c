"""Tables written from the search log for others to start from."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.classify import has_click
from quarry.functions.text import normalised_query
from quarry.functions.time import day_label, strict_day
from quarry.operators.skew import salted_join

SHARED_BY_MORE_THAN = 15


def searches(log: DataFrame) -> DataFrame:
    """One row per search, nulls equal, with its distinct queries and its clicks in order of rank."""
    click = F.struct(F.col("item_rank").isNull().alias("unranked"), "item_rank", "click_url")
    grouped = log.groupBy("user_id", "query_time").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sort_array(F.collect_set("query")).alias("queries"),
        F.sort_array(F.collect_list(F.when(has_click(), click))).alias("clicks"),
    )
    plain = F.transform("clicks", lambda c: F.struct(c["item_rank"].alias("item_rank"), c["click_url"].alias("click_url")))
    return grouped.select("user_id", "query_time", day_label("query_time").alias("day"), "n_rows", "queries", plain.alias("clicks"))


def search_table(log: DataFrame, path: str) -> DataFrame:
    """Write the searches to the new folder ``path``, one partition per day, and read them back.

    Days that are no calendar date share the partition ``other``.
    """
    found = searches(log)
    stored = F.when(strict_day("day").isNotNull(), F.col("day")).otherwise("other")
    found.withColumn("stored_day", stored).write.partitionBy("stored_day").parquet(path)
    return log.sparkSession.read.parquet(path).select(*found.columns)


def _shared(rows: DataFrame, column: str, users: int) -> DataFrame:
    """Values of ``column`` that come from more than ``users`` distinct users."""
    pairs = rows.where(F.col(column).isNotNull() & F.col("user_id").isNotNull()).select(column, "user_id").distinct()
    return pairs.groupBy(column).agg(F.count(F.lit(1)).alias("_users")).where(F.col("_users") > users).select(column)


def shareable_log(log: DataFrame, path: str, users: int = SHARED_BY_MORE_THAN) -> DataFrame:
    """Write a log fit for release to the new folder ``path`` and read it back.

    Only queries and URLs of more than ``users`` users stay. A user's pseudonym
    is a digest of the id and a random key made for this run, so trying all ids
    does not reveal it. No table holds the key, but Spark's event log shows it as
    part of the plan and must not be released with the data.
    """
    key = secrets.token_hex(32)
    rows = log.select(
        "user_id",
        normalised_query("query").alias("query"),
        day_label("query_time").alias("day"),
        "item_rank",
        F.when(has_click(), F.col("click_url")).alias("click_url"),
    )
    spread = ["user_id", "day", "item_rank"]
    kept = salted_join(rows.where(F.col("query").isNotNull()), _shared(rows, "query", users), "query", "left_semi", spread)
    urls = _shared(rows, "click_url", users).withColumn("_shared", F.lit(True))
    released = salted_join(kept, urls, "click_url", "left", spread).select(
        F.sha2(F.concat(F.lit(key), F.col("user_id").cast("string")), 256).alias("user_key"),
        "query",
        "day",
        "item_rank",
        F.when(F.col("_shared"), F.col("click_url")).alias("click_url"),
    )
    released.write.parquet(path)
    return log.sparkSession.read.parquet(path)
