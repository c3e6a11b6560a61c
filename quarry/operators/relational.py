"""Grouped counts, shares and thresholds.

Every aggregate here is a plain ``groupBy().agg()``, so Spark combines
partial results map-side before the shuffle: a hot key (one user holding a
third of the rows) only ever ships one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.classify import percent


def count_by(df: DataFrame, *keys: Column | str, name: str = "n") -> DataFrame:
    """Rows per key: ``keys..., n``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def having_more_than(df: DataFrame, column: str, k: int) -> DataFrame:
    """Keep groups whose ``column`` is strictly greater than ``k``."""
    return df.where(F.col(column) > k)


def drop_empty(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` is the empty string (nulls are kept)."""
    return df.where(F.col(column).isNull() | (F.col(column) != ""))


def share_of_total(df: DataFrame, n: str = "n", name: str = "pct") -> DataFrame:
    """Add each row's ``n`` as a percentage of the column total.

    Meant for small, already aggregated results (histogram buckets, hours,
    ranks): the total is a window over all rows, which Spark evaluates in
    one task, so the input must have a fixed bound on its row count.
    """
    total = F.sum(F.col(n)).over(Window.partitionBy())
    return df.withColumn(name, percent(F.col(n), total))


def ratio_row(df: DataFrame, part: Column, total_name: str, part_name: str, pct_name: str = "pct") -> DataFrame:
    """One-row ``total, part, pct`` summary; zero counts on empty input.

    A global aggregate returns exactly one row even when ``df`` is empty,
    and ``percent`` gives null for a zero total.
    """
    agg = df.agg(
        F.count(F.lit(1)).alias(total_name),
        F.count_if(part).alias(part_name),
    )
    return agg.select(
        F.col(total_name).cast("long"),
        F.col(part_name).cast("long"),
        percent(F.col(part_name), F.col(total_name)).alias(pct_name),
    )


def with_total(hist: DataFrame, key: str = "bucket", n: str = "n", pct: str = "pct", total_label: str = "total") -> DataFrame:
    """Ordered report rows plus a closing total row: ``ord, key, n, pct``.

    ``hist`` is a small histogram (tens of rows). Rows are numbered in byte
    order of the key; the total row sums counts and percentages.
    """
    body = hist.select(
        F.row_number().over(Window.orderBy(F.col(key))).cast("int").alias("ord"),
        F.col(key),
        F.col(n),
        F.col(pct),
    )
    total = body.agg(
        (F.coalesce(F.max("ord"), F.lit(0)) + 1).cast("int").alias("ord"),
        F.lit(total_label).alias(key),
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n),
        F.sum(pct).alias(pct),
    )
    return body.unionByName(total)
