"""Readers and writers for the plain-text formats of the analyses.

Everything is line based, without quoting or escaping: Spark's CSV reader
would swallow the rest of a row after an opening ``"`` and its writer would
trim and quote, so lines are read with the text source and split or joined
with built-in expressions instead. Writers refuse to overwrite an existing
folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.lines import line_text, parse_log_lines
from quarry.sources.tables import LOG_COLUMNS


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of one or more text paths: ``src_file`` (the file's full path), ``line``.

    A line ends at a line feed only; a carriage return before it stays.

    ``block_start`` and ``row_id`` give a reproducible order inside a file
    (byte offset of the split, then position in it).
    """
    return spark.read.text(_paths(paths), lineSep="\n").select(
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )


def read_numbered_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines with their 1-based number in their file: ``src_file, line_no, line``.

    A file may be split over many tasks, so numbering never gathers a file in
    one place: each split's first row id and row count are aggregated (one
    row per split), a running sum over a file's splits gives the lines
    before each split, and a line's number is that plus its offset inside
    its split.
    """
    lines = read_lines(spark, paths)
    splits = lines.groupBy("src_file", "block_start").agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n")
    )
    earlier = Window.partitionBy("src_file").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return lines.join(splits, ["src_file", "block_start"]).select(
        "src_file",
        (F.col("before") + F.col("row_id") - F.col("first_id") + 1).cast("long").alias("line_no"),
        "line",
    )


def read_search_log(
    spark: SparkSession, paths: str | Sequence[str], keep_header: bool = False, collapse_empty: bool = False
) -> DataFrame:
    """Parse tab-separated log files into the typed search-log layout.

    Header lines are dropped wherever they occur; malformed lines are kept
    with nulls (see :func:`quarry.sources.lines.parse_log_lines`, which also
    explains ``keep_header`` and ``collapse_empty``).
    """
    parsed = parse_log_lines(
        read_lines(spark, paths), keep=["src_file"], keep_header=keep_header, collapse_empty=collapse_empty
    )
    return parsed.select(*LOG_COLUMNS)


def read_titles(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One title per line: ``src_file, block_start, row_id, title``."""
    return read_lines(spark, paths).select("src_file", "block_start", "row_id", line_text("line").alias("title"))


def read_stop_words(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Stop entries, one per line, exactly as written."""
    return spark.read.text(_paths(path)).select(F.col("value").alias("word"))


def read_key_values(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Saved ``key<TAB>value`` lines, split at the first tab; a line without one is a key with the value ''."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(_paths(paths), lineSep="\n").select(
        F.get(parts, 0).alias("key"), F.coalesce(F.get(parts, 1), F.lit("")).alias("value")
    )


def key_value_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key<TAB>value`` text lines; a null key becomes an empty key."""
    return df.select(
        F.concat(
            F.coalesce(F.col(key).cast("string"), F.lit("")),
            F.lit("\t"),
            F.coalesce(F.col(value).cast("string"), F.lit("")),
        ).alias("value")
    )


def write_key_values(
    df: DataFrame, key: str, value: str, path: str, sort: bool = True, single_file: bool = False
) -> None:
    """Write ``key<TAB>value`` lines, in byte order of the key when ``sort``.

    Range partitioning keeps the sort parallel: the part files are ordered,
    so reading them in name order gives the global order. ``single_file``
    merges the ordered parts into one file, for small results only (one task
    writes it).
    """
    out = df
    if sort:
        out = out.repartitionByRange(key).sortWithinPartitions(key)
    if single_file:
        out = out.coalesce(1)
    key_value_lines(out, key, value).write.mode("errorifexists").text(path)


def write_sorted(df: DataFrame, key: str, path: str, partitions: int = 10) -> None:
    """Write one column as ``partitions`` range-partitioned, sorted text files."""
    (
        df.select(F.col(key).cast("string").alias("value"))
        .repartitionByRange(partitions, "value")
        .sortWithinPartitions("value")
        .write.mode("errorifexists")
        .text(path)
    )


def _field(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def write_search_log(log: DataFrame, path: str) -> None:
    """Write the log as five tab-separated fields per line, nulls as ''."""
    fields = ["user_id", "query", "query_time", "item_rank", "click_url"]
    log.select(F.concat_ws("\t", *[_field(c) for c in fields]).alias("value")).write.mode(
        "errorifexists"
    ).text(path)


def write_titles(titles: DataFrame, path: str) -> None:
    """Write one title per line."""
    titles.select(F.col("title").alias("value")).write.mode("errorifexists").text(path)


def report_line(bucket: str = "bucket", n: str = "n", pct: str = "pct") -> Column:
    """``<bucket> <n> <pct>%`` as in the histogram report."""
    return F.concat_ws(
        " ", F.col(bucket), F.col(n).cast("string"), F.concat(F.col(pct).cast("string"), F.lit("%"))
    )


def write_report(report: DataFrame, path: str, order: str = "ord") -> None:
    """Write a small ordered report (tens of rows) as one text file."""
    (
        report.coalesce(1)
        .sortWithinPartitions(order)
        .select(report_line().alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )
