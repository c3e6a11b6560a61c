"""Typed inputs: the search log, raw log lines, titles and the stop list.

Tables are read from Parquet folders (one ``<name>.parquet`` per table) with
only the columns each analysis needs, so the scan prunes columns and pushes
the header filter down.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Five-field schema of a search-log line plus the file it came from.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("query", T.StringType()),
        T.StructField("query_time", T.StringType()),
        T.StructField("item_rank", T.IntegerType()),
        T.StructField("click_url", T.StringType()),
        T.StructField("src_file", T.StringType()),
    ]
)
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

TITLE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("title", T.StringType()),
    ]
)

# Header cell of the time column; header lines repeat inside log files.
HEADER_TIME = "QueryTime"
# First field of a raw header line.
HEADER_ID = "AnonID"

# Table names inside a data folder.
QUERY_LOG = "query_log"
LOG_LINES = "log_lines"
TITLE_LINES = "title_lines"
STOP_WORDS = "stop_words"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def not_header(query_time: Column | str = "query_time") -> Column:
    """True for every row except header rows (null times are kept)."""
    t = F.col(query_time) if isinstance(query_time, str) else query_time
    return ~t.eqNullSafe(HEADER_TIME)


def search_log(df: DataFrame) -> DataFrame:
    """Log rows: every row of a parsed log except repeated header rows."""
    return df.where(not_header())


def load_search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search log of a data folder without its header rows."""
    return search_log(read_table(spark, data_dir, QUERY_LOG))


def load_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search-log table exactly as stored, header rows included."""
    return read_table(spark, data_dir, QUERY_LOG)


def load_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG_LINES)


def load_title_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TITLE_LINES)


def load_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STOP_WORDS)


def stop_word_set(stop_words: DataFrame) -> DataFrame:
    """Distinct stop entries exactly as written (no trimming, no case folding)."""
    return stop_words.select("word").distinct()


# A stop list is a small, hand-kept file; anything larger is a mistake that
# should fail loudly instead of being shipped to every task.
MAX_STOP_WORDS = 100_000


def stop_word_list(stop_words: DataFrame, limit: int = MAX_STOP_WORDS) -> list[str]:
    """The stop set as a Python list, checked to be small before collecting."""
    distinct = stop_word_set(stop_words)
    head = distinct.limit(limit + 1).collect()
    if len(head) > limit:
        raise ValueError(f"stop list has more than {limit} entries")
    return [r.word for r in head]
