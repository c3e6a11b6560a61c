"""Search-log analyses maintained over a stream of arriving files.

Every function here takes a stream of log files (Parquet files of the typed
search log, or raw line files), a folder for its result table and a
checkpoint folder. By default it runs the streaming query until all files
present have been processed (``availableNow``) and returns the result table
as it stands; running it again later processes only the files that arrived
since. With ``every`` (an interval such as ``"1 minute"``) the query keeps
running in the session, one micro-batch per interval, and the returned
table reads whatever has been committed when it is queried.
Checkpoints record which files and state each micro-batch covered, and each
micro-batch's whole result is written under its id (see
:mod:`quarry.streaming.tables`), so a restart after a stop neither loses nor
double-counts rows.

Running totals use streaming aggregations; distinct counts use streaming
``dropDuplicates`` in front of the aggregation, whose state holds one entry
per distinct key (no per-key Python).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.classify import has_click, percent
from quarry.functions.text import query_words
from quarry.functions.time import day_label, event_time
from quarry.plans import coverage as _coverage
from quarry.plans import ingest as _ingest
from quarry.plans import volume as _volume
from quarry.plans.coverage import vocabulary
from quarry.operators.skew import salted_join
from quarry.plans.sessions import SEARCH_SESSIONS_SQL, sessions_of_times, valid_times
from quarry.plans.sql_parts import LOG_CTE, query_words as _qw
from quarry.session import scratch_dir, stored
from quarry.sources.lines import parse_log_lines
from quarry.sources.tables import LOG_LINES_SCHEMA, LOG_SCHEMA, not_header
from quarry.streaming.tables import keep_result

# Common words are looked up by this many tasks where the vocabulary is too large to send around.
SALTS = 8


def log_stream(spark: SparkSession, folder: str, glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Log rows (header rows dropped) of Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder).where(not_header())


def lines_stream(spark: SparkSession, folder: str, glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Raw ``src_file, line_no, line`` rows of Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(LOG_LINES_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def running_day_counts(stream: DataFrame, result: str, checkpoint: str, every: str | None = None) -> DataFrame:
    """Rows per day label: ``day, n``."""
    counts = stream.groupBy(day_label("query_time").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    return keep_result(counts, result, checkpoint, every)


def running_success_rate(stream: DataFrame, result: str, checkpoint: str, every: str | None = None) -> DataFrame:
    """One row: rows, click rows and their percentage."""
    spark = stream.sparkSession
    totals = stream.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(has_click()).alias("n_success"))
    current = keep_result(totals, result, checkpoint, every)
    # Before any input the table is empty; report zero rows then.
    filled = current.unionByName(spark.createDataFrame([(0, 0)], "n_rows long, n_success long")).agg(
        F.max("n_rows").alias("n_rows"), F.max("n_success").alias("n_success")
    )
    return filled.select("n_rows", "n_success", percent("n_success", "n_rows").alias("pct"))


def running_url_reach(
    stream: DataFrame, result: str, checkpoint: str, more_than: int = 15, every: str | None = None
) -> DataFrame:
    """URLs with more than ``more_than`` distinct clicking users: ``click_url, n_users``."""
    reach = (
        stream.where(has_click() & F.col("user_id").isNotNull())
        .select("click_url", "user_id")
        .dropDuplicates(["click_url", "user_id"])
        .groupBy("click_url")
        .agg(F.count(F.lit(1)).alias("n_users"))
    )
    return keep_result(reach, result, checkpoint, every).where(F.col("n_users") > more_than)


def running_word_counts(stream: DataFrame, result: str, checkpoint: str, every: str | None = None) -> DataFrame:
    """Occurrences of every lower-cased query word: ``word, n``."""
    counts = (
        stream.select(F.explode(query_words("query")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return keep_result(counts, result, checkpoint, every)


def running_users_per_day(stream: DataFrame, result: str, checkpoint: str, every: str | None = None) -> DataFrame:
    """Rows and distinct users per day: ``day, n_rows, n_users``.

    Row counts and distinct users are two streaming queries over the same
    files (a streaming query keeps one aggregation), each with its own
    checkpoint and result table; the answer joins the two day tables.
    """
    rows = running_day_counts(stream, os.path.join(result, "rows"), os.path.join(checkpoint, "rows"), every)
    users = (
        stream.where(F.col("user_id").isNotNull())
        .select(day_label("query_time").alias("day"), "user_id")
        .dropDuplicates(["day", "user_id"])
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n_users"))
    )
    counted = keep_result(users, os.path.join(result, "users"), os.path.join(checkpoint, "users"), every)
    return (
        rows.alias("r")
        .join(counted.alias("u"), F.col("r.day").eqNullSafe(F.col("u.day")), "left")
        .select(
            F.col("r.day").alias("day"),
            F.col("r.n").alias("n_rows"),
            F.coalesce(F.col("u.n_users"), F.lit(0)).cast("long").alias("n_users"),
        )
    )


def running_title_coverage(
    stream: DataFrame,
    titles: DataFrame,
    result: str,
    checkpoint: str,
    hot: DataFrame | None = None,
    every: str | None = None,
) -> DataFrame:
    """Searches with words and searches with a word among title words.

    Each word occurrence is looked up in the static title vocabulary
    (stream-static join). A search contributes one 'search' key once it has
    a word and one 'found' key once a word is found; ``dropDuplicates`` on
    ``(kind, user_id, query_time)`` keeps each key once across all files, so
    a search whose rows arrive in different files counts once.

    ``hot`` (``word, rows``, static) names frequent query words, for example
    from the log stored so far; their lookups are salted over several tasks
    (:func:`quarry.operators.skew.salted_join`), since a streaming query
    cannot count its own words before joining them.
    """
    # Written once: every micro-batch reads the static side again. The size of the files
    # also lets Spark send a small vocabulary to all tasks, so that no word is moved.
    vocab = stored(vocabulary(titles), scratch_dir(stream.sparkSession, "vocabulary")).withColumn("hit", F.lit(True))
    words = stream.select("user_id", "query_time", F.explode(query_words("query")).alias("word"))
    if hot is None:
        spread = vocab.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        salt = F.pmod(F.xxhash64("user_id", "query_time"), F.lit(SALTS)).cast("int").alias("salt")
        marked = words.select("*", salt).join(spread, ["word", "salt"], "left")
    else:
        marked = salted_join(words, vocab, "word", "left", ["user_id", "query_time", "word"], hot)
    searches = marked.groupBy("user_id", "query_time").agg(F.max(F.coalesce("hit", F.lit(False))).alias("found"))

    def totals(found: DataFrame) -> DataFrame:
        return found.agg(F.count(F.lit(1)).alias("n_searches"), F.count_if("found").alias("n_found"))

    counts = keep_result(searches, result, checkpoint, every, totals)
    return counts.withColumn("pct_found", percent("n_found", "n_searches"))


def running_sessions(stream: DataFrame, result: str, checkpoint: str, every: str | None = None) -> DataFrame:
    """Search sessions so far, as :func:`quarry.plans.sessions.search_sessions` defines them.

    Rows may come in any order and however late: they may lengthen a session, join two
    or form their own. So the state keeps each user's distinct times, and the session
    table is made from them after every micro-batch.
    """
    times = valid_times(stream).groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("n"))
    return keep_result(times, result, checkpoint, every, sessions_of_times)


def ingest_lines_stream(stream: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Parse arriving raw lines and append them to the log table at ``table_path``.

    The file sink records every committed micro-batch in its own log, so each
    ``(src_file, line_no)`` lands in the table exactly once across restarts, also
    if it arrives in two files;
    reading the folder goes through that log and ignores partial writes.
    """
    parsed = parse_log_lines(stream, keep=["src_file", "line_no"]).dropDuplicates(["src_file", "line_no"])
    query = (
        parsed.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stream.sparkSession.read.parquet(table_path)


def hourly_counts_with_watermark(
    stream: DataFrame, table_path: str, checkpoint: str, delay: str = "2 hours"
) -> DataFrame:
    """Rows per event-time hour, closing an hour once the watermark passes it.

    Rows with a malformed time are skipped; rows arriving more than ``delay``
    behind the latest event time seen are dropped. Closed hours are appended
    to a Parquet table: ``window_start, window_end, n``.
    """
    timed = stream.select(event_time("query_time").alias("event_time")).where(F.col("event_time").isNotNull())
    hourly = (
        timed.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "n",
        )
    )
    query = (
        hourly.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stream.sparkSession.read.parquet(table_path)


# ----------------------------------------------------------------------------
# Final results stated in plain SQL over the stored tables: once every file
# has arrived, each running result equals the batch answer over the table.

STREAM_QUERIES_PER_DAY_SQL = _volume.QUERIES_PER_DAY_SQL

STREAM_SUCCESS_RATE_SQL = _volume.SUCCESS_RATE_SQL

STREAM_POPULAR_URLS_SQL = _volume.POPULAR_URLS_SQL

STREAM_DISTINCT_USERS_PER_DAY_SQL = _volume.DISTINCT_USERS_PER_DAY_SQL

STREAM_POPULAR_WORDS_SQL = f"WITH {LOG_CTE} SELECT unnest({_qw()}) AS word, count(*) AS n FROM log GROUP BY 1"

STREAM_TITLE_COVERAGE_SQL = (
    f"SELECT n_searches, n_found, pct_found FROM ({_coverage.TITLE_COVERAGE_ANY_SQL})"
)

STREAM_SEARCH_SESSIONS_SQL = SEARCH_SESSIONS_SQL

STREAM_INGEST_LOG_LINES_SQL = _ingest.INGEST_LOG_LINES_SQL
