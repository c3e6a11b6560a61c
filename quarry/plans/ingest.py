"""Bringing raw log batches into the search-log table, exactly once.

Raw lines are parsed with :mod:`quarry.sources.lines`. Appends and count
merges are idempotent without a transactional table format:

* every appended batch goes to its own partition folder whose name is a
  digest of the set of ``(src_file, line_no)`` keys it adds, written with
  dynamic partition overwrite, so a re-run after a crash rewrites the same
  folder instead of adding a second copy;
* a ledger of applied keys (or files) is written *after* the data; lines
  already in the ledger are removed from any later batch by an anti join.

All of it is plain DataFrame reads and writes, so the table and its ledger
may live on any shared file system.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quarry.functions.classify import has_click, percent
from quarry.functions.time import day_label
from quarry.operators.relational import count_by
from quarry.plans.volume import queries_per_day
from quarry.session import checkpoint_root
from quarry.sources.lines import (
    HEADER,
    OK,
    line_status,
    line_text,
    line_fields,
    is_header,
    parse_log_lines,
)
from quarry.sources.tables import LOG_COLUMNS, search_log
from quarry.plans.sql_parts import DAY, strict_timestamp as _ts
from quarry.sources.text import key_value_lines, read_key_values

LINE_KEY = ["src_file", "line_no"]
BATCH_COLUMN = "batch"


def ingest_log_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of every non-header line: ``src_file, line_no`` + log columns."""
    return parse_log_lines(lines, keep=LINE_KEY)


def validate_log_lines(lines: DataFrame) -> DataFrame:
    """Status of every raw line: ok, header, or its first defect."""
    return lines.select(*LINE_KEY, line_status("line").alias("status"))


def validation_summary(lines: DataFrame) -> DataFrame:
    """Lines per file and status."""
    return count_by(validate_log_lines(lines), "src_file", "status")


def write_quarantine(lines: DataFrame, path: str) -> DataFrame:
    """Write defective lines (not ok, not header) with their position and status.

    Returns the per-status counts of the whole batch, for the run report.
    """
    status = lines.select(*LINE_KEY, "line", line_status("line").alias("status"))
    bad = status.where(~F.col("status").isin(OK, HEADER))
    bad.write.mode("errorifexists").partitionBy("status").parquet(path)
    return count_by(status, "status")


def duplicate_log_lines(lines: DataFrame) -> DataFrame:
    """Line texts that occur on two or more lines, with their first position.

    Headers and empty lines are left out. The first position is a ``min``
    over ``(src_file, line_no)`` structs, an aggregate combined map-side.
    """
    text = lines.select(*LINE_KEY, line_text("line").alias("line"))
    fields = line_fields(F.col("line"))
    body = text.where((F.col("line") != "") & ~F.coalesce(is_header(fields), F.lit(False)))
    dup = body.groupBy("line").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*LINE_KEY)).alias("_first")
    )
    return dup.where(F.col("n") >= 2).select(
        "line",
        "n",
        F.col("_first.src_file").alias("first_file"),
        F.col("_first.line_no").alias("first_line_no"),
    )


def duplicate_log_rows(log: DataFrame) -> DataFrame:
    """Rows of the stored log (all six columns) that occur more than once.

    Few rows repeat, so counting them before they are dealt out would only keep
    each task's whole part of the log in memory.
    """
    counts = log.repartition(*LOG_COLUMNS).groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= 2)


# ----------------------------------------------------------------------------
# Exactly-once append of raw batches to the search-log table


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _not_in(rows: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` whose ``keys`` are not in ``known``; a missing key equals a missing key."""
    same = [F.col(f"r.{key}").eqNullSafe(F.col(f"k.{key}")) for key in keys]
    return rows.alias("r").join(known.alias("k"), same, "left_anti")


def _batch_digest(keys: DataFrame) -> tuple[str, int]:
    """Order-independent digest of a set of line keys, and its size."""
    row = keys.agg(
        F.bit_xor(F.xxhash64(*LINE_KEY)).alias("h"), F.count(F.lit(1)).alias("n")
    ).collect()[0]
    return f"{(row.h or 0) & (2**64 - 1):016x}-{row.n}", row.n


LEDGER_SCHEMA = "src_file string, line_no long, batch string"
TABLE_SCHEMA = (
    "user_id bigint, query string, query_time string, item_rank int, click_url string, "
    "src_file string, batch string"
)


def stage_batch(spark: SparkSession, table_dir: str, lines: DataFrame) -> tuple[DataFrame, str, int]:
    """The batch rows not yet in the table's ledger, their batch name and count.

    The rows are materialised once in the shared checkpoint folder, so the
    digest, the data and the ledger are all written from the same rows and
    the writes never read the folders they replace.
    """
    checkpoint_root(spark)
    applied = _read_or_empty(spark, os.path.join(table_dir, "applied"), LEDGER_SCHEMA).select(*LINE_KEY)
    fresh = _not_in(ingest_log_lines(lines).dropDuplicates(LINE_KEY), applied, LINE_KEY).checkpoint(eager=True)
    batch, n = _batch_digest(fresh.select(*LINE_KEY))
    return fresh.withColumn(BATCH_COLUMN, F.lit(batch)), batch, n


def _replace_partition(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN).parquet(path)


def write_batch_data(rows: DataFrame, table_dir: str) -> None:
    """Write (or rewrite) the staged batch's rows as their own table partition."""
    _replace_partition(rows.select(*LOG_COLUMNS, BATCH_COLUMN), os.path.join(table_dir, "data"))


def record_batch(rows: DataFrame, table_dir: str) -> None:
    """Record the staged batch's line keys in the ledger; this commits the batch."""
    _replace_partition(rows.select(*LINE_KEY, BATCH_COLUMN), os.path.join(table_dir, "applied"))


def append_log_batch(spark: SparkSession, table_dir: str, lines: DataFrame) -> int:
    """Append the non-header lines of ``lines`` to the table at ``table_dir``.

    ``table_dir`` holds ``data/`` (Parquet, partitioned by batch) and
    ``applied/`` (the ledger of ``src_file, line_no`` keys already added).
    Lines already in the ledger are skipped, so re-running the job adds
    nothing twice. A stop after the data but before the ledger is written
    leaves data that no reader counts; the next run stages these lines again,
    alone or with others that arrived since. Returns the rows added.
    """
    rows, _, n = stage_batch(spark, table_dir, lines)
    if n == 0:
        return 0
    write_batch_data(rows, table_dir)
    record_batch(rows, table_dir)
    return n


def append_rows(spark: SparkSession, table_dir: str, rows: DataFrame, batch: str) -> None:
    """Load already typed log rows into the table as one named batch.

    Used for an initial load; re-running it replaces the same batch.
    """
    (
        rows.select(*LOG_COLUMNS)
        .withColumn(BATCH_COLUMN, F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(os.path.join(table_dir, "data"))
    )
    loaded = spark.createDataFrame([(None, None, batch)], LEDGER_SCHEMA)
    _replace_partition(loaded, os.path.join(table_dir, "applied"))


def read_log_table(spark: SparkSession, table_dir: str, base: DataFrame | None = None) -> DataFrame:
    """The table's rows in the search-log layout.

    ``base`` is an existing, read-only log that the table extends: its rows
    are read in place rather than copied, and the appended batches live in
    ``table_dir``. Only batches named in the ledger count: data left by a
    stop before its batch was recorded is not part of the table.
    """
    recorded = _read_or_empty(spark, os.path.join(table_dir, "applied"), LEDGER_SCHEMA).select(BATCH_COLUMN).distinct()
    data = _read_or_empty(spark, os.path.join(table_dir, "data"), TABLE_SCHEMA)
    added = data.join(F.broadcast(recorded), BATCH_COLUMN, "left_semi").select(*LOG_COLUMNS)
    return added if base is None else base.select(*LOG_COLUMNS).unionByName(added)


# ----------------------------------------------------------------------------
# Incremental daily counts

COUNTS_SCHEMA = "day string, n bigint, version bigint"
APPLIED_FILES_SCHEMA = "src_file string, version bigint"


def _latest_version(applied: DataFrame) -> int:
    row = applied.agg(F.max("version").alias("v")).collect()[0]
    return -1 if row.v is None else int(row.v)


def save_day_counts(spark: SparkSession, state_dir: str, log: DataFrame) -> None:
    """Save the day counts of a log as version 0 of the count table."""
    counts = queries_per_day(search_log(log)).withColumn("version", F.lit(0).cast("long"))
    counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "version"
    ).parquet(os.path.join(state_dir, "counts"))
    marker = spark.createDataFrame([(None, 0)], APPLIED_FILES_SCHEMA)
    marker.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "version"
    ).parquet(os.path.join(state_dir, "applied"))


def read_day_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The day counts of the latest committed version."""
    applied = _read_or_empty(spark, os.path.join(state_dir, "applied"), APPLIED_FILES_SCHEMA)
    version = _latest_version(applied)
    counts = _read_or_empty(spark, os.path.join(state_dir, "counts"), COUNTS_SCHEMA)
    return counts.where(F.col("version") == version).select("day", "n")


def merge_day_counts(spark: SparkSession, state_dir: str, lines: DataFrame) -> int:
    """Merge the day counts of a raw batch into the saved counts.

    Only files not yet recorded as applied are counted. The merged table is
    written as a new version and becomes current when the applied-file record
    naming that version is written, so a stop between the two leaves the old
    version current and a re-run redoes the same step. Returns the new
    version number, or the current one when nothing was new.
    """
    checkpoint_root(spark)
    applied_dir = os.path.join(state_dir, "applied")
    counts_dir = os.path.join(state_dir, "counts")
    applied = _read_or_empty(spark, applied_dir, APPLIED_FILES_SCHEMA)
    current = _latest_version(applied)
    # The first version records no file.
    fresh = _not_in(lines, applied.where("version > 0").select("src_file"), ["src_file"])
    files = fresh.select("src_file").distinct().checkpoint(eager=True)
    if files.isEmpty():
        return current
    batch = count_by(ingest_log_lines(fresh), day_label("query_time").alias("day"), name="d")
    saved = read_day_counts(spark, state_dir)
    # Null-safe full outer join on day: days the batch does not touch keep
    # their count, and the null day merges with the null day.
    merged = (
        saved.alias("s")
        .join(batch.alias("b"), F.col("s.day").eqNullSafe(F.col("b.day")), "full_outer")
        .select(
            F.when(F.col("s.n").isNotNull(), F.col("s.day")).otherwise(F.col("b.day")).alias("day"),
            (F.coalesce("s.n", F.lit(0)) + F.coalesce("b.d", F.lit(0))).alias("n"),
        )
        .checkpoint(eager=True)
    )
    version = current + 1
    merged.withColumn("version", F.lit(version).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("version").parquet(counts_dir)
    files.withColumn("version", F.lit(version).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("version").parquet(applied_dir)
    return version


# ----------------------------------------------------------------------------
# The nightly load


def quarantine_new_lines(spark: SparkSession, path: str, lines: DataFrame) -> None:
    """Add the defective lines that ``path`` does not hold yet, with file, line number and defect."""
    schema = "src_file string, line_no long, line string, status string"
    known = _read_or_empty(spark, path, schema).select(*LINE_KEY)
    status = lines.select(*LINE_KEY, "line", line_status("line").alias("status"))
    bad = status.where(~F.col("status").isin(OK, HEADER))
    bad.join(known, LINE_KEY, "left_anti").write.mode("append").parquet(path)


def daily_report(log: DataFrame) -> DataFrame:
    """Per day: rows, distinct users, rows with a clicked result and their share."""
    users = log.groupBy(day_label("query_time").alias("day"), "user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(has_click()).alias("clicks")
    )
    days = users.groupBy("day").agg(
        F.sum("rows").alias("n_rows"), F.count("user_id").alias("n_users"), F.sum("clicks").alias("n_success")
    )
    return days.withColumn("pct", percent("n_success", "n_rows"))


def nightly_log_load(spark: SparkSession, folder: str, lines: DataFrame, base: DataFrame) -> DataFrame:
    """Load a batch into the log that extends ``base`` and return the new daily report.

    ``folder`` holds the appended rows (``log``), the refused lines
    (``quarantine``) and one report per load (``reports``). A line is added to
    either at most once, so the load may be repeated, also after a stop.
    """
    table = os.path.join(folder, "log")
    quarantine_new_lines(spark, os.path.join(folder, "quarantine"), lines)
    append_log_batch(spark, table, lines.where(line_status("line") == OK))
    report = os.path.join(folder, "reports", uuid.uuid4().hex)
    daily_report(search_log(read_log_table(spark, table, base))).write.parquet(report)
    return spark.read.parquet(report)


def original_count_check(lines: DataFrame) -> DataFrame:
    """Lines per day as a reader that skips empty fields counts them, and as cleaned.

    Such a reader takes header lines for searches, and an empty field moves the
    later ones up, so that its third field may not be the time.
    """
    fields = line_fields(line_text("line"))
    literal, clean = (day_label(F.get(f, F.lit(2))) for f in (F.array_remove(fields, ""), fields))
    both = F.array(
        F.struct(literal.alias("day"), F.lit(True).alias("original")), F.struct(clean.alias("day"), F.lit(False).alias("original"))
    )
    read = lines.select(F.coalesce(is_header(fields), F.lit(False)).alias("header"), F.explode(both).alias("r"))
    return (
        read.where("r.original or not header")
        .groupBy("r.day")
        .agg(F.count_if("r.original").alias("n_original"), F.count_if(~F.col("r.original")).alias("n_clean"))
    )


# ----------------------------------------------------------------------------
# Key/value text round trip


def day_counts_text_roundtrip(spark: SparkSession, log: DataFrame, path: str) -> DataFrame:
    """Save day counts as ``day<TAB>n`` lines at ``path`` and read them back.

    The write fails if ``path`` already exists.
    """
    counts = queries_per_day(log)
    key_value_lines(counts, "day", "n").write.mode("errorifexists").text(path)
    return read_key_values(spark, path)



# ----------------------------------------------------------------------------
# The same analyses stated in plain SQL over the stored tables.

_FIELDS = """
text AS (
  SELECT src_file, line_no,
    CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS text
  FROM log_lines),
f AS (SELECT src_file, line_no, text, string_split(text, chr(9)) AS fields FROM text)
"""

_PARSED = f"""
{_FIELDS},
parsed AS (
  SELECT src_file, line_no,
    CASE WHEN regexp_full_match(fields[1], '[0-9]{{1,18}}') THEN CAST(fields[1] AS BIGINT) END AS user_id,
    fields[2] AS query,
    fields[3] AS query_time,
    CASE WHEN regexp_full_match(fields[4], '[0-9]{{1,9}}') THEN CAST(fields[4] AS INTEGER) END AS item_rank,
    CASE WHEN fields[5] IS NOT NULL AND fields[5] <> ''
          AND len(list_filter(fields[6:], lambda x: x <> '')) = 0 THEN fields[5] END AS click_url
  FROM f WHERE fields[1] IS DISTINCT FROM 'AnonID')
"""

_STATUS = f"""
{_FIELDS},
status AS (
  SELECT src_file, line_no, CASE
    WHEN fields[1] = 'AnonID' THEN 'header'
    WHEN text = '' THEN 'blank'
    WHEN len(fields) < 3 THEN 'short'
    WHEN NOT regexp_full_match(fields[1], '[0-9]{{1,18}}') THEN 'bad_id'
    WHEN {_ts('fields[3]')} IS NULL THEN 'bad_time'
    WHEN NOT (len(fields) = 3
              OR (len(fields) = 5 AND fields[4] = '' AND fields[5] = '')
              OR (len(fields) = 5 AND regexp_full_match(fields[4], '[0-9]{{1,9}}') AND fields[5] <> ''))
      THEN 'bad_click'
    ELSE 'ok' END AS status
  FROM f)
"""

INGEST_LOG_LINES_SQL = f"WITH {_PARSED} SELECT * FROM parsed"

VALIDATE_LOG_LINES_SQL = f"WITH {_STATUS} SELECT src_file, line_no, status FROM status"

VALIDATION_SUMMARY_SQL = f"WITH {_STATUS} SELECT src_file, status, count(*) AS n FROM status GROUP BY 1, 2"

DUPLICATE_LOG_LINES_SQL = f"""
WITH {_FIELDS},
body AS (SELECT src_file, line_no, text FROM f WHERE text <> '' AND fields[1] IS DISTINCT FROM 'AnonID'),
d AS (SELECT text AS line, count(*) AS n, min({{'f': src_file, 'l': line_no}}) AS first
      FROM body GROUP BY 1 HAVING count(*) >= 2)
SELECT line, n, first.f AS first_file, first.l AS first_line_no FROM d
"""

DUPLICATE_LOG_ROWS_SQL = """
SELECT user_id, query, query_time, item_rank, click_url, src_file, count(*) AS n
FROM query_log GROUP BY ALL HAVING count(*) >= 2
"""

APPEND_LOG_BATCH_SQL = f"""
WITH {_PARSED}
SELECT user_id, query, query_time, item_rank, click_url, src_file FROM query_log
UNION ALL
SELECT user_id, query, query_time, item_rank, click_url, src_file FROM parsed
"""

INCREMENTAL_QUERIES_PER_DAY_SQL = f"""
WITH {_PARSED},
rows AS (
  SELECT query_time FROM query_log WHERE query_time IS DISTINCT FROM 'QueryTime'
  UNION ALL SELECT query_time FROM parsed)
SELECT {DAY} AS day, count(*) AS n FROM rows GROUP BY 1
"""

DAY_COUNTS_TEXT_ROUNDTRIP_SQL = f"""
WITH c AS (
  SELECT {DAY} AS day, count(*) AS n FROM query_log
  WHERE query_time IS DISTINCT FROM 'QueryTime' GROUP BY 1)
SELECT coalesce(day, '') AS key, CAST(n AS VARCHAR) AS value FROM c
"""

STOP_WORD_SET_SQL = "SELECT DISTINCT word FROM stop_words"

NIGHTLY_LOG_LOAD_SQL = f"""
WITH {_STATUS},
rows AS (
  SELECT user_id, query_time, click_url FROM query_log WHERE query_time IS DISTINCT FROM 'QueryTime'
  UNION ALL
  SELECT CAST(f.fields[1] AS BIGINT), f.fields[3], f.fields[5] FROM f JOIN status s USING (src_file, line_no)
  WHERE s.status = 'ok')
SELECT {DAY} AS day, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
  count(*) FILTER (WHERE click_url <> '') AS n_success,
  100 * (count(*) FILTER (WHERE click_url <> ''))::DOUBLE / count(*) AS pct
FROM rows GROUP BY 1
"""

ORIGINAL_COUNT_CHECK_SQL = f"""
WITH {_FIELDS},
days AS (
  SELECT split_part(list_filter(fields, lambda x: x <> '')[3], ' ', 1) AS day, 1 AS o, 0 AS c FROM f
  UNION ALL
  SELECT split_part(fields[3], ' ', 1), 0, 1 FROM f WHERE fields[1] IS DISTINCT FROM 'AnonID')
SELECT day, CAST(sum(o) AS BIGINT) AS n_original, CAST(sum(c) AS BIGINT) AS n_clean FROM days GROUP BY 1
"""
