"""Raw batches: exactly-once appends, count merges, quarantine and text round trips."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from quarry.plans import ingest
from quarry.sources.tables import load_log_lines, read_table


def _non_header_lines(lines):
    return ingest.ingest_log_lines(lines).count()


def test_append_twice_adds_once(spark, sf0001, tmp_path):
    table = str(tmp_path / "table")
    base = read_table(spark, sf0001, "query_log")
    lines = load_log_lines(spark, sf0001)
    ingest.append_rows(spark, table, base, batch="initial")
    added = ingest.append_log_batch(spark, table, lines)
    again = ingest.append_log_batch(spark, table, lines)
    assert added == _non_header_lines(lines) and again == 0
    assert ingest.read_log_table(spark, table).count() == base.count() + added


def test_resume_after_stop_before_ledger(spark, sf0001, tmp_path):
    table = str(tmp_path / "table")
    lines = load_log_lines(spark, sf0001)
    rows, _, n = ingest.stage_batch(spark, table, lines)
    ingest.write_batch_data(rows, table)  # the run stops here, before the ledger
    ingest.append_log_batch(spark, table, lines)
    assert ingest.read_log_table(spark, table).count() == n


def test_new_lines_of_a_grown_batch_are_added(spark, sf0001, tmp_path):
    table = str(tmp_path / "table")
    lines = load_log_lines(spark, sf0001)
    first = lines.where(F.col("src_file") == lines.first().src_file)
    ingest.append_log_batch(spark, table, first)
    ingest.append_log_batch(spark, table, lines)
    assert ingest.read_log_table(spark, table).count() == _non_header_lines(lines)


def test_merge_day_counts_once(spark, sf0001, tmp_path):
    state = str(tmp_path / "counts")
    log = read_table(spark, sf0001, "query_log")
    lines = load_log_lines(spark, sf0001)
    ingest.save_day_counts(spark, state, log)
    v1 = ingest.merge_day_counts(spark, state, lines)
    v2 = ingest.merge_day_counts(spark, state, lines)
    assert v1 == v2 == 1
    total = ingest.read_day_counts(spark, state).agg(F.sum("n")).first()[0]
    assert total == log.where(F.col("query_time") != "QueryTime").count() + log.where(
        F.col("query_time").isNull()
    ).count() + _non_header_lines(lines)


def test_quarantine_holds_defects_only(spark, sf0001, tmp_path):
    lines = load_log_lines(spark, sf0001)
    out = str(tmp_path / "quarantine")
    summary = {r.status: r.n for r in ingest.write_quarantine(lines, out).collect()}
    kept = spark.read.parquet(out)
    assert kept.count() == sum(n for s, n in summary.items() if s not in ("ok", "header"))
    assert {r.status for r in kept.select("status").distinct().collect()} <= {
        "blank", "short", "bad_id", "bad_time", "bad_click",
    }
    assert sum(summary.values()) == lines.count()


def test_key_value_round_trip_is_exact(spark, tmp_path):
    # Made-up day labels, including malformed ones and non-ASCII text.
    rows = [("2006-01-01 00:00:00",), ("12/31/2005 1",), ("",), (None,), ("é-day x",), ("2006-01-01 09:00:00",)]
    log = spark.createDataFrame(rows, "query_time string").select(
        F.lit(1).cast("long").alias("user_id"), F.lit("q").alias("query"), "query_time",
        F.lit(None).cast("int").alias("item_rank"), F.lit(None).cast("string").alias("click_url"),
        F.lit("f").alias("src_file"),
    )
    path = str(tmp_path / "kv")
    got = sorted((r.key, r.value) for r in ingest.day_counts_text_roundtrip(spark, log, path).collect())
    assert got == sorted([("2006-01-01", "2"), ("12/31/2005", "1"), ("", "1"), ("", "1"), ("é-day", "1")])
    assert len(glob.glob(os.path.join(path, "part-*"))) >= 1


def test_missing_and_repeated_line_keys_are_added_once(spark, tmp_path):
    # Made-up lines: one key twice in the batch, and lines without a file name.
    line = "7\tsome words\t2006-01-01 10:00:00"
    rows = [("a", 1, line), ("a", 1, line), (None, 2, line), ("a", 3, line)]
    lines = spark.createDataFrame(rows, "src_file string, line_no long, line string")
    table, state = str(tmp_path / "table"), str(tmp_path / "state")
    assert [ingest.append_log_batch(spark, table, lines) for _ in range(2)] == [3, 0]
    assert ingest.read_log_table(spark, table).count() == 3

    log = spark.createDataFrame([("2006-01-01 09:00:00",)], "query_time string")
    ingest.save_day_counts(spark, state, log)
    for _ in range(2):
        ingest.merge_day_counts(spark, state, lines.distinct())
        assert [tuple(r) for r in ingest.read_day_counts(spark, state).collect()] == [("2006-01-01", 4)]


def test_a_saved_day_with_a_line_feed_reads_as_two_lines(spark, tmp_path):
    log = spark.createDataFrame([("a\nb c",), ("d\r",)], "query_time string")
    found = ingest.day_counts_text_roundtrip(spark, log, str(tmp_path / "days"))
    assert sorted(tuple(r) for r in found.collect()) == [("a", ""), ("b", "1"), ("d\r", "1")]
