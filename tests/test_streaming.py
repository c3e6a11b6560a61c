"""Streaming analyses: files arrive in several rounds, the job restarts, and
the final result equals the batch answer over all rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry import jobs
from quarry.operators.skew import hot_keys
from quarry.plans import coverage, ingest, volume, words
from quarry.sources.tables import load_log_lines, load_title_lines, read_table, search_log
from quarry.streaming import analyses
from quarry.streaming.tables import read_result


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def landing(spark, sf0001):
    """The small log split into one Parquet file per source file."""
    folder = tempfile.mkdtemp(prefix="quarry-landing-")
    log = read_table(spark, sf0001, "query_log")
    files = sorted(r.src_file for r in log.select("src_file").distinct().collect())
    return folder, log, files


def _land(log, folder, files):
    for f in files:
        log.where(F.col("src_file") == f).coalesce(1).write.parquet(os.path.join(folder, f"part-{f}"))


def _stream(spark, folder):
    return analyses.log_stream(spark, folder + "/*", files_per_batch=1)


def test_day_counts_survive_restart(spark, landing):
    folder, log, files = landing
    work = tempfile.mkdtemp(prefix="quarry-stream-")
    result, ckpt = os.path.join(work, "r"), os.path.join(work, "c")
    half = len(files) // 2
    _land(log, folder, files[:half])
    first = analyses.running_day_counts(_stream(spark, folder), result, ckpt)
    assert first.agg(F.sum("n")).first()[0] == search_log(log.where(F.col("src_file").isin(files[:half]))).count()
    # More files arrive; a new run of the same job resumes from its checkpoint.
    _land(log, folder, files[half:])
    final = analyses.running_day_counts(_stream(spark, folder), result, ckpt)
    assert _rows(final) == _rows(volume.queries_per_day(search_log(log)))
    # Running again with nothing new changes nothing.
    again = analyses.running_day_counts(_stream(spark, folder), result, ckpt)
    assert _rows(again) == _rows(final)


def test_distinct_aggregates_count_users_once(spark, landing, sf0001):
    folder, log, files = landing
    _land(log, folder, files)
    work = tempfile.mkdtemp(prefix="quarry-stream-")
    clean = search_log(log)
    urls = analyses.running_url_reach(_stream(spark, folder), f"{work}/u", f"{work}/uc", more_than=1)
    assert _rows(urls) == _rows(volume.popular_urls(clean, more_than=1))
    users = analyses.running_users_per_day(_stream(spark, folder), f"{work}/d", f"{work}/dc")
    assert _rows(users) == _rows(volume.distinct_users_per_day(clean))
    cov = analyses.running_title_coverage(
        _stream(spark, folder), load_title_lines(spark, sf0001), f"{work}/t", f"{work}/tc"
    )
    batch = coverage.title_coverage(clean, load_title_lines(spark, sf0001)).drop("pct_not_found")
    assert _rows(cov) == _rows(batch)
    # Salting the frequent words (taken from the stored log) changes nothing.
    hot = hot_keys(words.word_occurrences(clean), "word").withColumn("rows", F.lit(10**9))
    salted = analyses.running_title_coverage(
        _stream(spark, folder), load_title_lines(spark, sf0001), f"{work}/ts", f"{work}/tsc", hot
    )
    assert _rows(salted) == _rows(batch)
    rate = analyses.running_success_rate(_stream(spark, folder), f"{work}/s", f"{work}/sc")
    assert _rows(rate) == _rows(volume.success_rate(clean))
    counts = analyses.running_word_counts(_stream(spark, folder), f"{work}/w", f"{work}/wc")
    assert _rows(counts) == _rows(words.word_counts(words.word_occurrences(clean)))


def test_ingest_stream_adds_each_line_once(spark, sf0001):
    work = tempfile.mkdtemp(prefix="quarry-stream-")
    lines = load_log_lines(spark, sf0001)
    folder = os.path.join(work, "in")
    lines.write.parquet(folder)
    table = os.path.join(work, "table")
    stream = analyses.lines_stream(spark, folder)
    first = analyses.ingest_lines_stream(stream, table, os.path.join(work, "c"))
    again = analyses.ingest_lines_stream(analyses.lines_stream(spark, folder), table, os.path.join(work, "c"))
    assert _rows(first) == _rows(ingest.ingest_log_lines(lines))
    assert again.count() == first.count()


def test_watermark_drops_only_late_rows(spark, landing):
    folder, log, files = landing
    _land(log, folder, files)
    work = tempfile.mkdtemp(prefix="quarry-stream-")
    hourly = analyses.hourly_counts_with_watermark(_stream(spark, folder), f"{work}/h", f"{work}/hc")
    counted = hourly.agg(F.sum("n")).first()[0]
    valid = volume.hourly_profile(search_log(log)).agg(F.sum("n_rows")).first()[0]
    assert 0 < counted <= valid
    assert hourly.where(F.col("window_end") <= F.col("window_start")).count() == 0


def test_result_is_the_newest_finished_one(spark, tmp_path):
    path = str(tmp_path / "t")
    empty = spark.createDataFrame([], "day string, n long")
    assert read_result(spark, path, empty).count() == 0
    for batch, n in ((0, 1), (2, 2), (10, 3)):
        spark.createDataFrame([("a", n)], empty.schema).write.parquet(f"{path}/batch-{batch}")
    assert read_result(spark, path, empty).first().n == 3
    # A folder whose writing was stopped has no success mark.
    spark.createDataFrame([("a", 9)], empty.schema).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{path}/batch-11"
    )
    assert read_result(spark, path, empty).first().n == 3


def test_sessions_follow_late_rows(spark, tmp_path):
    # Made-up rows: the second file joins the two sessions of the first one.
    folder = tmp_path / "in"
    schema = "user_id long, query string, query_time string, item_rank int, click_url string, src_file string"

    def land(name, times):
        rows = [(1, "q", time, None, None, name) for time in times]
        spark.createDataFrame(rows, schema).write.parquet(str(folder / name))

    def run():
        found = analyses.running_sessions(_stream(spark, str(folder)), str(tmp_path / "r"), str(tmp_path / "c"))
        return sorted((str(r.session_start)[11:], str(r.session_end)[11:], r.n_rows, r.n_searches) for r in found.collect())

    land("a", ["2006-01-01 10:00:00", "2006-01-01 10:45:00", "2006-01-01 10:45:00", "2006-01-01 12:00:00", "no time"])
    assert run() == [("10:00:00", "10:00:00", 1, 1), ("10:45:00", "10:45:00", 2, 1), ("12:00:00", "12:00:00", 1, 1)]
    land("b", ["2006-01-01 10:15:00", "2006-01-01 11:15:01"])
    joined = [("10:00:00", "10:45:00", 4, 3), ("11:15:01", "11:15:01", 1, 1), ("12:00:00", "12:00:00", 1, 1)]
    assert run() == joined
    assert run() == joined


def test_search_split_over_files_counts_once(spark, tmp_path):
    # Made-up rows: one search (user 1 at the same time) has one row in each
    # file; only the second row's word is a title word.
    schema = "user_id long, query string, query_time string, item_rank int, click_url string, src_file string"
    folder = tmp_path / "in"
    spark.createDataFrame([(1, "zzz", "2006-01-01 10:00:00", None, None, "a")], schema).write.parquet(str(folder / "a"))
    titles_df = spark.createDataFrame([("t", 0, "Spark_Plug")], "src_file string, line_no long, title string")
    result, ckpt = str(tmp_path / "r"), str(tmp_path / "c")
    first = analyses.running_title_coverage(_stream(spark, str(folder)), titles_df, result, ckpt).first()
    assert (first.n_searches, first.n_found) == (1, 0)
    spark.createDataFrame([(1, "spark", "2006-01-01 10:00:00", 1, "http://x.example", "b")], schema).write.parquet(
        str(folder / "b")
    )
    final = analyses.running_title_coverage(_stream(spark, str(folder)), titles_df, result, ckpt).first()
    assert (final.n_searches, final.n_found, final.pct_found) == (1, 1, 100.0)


def test_continuous_trigger_keeps_the_table_current(spark, landing):
    import time

    folder, log, files = landing
    _land(log, folder, files[:1])
    work = tempfile.mkdtemp(prefix="quarry-stream-")
    table = analyses.running_day_counts(_stream(spark, folder), f"{work}/r", f"{work}/c", every="1 second")
    try:
        deadline = time.time() + 120
        while table.count() == 0 and time.time() < deadline:
            time.sleep(1)
            table = read_result(spark, f"{work}/r", table)
        assert table.count() > 0
    finally:
        for query in spark.streams.active:
            query.stop()


def test_streams_read_tables_of_several_files(spark, sf0001, tmp_path):
    log = spark.read.parquet(f"{sf0001}/query_log.parquet")
    log.repartition(3).write.parquet(str(tmp_path / "query_log.parquet"))
    got = {tuple(r) for r in jobs.stream_queries_per_day(spark, str(tmp_path)).collect()}
    assert got == {tuple(r) for r in jobs.queries_per_day(spark, sf0001).select("day", "n").collect()} and got


def test_title_coverage_reads_the_log_as_a_stream_only(spark, sf0001, monkeypatch):
    want = jobs.title_coverage_any(spark, sf0001).drop("pct_not_found").collect()
    monkeypatch.delattr(jobs, "load_search_log")
    assert jobs.stream_title_coverage(spark, sf0001).collect() == want
