"""Hand-worked examples run through the text programs, from raw files to text.

The log, titles and stop list below are small made-up inputs; each expected
value was worked out by hand.
"""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from quarry import programs
from quarry.functions.classify import initial_bucket
from quarry.functions.time import week_label, week_year_label
from quarry.plans import coverage, ingest, titles, volume, words
from quarry.sources import text

LOG = [
    "AnonID\tQuery\tQueryTime\tItemRank\tClickURL",
    "1\tApache Spark\t2006-03-04 10:00:00\t1\thttp://a.example",
    "1\tApache Spark\t2006-03-04 10:00:00\t2\thttp://b.example",
    "2\tspark  zzz\t2006-03-04 23:59:59\t\t",
    "2\tzzz the\t2006-03-05 00:00:00",
    '3\t"spark\t2006-03-05 08:30:00\t1\thttp://a.example',
    "1\tnew new york\t2006-03-06 09:00:00\t3\thttp://a.example",
    "4\tThe Of\t2006-03-06 12:00:00\t\t",
    "4\tyork\t2006-03-12 07:00:00\t\t",
]
TITLES = [
    "Apache_Spark",
    "New_York",
    "The_New_York_Times",
    "2001:_A_Space_Odyssey",
    "(album)",
    "Éclair",
    "spark__plug_",
    "The_Of",
]
STOPS = ["the", "of", "a"]


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def _read_parts(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as f:
            out.extend(f.read().splitlines())
    return out


@pytest.fixture()
def files(tmp_path):
    return {
        "log": _write(tmp_path, "log.txt", LOG),
        "titles": _write(tmp_path, "titles.txt", TITLES),
        "stop": _write(tmp_path, "stop.txt", STOPS),
        "out": str(tmp_path / "out"),
    }


def test_daily_volume(spark, files):
    programs.daily_volume(spark, [files["log"]], files["out"])
    assert _read_parts(files["out"]) == ["2006-03-04\t3", "2006-03-05\t2", "2006-03-06\t2", "2006-03-12\t1"]


def test_output_folder_must_be_new(spark, files):
    programs.daily_volume(spark, [files["log"]], files["out"])
    with pytest.raises(Exception):
        programs.daily_volume(spark, [files["log"]], files["out"])


def test_weekly_volume_in_byte_order(spark, files):
    programs.weekly_volume(spark, [files["log"]], files["out"])
    assert _read_parts(files["out"]) == ["2006_10\t4", "2006_11\t1", "2006_9\t3"]


def test_success_share(spark, files):
    programs.success_share(spark, [files["log"]], files["out"])
    assert _read_parts(files["out"]) == ["50.0"]


def test_popular_urls_threshold(spark, files):
    programs.popular_urls(spark, [files["log"]], files["out"])
    assert _read_parts(files["out"]) == []
    log = text.read_search_log(spark, [files["log"]])
    assert [tuple(r) for r in volume.popular_urls(log, more_than=1).collect()] == [("http://a.example", 2)]


def test_popular_words_order(spark, files):
    programs.popular_words(spark, [files["log"]], files["out"])
    assert _read_parts(files["out"]) == [
        "spark\t3", "apache\t2", "new\t2", "the\t2", "york\t2", "zzz\t2", '"spark\t1', "of\t1",
    ]


def test_title_coverage_both_modes(spark, files):
    log = text.read_search_log(spark, [files["log"]])
    t = text.read_titles(spark, [files["titles"]])
    any_ = coverage.title_coverage(log, t, "any").first()
    all_ = coverage.title_coverage(log, t, "all").first()
    assert (any_.n_searches, any_.n_found, all_.n_found) == (7, 6, 4)
    marks = coverage.mark_words(words.word_occurrences(log, "user_id", "query_time"), coverage.vocabulary(t))
    assert marks.count() == 15 and marks.where("found").count() == 12
    programs.title_coverage(spark, [files["titles"]], [files["log"]], files["out"])
    found, missing = _read_parts(files["out"])
    assert found.startswith("Qexist\t85.71") and missing.startswith("Qnot_exit\t14.28")


def test_initial_histogram_and_report(spark, files):
    programs.initial_histogram(spark, [files["titles"]], files["out"])
    counts = _read_parts(os.path.join(files["out"], "counts"))
    assert counts == ["A\t2", "N\t2", "O\t2", "P\t1", "S\t3", "T\t3", "Y\t2", "number\t1", "symbol\t2"]
    report = _read_parts(os.path.join(files["out"], "report"))
    assert len(report) == 10 and report[0].startswith("A 2 11.1") and report[-1].startswith("total 18 ")


def test_sampled_histogram_per_file(spark, tmp_path):
    # Made-up files of 30, 60 and 1,200 one-word titles.
    paths = [
        _write(tmp_path, f"t{n}.txt", [f"w{i}" for i in range(n)]) for n in (30, 60, 1200)
    ]
    t = text.read_titles(spark, paths)
    n50 = titles.sampled_histogram(t, 50, by=("src_file",), order=("block_start", "row_id"))
    n1000 = titles.sampled_histogram(t, 1000, by=("src_file",), order=("block_start", "row_id"))
    assert n50.agg(F.sum("n")).first()[0] == 130
    assert n1000.agg(F.sum("n")).first()[0] == 1090
    assert titles.initial_histogram(t).agg(F.sum("n")).first()[0] == 1290


def test_sampled_histogram_takes_the_first_lines(spark, files):
    t = text.read_titles(spark, [files["titles"]])
    got = {r.bucket: r.n for r in titles.sampled_histogram(t, 2, by=("src_file",), order=("block_start", "row_id")).collect()}
    assert got == {"A": 1, "N": 1, "S": 1, "Y": 1}


def test_lexicon_files_are_globally_sorted(spark, files):
    programs.lexicon(spark, [files["titles"]], files["out"], files=4)
    assert _read_parts(files["out"]) == [
        "(album)", "2001:", "A", "Apache", "New", "Odyssey", "Of", "Space", "Spark", "The", "Times",
        "York", "plug", "spark", "Éclair",
    ]
    dup = os.path.join(files["out"] + "_dup")
    programs.lexicon(spark, [files["titles"]], dup, distinct=False, files=4)
    words_ = _read_parts(dup)
    assert len(words_) == 18 and words_ == sorted(words_, key=lambda w: w.encode("utf-8"))


def test_strip_query_stopwords_keeps_rows(spark, files):
    programs.strip_query_stopwords(spark, [files["log"]], files["stop"], files["out"])
    lines = _read_parts(files["out"])
    assert len(lines) == 8
    assert "2\tspark zzz\t2006-03-04 23:59:59\t\t" in lines
    assert "2\tzzz\t2006-03-05 00:00:00\t\t" in lines
    assert "4\t\t2006-03-06 12:00:00\t\t" in lines


def test_strip_title_stopwords(spark, files):
    programs.strip_title_stopwords(spark, [files["titles"]], files["stop"], files["out"])
    assert sorted(_read_parts(files["out"])) == sorted(
        ["Apache_Spark", "New_York", "New_York_Times", "2001:_Space_Odyssey", "(album)", "Éclair", "spark__plug_"]
    )


def test_cleaning_is_idempotent(spark, files):
    log = text.read_search_log(spark, [files["log"]])
    once = words.strip_query_stopwords(log, STOPS)
    twice = words.strip_query_stopwords(once, STOPS)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


@pytest.mark.parametrize(
    "day, label, year_label",
    [
        ("2005-12-31", "2005_53", "2005_53"),
        ("2006-01-01", "2006_1", "2006_1"),
        ("2006-03-04", "2006_9", "2006_9"),
        ("2006-03-05", "2006_10", "2006_10"),
        ("2006-12-30", "2006_52", "2006_52"),
        ("2006-12-31", "2006_1", "2007_1"),
        ("2006-02-30", "2006_9", "2006_9"),
        ("2006-3-1", "2006_9", "2006_9"),
        ("2006-03-01x", "2006_9", "2006_9"),
        ("2006-13-01", "2006_1", "2007_1"),
        ("2006", "problem", "problem"),
        ("QueryTime", "problem", "problem"),
        ("", "problem", "problem"),
        (None, "problem", "problem"),
    ],
)
def test_week_labels(spark, day, label, year_label):
    df = spark.createDataFrame([(day,)], "t string")
    row = df.select(week_label("t").alias("w"), week_year_label("t").alias("y")).first()
    assert (row.w, row.y) == (label, year_label)


def test_malformed_lines_are_kept_with_nulls(spark):
    lines = spark.createDataFrame(
        [
            ("f", 1, ""),
            ("f", 2, "7\tonly two"),
            ("f", 3, "abc\tq\t2006-01-01 00:00:00"),
            ("f", 4, "5\tq\t2006-01-01 00:00:00\t1\thttp://x.example\textra"),
            ("f", 5, "AnonID\tQuery\tQueryTime"),
            ("f", 6, "5\t\t2006-03-07 01:00:00\t1\thttp://c.example\r"),
        ],
        "src_file string, line_no long, line string",
    )
    rows = {r.line_no: r for r in ingest.ingest_log_lines(lines).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 6]
    assert rows[1].user_id is None and rows[1].query is None
    assert rows[2].user_id == 7 and rows[2].query_time is None
    assert rows[3].user_id is None
    assert rows[4].click_url is None and rows[4].item_rank == 1
    assert rows[6].query == "" and rows[6].click_url == "http://c.example"
    status = {r.line_no: r.status for r in ingest.validate_log_lines(lines).collect()}
    assert status == {1: "blank", 2: "short", 3: "bad_id", 4: "bad_click", 5: "header", 6: "ok"}


def test_initial_buckets_of_non_ascii(spark):
    df = spark.createDataFrame([("ßeta",), ("ısı",), ("Éclair",), ("7up",), ("zed",)], "w string")
    assert [r.b for r in df.select(initial_bucket("w").alias("b")).collect()] == [
        "symbol", "symbol", "symbol", "number", "Z",
    ]


def test_tab_inside_a_title(spark):
    t = spark.createDataFrame([("f", 0, "red\tfox_den")], "src_file string, line_no long, title string")
    assert coverage.vocabulary(t).count() == 3
    assert titles.lexicon(t).count() == 2


def test_empty_segments_in_titles(spark):
    t = spark.createDataFrame(
        [("f", 0, "The_"), ("f", 1, "_"), ("f", 2, "The__x")], "src_file string, line_no long, title string"
    )
    assert [r.title for r in titles.clean_titles(t, STOPS).orderBy("line_no").collect()] == ["_", "_x"]


def test_capitalised_stop_entry_never_matches(spark, files):
    log = text.read_search_log(spark, [files["log"]])
    assert words.strip_query_stopwords(log, ["The"]).where(F.col("query") == "").count() == 0


def test_empty_input_gives_zero_counts(spark):
    empty = spark.createDataFrame([], "user_id long, query string, query_time string, item_rank int, click_url string, src_file string")
    t = spark.createDataFrame([], "src_file string, line_no long, title string")
    assert tuple(volume.success_rate(empty).first()) == (0, 0, None)
    assert tuple(coverage.title_coverage(empty, t).first()) == (0, 0, None, None)
    assert volume.queries_per_day(empty).count() == 0


def test_numbered_lines_across_splits(spark, tmp_path):
    # Made-up file large enough to be read in several splits.
    path = _write(tmp_path, "big.txt", [f"line {i}" for i in range(1, 40001)])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        numbered = text.read_numbered_lines(spark, [path])
        assert numbered.rdd.getNumPartitions() > 1 or numbered.count() == 40000
        bad = numbered.where(F.col("line") != F.concat(F.lit("line "), F.col("line_no").cast("string")))
        assert numbered.count() == 40000 and bad.count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_ingest_program_adds_each_line_once(spark, files, tmp_path):
    table = str(tmp_path / "table")
    first = programs.ingest_logs(spark, [files["log"]], table)
    again = programs.ingest_logs(spark, [files["log"]], table)
    assert (first, again) == (8, 0)
    rows = ingest.read_log_table(spark, table)
    assert rows.count() == 8 and rows.where(F.col("click_url").isNotNull()).count() == 4


def test_per_split_sample_takes_lines_from_every_split(spark, tmp_path):
    # Made-up file of 40,000 one-word titles read in several splits.
    path = _write(tmp_path, "many.txt", [f"w{i}" for i in range(40000)])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        t = text.read_titles(spark, [path])
        n_splits = t.select("block_start").distinct().count()
        per_split = titles.sampled_histogram(t, 10, by=("src_file", "block_start"), order=("block_start", "row_id"))
        per_file = titles.sampled_histogram(t, 10, by=("src_file",), order=("block_start", "row_id"))
        assert n_splits > 1
        assert per_split.agg(F.sum("n")).first()[0] == 10 * n_splits
        assert per_file.agg(F.sum("n")).first()[0] == 10
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_keep_header_counts_headers_as_rows(spark, files):
    log = text.read_search_log(spark, [files["log"]], keep_header=True)
    days = {r.day: r.n for r in volume.queries_per_day(log).collect()}
    assert days["QueryTime"] == 1 and sum(days.values()) == 9
    weeks = {r.week: r.n for r in volume.queries_per_week(log).collect()}
    assert weeks["problem"] == 1
    rate = volume.success_rate(log).first()
    assert (rate.n_rows, rate.n_success) == (9, 5)


def test_collapse_empty_shifts_fields(spark, tmp_path):
    path = _write(tmp_path, "empty_query.txt", ["5\t\t2006-03-07 01:00:00\t1\thttp://c.example"])
    kept = text.read_search_log(spark, [path]).first()
    assert (kept.query, kept.query_time, kept.click_url) == ("", "2006-03-07 01:00:00", "http://c.example")
    shifted = text.read_search_log(spark, [path], collapse_empty=True)
    row = shifted.first()
    assert (row.query, row.query_time, row.click_url) == ("2006-03-07 01:00:00", "1", None)
    assert volume.queries_per_week(shifted).first().week == "problem"
    assert volume.success_rate(shifted).first().n_success == 0


def test_search_key_text(spark):
    from quarry.functions.text import search_key

    df = spark.createDataFrame([(1, "2006-01-01 10:00:00"), (None, "x")], "user_id long, query_time string")
    assert [r.k for r in df.select(search_key().alias("k")).collect()] == ["1@@2006-01-01 10:00:00", "@@x"]


def test_single_file_key_values_stay_ordered(spark, files, tmp_path):
    log = text.read_search_log(spark, [files["log"]])
    out = str(tmp_path / "one")
    text.write_key_values(volume.queries_per_day(log), "day", "n", out, single_file=True)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1
    assert _read_parts(out) == ["2006-03-04\t3", "2006-03-05\t2", "2006-03-06\t2", "2006-03-12\t1"]


def test_headers_inside_a_file_are_dropped(spark, tmp_path):
    path = _write(tmp_path, "twice.txt", LOG + LOG)
    assert text.read_search_log(spark, [path]).count() == 16


def test_more_than_fifteen_distinct_users(spark, tmp_path):
    # Made-up clicks: x by 15 users, y by 16 users, z by one user 20 times.
    lines = []
    for u in range(15):
        lines.append(f"{u}\tq\t2006-01-01 00:00:00\t1\thttp://x.example")
    for u in range(16):
        lines.append(f"{u}\tq\t2006-01-01 00:00:00\t1\thttp://y.example")
    for _ in range(20):
        lines.append("99\tq\t2006-01-01 00:00:00\t1\thttp://z.example")
    log = text.read_search_log(spark, [_write(tmp_path, "clicks.txt", lines)])
    assert [tuple(r) for r in volume.popular_urls(log).collect()] == [("http://y.example", 16)]


def test_all_buckets_and_the_report(spark, tmp_path):
    # Made-up titles: one word for every initial.
    names = [chr(c) + "x" for c in range(ord("a"), ord("z") + 1)] + ["7up", "!bang"]
    t = text.read_titles(spark, [_write(tmp_path, "all.txt", names)])
    hist = titles.initial_histogram(t)
    assert hist.count() == 28 and hist.where(F.col("n") != 1).count() == 0
    report = titles.initial_histogram_report(t).orderBy("ord").collect()
    assert len(report) == 29
    assert [r.bucket for r in report][-3:] == ["number", "symbol", "total"]
    assert report[-1].n == 28 and abs(report[-1].pct - 100.0) < 1e-9


def test_title_coverage_program_all_words(spark, files):
    programs.main(["title_coverage", "--titles", files["titles"], "--logs", files["log"], "--out", files["out"], "--match", "all"])
    found, missing = _read_parts(files["out"])
    assert found.startswith("Qexist\t57.14") and missing.startswith("Qnot_exit\t42.85")
