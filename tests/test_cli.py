"""The command lines run analyses and programs end to end."""

from __future__ import annotations

import glob
import os

from quarry import __main__ as cli
from quarry import programs


def test_list_names_every_analysis(capsys):
    cli.main(["--list"])
    names = capsys.readouterr().out.split()
    assert "popular_words" in names and "stream_title_coverage" in names


def test_run_writes_the_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "days")
    cli.main(["queries_per_day", sf0001, "--out", out, "--format", "json"])
    written = spark.read.json(out)
    assert sorted(written.columns) == ["day", "n"]
    assert written.count() == cli.analyses()["queries_per_day"](spark, sf0001).count()


def test_program_arguments(spark, tmp_path):
    log = tmp_path / "log.txt"
    # Made-up two-line log.
    log.write_text("1\ta b\t2006-01-01 10:00:00\n2\tb\t2006-01-02 10:00:00\t1\thttp://x.example\n", encoding="utf-8")
    out = str(tmp_path / "urls")
    programs.main(["popular_urls", str(log), "--out", out, "--more-than", "0"])
    lines = []
    for part in sorted(glob.glob(os.path.join(out, "part-*"))):
        lines += open(part, encoding="utf-8").read().splitlines()
    assert lines == ["http://x.example\t1"]


def test_validate_program_quarantines_defects(spark, tmp_path):
    log = tmp_path / "raw.txt"
    # Made-up raw lines: a header, a good line, a short line and a bad id.
    log.write_text(
        "AnonID\tQuery\tQueryTime\n1\tq\t2006-01-01 10:00:00\n7\tonly two\nabc\tq\t2006-01-01 10:00:00\n",
        encoding="utf-8",
    )
    counts = {r.status: r.n for r in programs.validate_logs(spark, [str(log)], str(tmp_path / "q")).collect()}
    assert counts == {"header": 1, "ok": 1, "short": 1, "bad_id": 1}
    kept = spark.read.parquet(str(tmp_path / "q"))
    assert sorted((r.line_no, r.status) for r in kept.collect()) == [(3, "short"), (4, "bad_id")]


def test_query_lexicon_is_sorted_over_its_files(spark, tmp_path):
    log = tmp_path / "log.txt"
    log.write_text("AnonID\tQuery\tQueryTime\tItemRank\tClickURL\n1\tb A\t2006-01-01 10:00:00\n2\tc é  a\t2006-01-01 10:00:00\n")
    programs.query_lexicon(spark, [str(log)], str(tmp_path / "out"), files=2)
    parts = sorted((tmp_path / "out").glob("part-*"))
    assert [line for part in parts for line in part.read_text().splitlines()] == ["a", "b", "c", "é"]
